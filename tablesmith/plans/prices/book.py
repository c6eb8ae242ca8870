"""Stored prices and their change journal. Each job writes in a single commit, so the two stay consistent."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, to_date

from tablesmith.functions.dates import month_start
from tablesmith.operators.changes import increment_by_key
from tablesmith.operators.joins import (
    split_by_bloom_filter,
    union_all,
    filter_new_rows,
    semi_join,
    without_keys,
)
from tablesmith.operators.ordered import number_rows
from tablesmith.plans.prices.settle import PRICE, REQUEST_COLUMNS, settle_requests
from tablesmith.session import run_concurrently
from tablesmith.sources.inputs import SCHEMAS
from tablesmith.sources.scratch import frees_scratch, materialize
from tablesmith.sources.store import Table, TableStore, TableWrites

TRACKS = Table("tracks", key=("track_id",), clustered=True)
ITEMS = Table("invoice_items", key=("invoice_line_id",), clustered=True)
JOURNAL = Table(
    "price_journal",
    "change_id bigint, track_id bigint, amount decimal(10,2), change_date date, "
    f"request_id bigint, invoice_line_id bigint, track_price {PRICE}, line_price {PRICE}",
    key=("change_id",),
    serial="change_id",
)
FAILED = Table(
    "failed_requests",
    f"{SCHEMAS['price_requests']}, reason string",
    key=("request_id",),
)
UNMATCHED = Table("unmatched_requests", SCHEMAS["price_requests"], key=("request_id",))
# Tracks matched by the latest batch of requests.
MATCHES = Table(
    "matched_tracks",
    f"track_id bigint, old_price {PRICE}, matched bigint",
    key=("track_id",),
)
ADDED = Table("added_requests", "request_id bigint", key=("request_id",))

_JOURNAL_PRICE_COLUMNS = {TRACKS: "track_price", ITEMS: "line_price"}


@frees_scratch
def apply_requests(
    requests: DataFrame,
    tracks: DataFrame,
    items: DataFrame,
    store: TableStore,
    own_lines_only: bool = False,
) -> None:
    """Apply unprocessed requests, append the committed ones to the journal and record the failures.

    ``tracks`` and ``items`` seed the prices of a new store. Later runs read only the key ranges that the requests
    reference and rewrite only the affected files. Rows that no request references are filtered out before
    any join.
    """
    store.create(JOURNAL, FAILED)
    is_seeded = TRACKS in store
    processed_ids = union_all(
        store.read(log, requests, by="request_id").select("request_id")
        for log in (JOURNAL, FAILED)
    )
    new_requests = (
        materialize(filter_new_rows(requests.distinct(), processed_ids, "request_id"))
        if is_seeded
        else requests
    )
    initial_prices = {TRACKS: tracks, ITEMS: items}
    unaffected_rows = {}

    def read_candidate_rows(table: Table) -> DataFrame:
        df, unaffected_rows[table] = split_by_bloom_filter(
            (
                store.read(table, near=new_requests)
                if is_seeded
                else initial_prices[table]
            ),
            new_requests,
            table.key,
        )
        return materialize(df)

    prices = dict(
        zip(
            initial_prices,
            run_concurrently(
                store.spark,
                *(partial(read_candidate_rows, table) for table in initial_prices),
            ),
        )
    )
    outcomes = settle_requests(new_requests, *prices.values(), own_lines_only)

    commits = outcomes.filter("reason IS NULL").withColumn(
        "change_date", to_date("requested_at")
    )
    journal_entries = number_rows(
        commits, ["request_id"], "change_id", after=store.last_id(JOURNAL)
    )
    log_writes = {
        JOURNAL: journal_entries,
        FAILED: outcomes.filter("reason IS NOT NULL"),
    }
    if is_seeded:
        store.commit(
            append=log_writes,
            upsert=_build_price_writes(prices, journal_entries, "inner"),
        )
    else:
        repriced = _build_price_writes(prices, journal_entries, "left")
        unchanged = {
            table: df.withColumn("unit_price", col("unit_price").cast(PRICE))
            for table, df in unaffected_rows.items()
        }
        store.commit(
            append=log_writes,
            replace={
                table: repriced[table].unionByName(unchanged[table])
                for table in initial_prices
            },
        )


def _build_price_writes(
    prices: TableWrites, journal_entries: DataFrame, how: str
) -> TableWrites:
    def apply_latest_prices(table: Table, df: DataFrame) -> DataFrame:
        latest_prices = journal_entries.groupBy(*table.key).agg(
            max_by(_JOURNAL_PRICE_COLUMNS[table], "change_id").alias("final")
        )
        price = coalesce("final", "unit_price").cast(PRICE)
        return (
            df.join(latest_prices, list(table.key), how)
            .withColumn("unit_price", price)
            .select(*df.columns)
        )

    return {table: apply_latest_prices(table, df) for table, df in prices.items()}


def read_request_outcomes(store: TableStore) -> DataFrame:
    """Return every processed request, with the journal ID and resulting prices of those that committed."""
    commits = store.read(JOURNAL).withColumn("committed", lit(True))
    failures = store.read(FAILED).withColumn("committed", lit(False))
    return union_all([commits, failures]).select(
        "request_id", "committed", "track_price", "line_price", "change_id"
    )


def summarize_price_changes(journal: DataFrame) -> DataFrame:
    """Return each journaled track and invoice line with its price before the first commit and after the last."""
    unpivoted = journal.selectExpr(
        "change_id",
        "amount",
        "stack(2, 'track', track_id, track_price, 'line', invoice_line_id, line_price) AS (kind, id, price)",
    )
    return unpivoted.groupBy("kind", "id").agg(
        expr("CAST(min_by(price - amount, change_id) AS decimal(10,2)) AS old_price"),
        max_by("price", "change_id").alias("new_price"),
        count("*").alias("commits"),
    )


def reconcile_with_journal(
    tracks: DataFrame, items: DataFrame, store: TableStore
) -> DataFrame:
    """Check that every stored price equals its initial price plus its journaled amounts, e.g. after a crash.

    Return one row per table with the counts of stored, journaled and mismatched rows.
    """

    def reconcile_table(table: Table, initial_prices: DataFrame) -> DataFrame:
        expected = increment_by_key(
            initial_prices.select(*table.key, "unit_price"),
            store.read(JOURNAL),
            table.key,
            "unit_price",
        )
        stored = store.read(table).selectExpr(
            *table.key, "unit_price AS stored_price", "TRUE AS stored"
        )
        return expected.join(stored, list(table.key), "full").selectExpr(
            f"'{table.name}' AS table_name",
            "count(stored) AS row_count",
            "count_if(matched > 0) AS journaled_rows",
            "count_if(matched IS NULL OR stored IS NULL OR NOT stored_price <=> unit_price) AS mismatches",
        )

    return reconcile_table(TRACKS, tracks).union(reconcile_table(ITEMS, items))


def compute_month_end_prices(journal: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each track's monthly changes and ``closing_price``, starting from its price in ``tracks``.

    A commit is attributed to the month it was requested in, even if it was applied much later.
    """
    monthly_changes = journal.groupBy(
        "track_id", month_start("change_date").alias("month")
    ).agg(count("*").alias("changes"), F.sum("amount").cast(PRICE).alias("net_amount"))
    running_total = F.sum("net_amount").over(
        Window.partitionBy("track_id").orderBy("month")
    )
    closing_price = (
        (col("unit_price") + running_total).cast(PRICE).alias("closing_price")
    )
    return monthly_changes.join(tracks, "track_id").select(
        *monthly_changes.columns, closing_price
    )


@frees_scratch
def add_to_track_prices(
    requests: DataFrame, tracks: DataFrame, store: TableStore
) -> None:
    """Add unprocessed request amounts to the stored track prices, with no lower bound, and record unmatched requests.

    ``tracks`` seeds the prices of a new store. Later runs rewrite only the files that contain a matched track.
    """
    store.create(ADDED, UNMATCHED)
    if TRACKS not in store:
        store.commit(
            replace={
                TRACKS: tracks.withColumn("unit_price", col("unit_price").cast(PRICE))
            }
        )
    increments = (
        requests.filter("amount IS NOT NULL").select(*REQUEST_COLUMNS).distinct()
    )
    increments = materialize(
        filter_new_rows(increments, store.read(ADDED, near=requests), "request_id")
    )
    matched = materialize(
        semi_join(store.read(TRACKS, near=increments), increments, TRACKS.key)
    )
    updated = increment_by_key(
        matched.withColumn("old_price", col("unit_price")),
        increments,
        TRACKS.key,
        "unit_price",
    )
    repriced = updated.withColumn("unit_price", col("unit_price").cast(PRICE)).select(
        *matched.columns
    )
    store.commit(
        replace={MATCHES: updated},
        append={
            ADDED: increments,
            UNMATCHED: without_keys(increments, matched, TRACKS.key),
        },
        upsert={TRACKS: repriced},
    )
