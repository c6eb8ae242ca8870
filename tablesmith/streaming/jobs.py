"""Streaming jobs that write to stored tables. Set a checkpoint location and a trigger on each writer, then start it."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tablesmith.operators.joins import filter_new_rows, semi_join
from tablesmith.plans.bibliography.load import append_publications
from tablesmith.plans.bibliography.records import parse_readable_records
from tablesmith.plans.bibliography.tables import NAME
from tablesmith.plans.courses import tables as courses
from tablesmith.plans.courses.rules import ALL_RULES, Rules
from tablesmith.plans.courses.updates import update_authors
from tablesmith.plans.media.discount import INVOICES, Discount, units_per_invoice
from tablesmith.plans.prices.book import apply_requests
from tablesmith.plans.tags.index import ARRIVAL_ORDER
from tablesmith.plans.tags.store import TagStore
from tablesmith.plans.warehouse.star import (
    JOURNAL_MONTH_KEY,
    Increment,
    apply_measure_deltas,
    month_gains,
    extract_named_authorships,
)
from tablesmith.sources.scratch import materialize, scratch_scope
from tablesmith.sources.store import Table, TableStore
from tablesmith.streaming.state import cap_per_key

ADMITTED_LINKS = Table(
    "admitted_links",
    "module_number string, place int, aid bigint, change_id bigint",
    key=("module_number", "place"),
)
DAILY_REQUESTS = Table(
    "daily_requests",
    "day date, requests bigint, raises bigint, cuts bigint, incomplete bigint, net_amount decimal(20,2)",
    key=("day",),
)
COUNTED_REQUESTS = Table("counted_requests", "request_id bigint", key=("request_id",))
_MONTH_COLUMNS = "issn string, year int, month int"
MONTHLY_FACTS = Table(
    "monthly_facts",
    f"{_MONTH_COLUMNS}, num_articles bigint, num_authors bigint",
    key=JOURNAL_MONTH_KEY,
    clustered=True,
)
DATED_ARTICLES = Table(
    "dated_articles",
    f"record_no bigint, pmid bigint, {_MONTH_COLUMNS}",
    key=("pmid", "record_no"),
    clustered=True,
)
# The same rows clustered two ways, for lookups by pmid and by author.
CREDITS = Table(
    "credits",
    "pmid bigint, last_name string, fore_name string",
    key=("pmid", *NAME),
    clustered=True,
)
CREDITS_BY_AUTHOR = replace(CREDITS, name="credits_by_author", key=(*NAME, "pmid"))
# Each micro-batch updates only a few invoices, so the streaming table is clustered.
LIVE_INVOICES = replace(INVOICES, clustered=True)


def _foreach_batch(
    stream_df: DataFrame, target: str, job: Callable, store_type: type = TableStore
) -> DataStreamWriter:
    """Run ``job(batch, store)`` for each micro-batch against the latest committed state of the store."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            job(batch, store_type(batch.sparkSession, target))

    return stream_df.writeStream.foreachBatch(process_batch)


def _append_idempotently(
    stream_df: DataFrame, target: str, table: Table
) -> DataStreamWriter:
    """Append a stateful stream's output, labelling the table with the last batch ID to detect replayed batches."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, target)
        store.create(table)
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_label = store.label_of(table)
        if last_label == f"{query_id}/{batch_id}":
            # A replayed batch still has to run, or its state would not be saved.
            batch.write.format("noop").mode("append").save()
        elif last_label == (f"{query_id}/{batch_id - 1}" if batch_id else None):
            store.commit(append={table: batch}, label=f"{query_id}/{batch_id}")
        else:
            raise RuntimeError(
                f"{table.name} in {target} was not filled from this checkpoint and its state"
            )

    return stream_df.writeStream.foreachBatch(append_batch)


def guarded_ingest(
    changes: DataFrame, target: str, rules: Rules = ALL_RULES
) -> DataStreamWriter:
    """Store and log the inserts that pass validation, and quarantine the rest."""
    return _foreach_batch(
        changes, target, lambda batch, store: courses.insert_rows(batch, store, rules)
    )


def course_changes(
    changes: DataFrame, target: str, rules: Rules = ALL_RULES
) -> DataStreamWriter:
    """Apply a stream of inserts and cascading deletes to the course tables."""
    return _foreach_batch(
        changes, target, lambda batch, store: courses.apply_changes(batch, store, rules)
    )


def author_updates(
    changes: DataFrame, target: str, rules: Rules = ALL_RULES
) -> DataStreamWriter:
    """Apply a stream of author updates to existing course tables."""
    return _foreach_batch(
        changes, target, lambda batch, store: update_authors(batch, store, rules)
    )


def author_cap(
    changes: DataFrame, target: str, cap: int = ALL_RULES.author_cap
) -> DataStreamWriter:
    """Accept the first ``cap`` distinct authors linked to each module.

    Each batch reads only the streaming state for its modules, never the stored table, so the target must always be
    used with the same checkpoint.
    """
    links = changes.filter("action = 'insert' AND target = 'link'")
    return _append_idempotently(
        cap_per_key(links, "module_number", "aid", "change_id", cap),
        target,
        ADMITTED_LINKS,
    )


def price_adjustments(
    requests: DataFrame, target: str, tracks: DataFrame, items: DataFrame
) -> DataStreamWriter:
    """Apply adjustments whose invoice line matches their track, with initial prices from ``tracks`` and ``items``."""
    return _foreach_batch(
        requests,
        target,
        lambda batch, store: apply_requests(
            batch, tracks, items, store, own_lines_only=True
        ),
    )


def daily_requests(requests: DataFrame, target: str) -> DataStreamWriter:
    """Aggregate requests by day, counting each exactly once despite late or duplicate delivery.

    Unbounded lateness rules out a watermark, and a streaming ``dropDuplicates`` would shuffle all duplicates of a
    request to one task.
    """

    def update_daily_totals(batch: DataFrame, store: TableStore) -> None:
        store.create(DAILY_REQUESTS, COUNTED_REQUESTS)
        new_requests = materialize(
            filter_new_rows(
                batch.distinct(), store.read(COUNTED_REQUESTS, near=batch), "request_id"
            )
        )
        deltas = new_requests.selectExpr(
            "date(requested_at) AS day",
            "1 AS requests",
            "IF(amount > 0, 1, 0) AS raises",
            "IF(amount < 0, 1, 0) AS cuts",
            "IF(track_id IS NULL OR invoice_line_id IS NULL OR amount IS NULL, 1, 0) AS incomplete",
            "coalesce(amount, 0) AS net_amount",
        )
        by_day = deltas.unionByName(
            semi_join(store.read(DAILY_REQUESTS), deltas, ["day"])
        ).groupBy("day")
        totals = by_day.agg(
            *(F.sum(measure).alias(measure) for measure in deltas.columns[1:])
        )
        store.commit(
            append={COUNTED_REQUESTS: new_requests}, upsert={DAILY_REQUESTS: totals}
        )

    return _foreach_batch(requests, target, update_daily_totals)


def publications(records: DataFrame, target: str) -> DataStreamWriter:
    """Load records into the four bibliography tables. IDs are stable once assigned."""
    return _foreach_batch(records, target, append_publications)


def monthly_facts(records: DataFrame, target: str) -> DataStreamWriter:
    """Maintain article and distinct author counts per journal and month, regardless of arrival order.

    Each batch looks up only its own pmids, their authors' existing authorships, and the corresponding articles.
    """

    def update_facts(batch: DataFrame, store: TableStore) -> None:
        def read_authorships(lookup_keys: DataFrame, column: str) -> DataFrame:
            return store.read(
                CREDITS if column == "pmid" else CREDITS_BY_AUTHOR, lookup_keys, column
            )

        if CREDITS_BY_AUTHOR not in store:
            store.create(MONTHLY_FACTS, DATED_ARTICLES, CREDITS)
            store.commit(replace={CREDITS_BY_AUTHOR: store.read(CREDITS)})
        new_records = filter_new_rows(
            batch, store.read(DATED_ARTICLES, near=batch, by="record_no"), "record_no"
        )
        parsed = parse_readable_records(
            new_records, *DATED_ARTICLES.schema.names, "authors"
        )
        parsed = materialize(parsed.filter("pmid IS NOT NULL"))
        new_articles = parsed.drop("authors")
        new_authorships = materialize(extract_named_authorships(parsed).distinct())
        articles = Increment(partial(store.read, DATED_ARTICLES), new_articles)
        deltas = materialize(
            month_gains(articles, Increment(read_authorships, new_authorships))
        )
        store.commit(
            append={
                DATED_ARTICLES: new_articles,
                CREDITS: new_authorships,
                CREDITS_BY_AUTHOR: new_authorships,
            },
            upsert={
                MONTHLY_FACTS: apply_measure_deltas(
                    store.read(MONTHLY_FACTS, near=deltas), deltas, JOURNAL_MONTH_KEY
                )
            },
        )

    return _foreach_batch(records, target, update_facts)


def volume_discount(
    items: DataFrame, target: str, invoices: DataFrame, discount: Discount = Discount()
) -> DataStreamWriter:
    """Maintain each invoice's ``units`` and ``disc_price``. A new store is seeded with ``invoices``."""

    def add_discounted_price(df: DataFrame) -> DataFrame:
        return df.withColumn("disc_price", discount.price())

    def upsert_invoices(units: DataFrame, store: TableStore) -> None:
        units = materialize(units)
        existing_invoices = store.read(INVOICES, near=units).drop("units")
        store.commit(
            upsert={
                INVOICES: add_discounted_price(
                    existing_invoices.join(units, "invoice_id")
                )
            }
        )

    store = TableStore(invoices.sparkSession, target)
    if INVOICES not in store:
        store.commit(
            replace={
                LIVE_INVOICES: add_discounted_price(
                    invoices.withColumn("units", expr("0L"))
                )
            }
        )
    return _foreach_batch(units_per_invoice(items), target, upsert_invoices).outputMode(
        "update"
    )


def tag_store(files: DataFrame, root: str) -> DataStreamWriter:
    """Store uploads by tag, keeping the earliest arrival for each tag and name."""
    return _foreach_batch(
        files, root, lambda batch, store: store.load(batch, ARRIVAL_ORDER), TagStore
    )
