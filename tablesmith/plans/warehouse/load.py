"""Jobs that maintain the stored star schema. Each makes a single commit and is safe to rerun if interrupted."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from tablesmith.operators.joins import flag_matching_keys, filter_new_rows, semi_join
from tablesmith.operators.ordered import last_id, number_rows
from tablesmith.plans.bibliography.load import (
    RETRACTED,
    load_publications,
    retract_articles,
)
from tablesmith.plans.bibliography.tables import ARTICLES, AUTHORSHIPS, JOURNALS
from tablesmith.plans.warehouse import reports, star
from tablesmith.plans.warehouse.star import (
    FACTS,
    MEASURES,
    PERIOD_KEY,
    JOURNAL_MONTH_KEY,
    TIME_DIMENSION,
    Increment,
    StarSchema,
)
from tablesmith.session import run_concurrently
from tablesmith.sources.copies import SortedCopy
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.scratch import frees_scratch, materialize
from tablesmith.sources.store import Table, TableStore, TableWrites

# Incremental load state: the bibliography records already processed, and the high watermarks.
COUNTED = Table("counted_records", "record_no bigint", key=("record_no",))
LAST_AUTHORSHIP = Table("last_counted_authorship", "asid bigint")
LAST_VERSION = Table("last_counted_version", "root string, version bigint")
# Secondary index that lets a refresh locate an author's existing authorships in the bibliography.
AUTHORSHIPS_BY_AUTHOR = Table(
    "authorships_by_author",
    "aid bigint, asid bigint",
    key=("aid", "asid"),
    clustered=True,
    serial="asid",
)

TOP_JOURNALS = Table("top_journals", key=("rank",))
QUARTERLY_REPORT = Table("quarterly_report", key=("position",))
LEADER_SHARES = Table("leader_shares", key=("year", "quarter", "rank"))


def read_star(warehouse: TableStore) -> StarSchema:
    """Read the time dimension and fact table from the warehouse."""
    return StarSchema(warehouse.read(TIME_DIMENSION), warehouse.read(FACTS))


@frees_scratch
def build_warehouse(
    bibliography: TableStore, warehouse: TableStore, label: str | None = None
) -> None:
    """Fully rebuild the time dimension and fact table from the stored bibliography."""
    articles = bibliography.read(ARTICLES)
    authorships = bibliography.read(AUTHORSHIPS)

    def build_facts_with_ids() -> DataFrame:
        facts = star.roll_up(
            star.build_month_facts(articles, _select_authorship_keys(authorships))
        )
        return number_rows(facts, [], "jfid")

    spark = warehouse.spark
    time_dim, facts = run_concurrently(
        spark,
        partial(star.new_time_members, articles, TIME_DIMENSION.empty(spark)),
        build_facts_with_ids,
    )
    facts = facts.join(star.small(time_dim), list(PERIOD_KEY), "left")
    check_facts(StarSchema(time_dim, facts), bibliography.read(JOURNALS))
    overwrites = {
        TIME_DIMENSION: time_dim,
        FACTS: facts,
        COUNTED: articles,
        **_build_watermark_writes(bibliography),
    }
    warehouse.commit(clear=[AUTHORSHIPS_BY_AUTHOR], replace=overwrites, label=label)


def check_facts(star_schema: StarSchema, journals: DataFrame) -> None:
    """Raise ``ValueError`` if any fact has a null column or references an unknown time member or journal."""
    flagged = flag_matching_keys(
        flag_matching_keys(star_schema.facts, star_schema.time, ["tid"], "has_time"),
        journals,
        ["issn"],
        "has_journal",
    )
    has_nulls = " OR ".join(f"{name} IS NULL" for name in FACTS.schema.names)
    invalid_row = (
        flagged.filter(f"{has_nulls} OR NOT (has_time AND has_journal)")
        .select("issn", "tid")
        .first()
    )
    if invalid_row is not None:
        raise ValueError(
            f"a fact is incomplete or has an unknown journal or time member: {invalid_row}"
        )


@frees_scratch
def refresh_warehouse(bibliography: TableStore, warehouse: TableStore) -> None:
    """Incrementally load articles appended to the bibliography, preserving existing surrogate keys.

    Monthly deltas are applied to the stored month, quarter and year facts, and only affected files are written.
    Bibliography reads are limited to files written since the last refresh and files with earlier work by the same
    authors. The first refresh after a build also does a one-time sort of all authorships by author.
    """
    warehouse.create(
        TIME_DIMENSION,
        FACTS,
        COUNTED,
        LAST_AUTHORSHIP,
        LAST_VERSION,
        AUTHORSHIPS_BY_AUTHOR,
    )
    existing_star = read_star(warehouse)
    articles = _read_article_increment(bibliography, warehouse)
    author_index = SortedCopy(
        warehouse, AUTHORSHIPS_BY_AUTHOR, bibliography.read(AUTHORSHIPS)
    )

    new_time_members, month_deltas = run_concurrently(
        warehouse.spark,
        partial(star.new_time_members, articles.new, existing_star.time),
        partial(
            star.month_gains,
            articles,
            _read_authorship_increment(bibliography, warehouse, author_index),
        ),
    )
    deltas = materialize(
        star.roll_up(month_deltas).join(
            star.small(existing_star.time.union(new_time_members)), list(PERIOD_KEY)
        )
    )
    changed_facts = materialize(
        star.apply_measure_deltas(warehouse.read(FACTS, near=deltas), deltas, FACTS.key)
    )
    new_facts = number_rows(
        changed_facts.filter("jfid IS NULL"),
        FACTS.key,
        "jfid",
        after=warehouse.last_id(FACTS),
    )
    warehouse.commit(
        replace=_build_watermark_writes(bibliography),
        append={
            TIME_DIMENSION: new_time_members,
            COUNTED: articles.new,
            **author_index.catching_up(),
        },
        upsert={FACTS: changed_facts.filter("jfid IS NOT NULL").unionByName(new_facts)},
    )


@frees_scratch
def retract(pmids: DataFrame, bibliography: TableStore, warehouse: TableStore) -> None:
    """Retract the articles in ``pmids`` from the bibliography and recompute facts for the affected journal-years.

    Warehouse updates are driven by the bibliography's retraction table, so a rerun completes an interrupted job.
    """
    retract_articles(pmids, bibliography)
    processed_records = warehouse.read(COUNTED)
    retracted = materialize(
        bibliography.read(RETRACTED).join(processed_records, "record_no", "left_semi")
    )
    if retracted.isEmpty():
        return
    journal_year_key = ["issn", "year"]
    authorship_watermark = last_id(warehouse.read(LAST_AUTHORSHIP), "asid")
    authorships = bibliography.read(AUTHORSHIPS).filter(
        col("asid") <= authorship_watermark
    )
    articles = semi_join(bibliography.read(ARTICLES), retracted, journal_year_key).join(
        processed_records, "record_no", "left_semi"
    )
    recomputed_facts = star.roll_up(
        star.build_month_facts(
            materialize(articles.select("pmid", *JOURNAL_MONTH_KEY)),
            _select_authorship_keys(authorships),
        )
    )

    existing_facts = semi_join(
        read_star(warehouse).dated(), retracted, journal_year_key
    )
    existing_facts = existing_facts.withColumn("before", struct(*MEASURES)).drop(
        *MEASURES
    )
    comparison = materialize(
        existing_facts.join(recomputed_facts, ["issn", *PERIOD_KEY], "left")
    )
    warehouse.commit(
        upsert={
            FACTS: comparison.filter(
                isnotnull("num_articles") & (col("before") != struct(*MEASURES))
            )
        },
        delete={FACTS: comparison.filter("num_articles IS NULL"), COUNTED: retracted},
        label=warehouse.label,
    )


@frees_scratch
def report_on_warehouse(
    warehouse: TableStore, published: TableStore, first_year: int, last_year: int
) -> None:
    """Overwrite the published journal reports and chart data, reading only the stored facts and time dimension."""
    facts = read_star(warehouse).dated()
    published.commit(
        replace={
            TOP_JOURNALS: reports.top_journals(facts, first_year, last_year),
            QUARTERLY_REPORT: reports.quarterly_report(facts).orderBy("position"),
            LEADER_SHARES: reports.leader_shares(facts, first_year, last_year),
        }
    )


def publish_journal_reports(
    spark: SparkSession,
    read_records: Callable[[], DataFrame],
    target: str,
    first_year: int,
    last_year: int,
    run: str | None = None,
) -> TableStore:
    """Run the bibliography, warehouse and report stages under ``target``, and return the report store.

    A rerun with the same ``run`` name skips completed stages and does not call
    ``read_records`` if the records are already loaded.
    """
    bibliography, warehouse, published = (
        TableStore(spark, f"{target}/{stage}")
        for stage in ("bibliography", "warehouse", "reports")
    )
    needs_load = run is None or bibliography.label != run
    if needs_load:
        load_publications(read_records(), bibliography, label=run)
    if needs_load or warehouse.label != run:
        build_warehouse(bibliography, warehouse, label=run)
    report_on_warehouse(warehouse, published, first_year, last_year)
    return published


def _build_watermark_writes(bibliography: TableStore) -> TableWrites:
    spark = bibliography.spark
    watermark = (
        bibliography.root,
        bibliography.version,
        bibliography.last_id(AUTHORSHIPS),
    )
    watermark_df = create_literal_df(
        spark, [watermark], f"{LAST_VERSION.columns}, {LAST_AUTHORSHIP.columns}"
    )
    return {LAST_VERSION: watermark_df, LAST_AUTHORSHIP: watermark_df}


def _read_article_increment(
    bibliography: TableStore, warehouse: TableStore
) -> Increment:
    columns = ("record_no", "pmid", *JOURNAL_MONTH_KEY)
    last_version = last_id(
        warehouse.read(LAST_VERSION).filter(col("root") == bibliography.root), "version"
    )
    recent_articles = bibliography.read_since(ARTICLES, last_version).select(*columns)
    new_articles = materialize(
        filter_new_rows(
            recent_articles, warehouse.read(COUNTED, near=recent_articles), "record_no"
        )
    )

    def read_processed(batch: DataFrame, column: str) -> DataFrame:
        return (
            bibliography.read(ARTICLES, batch, column)
            .select(*columns)
            .join(new_articles, "record_no", "left_anti")
        )

    return Increment(read_processed, new_articles)


def _read_authorship_increment(
    bibliography: TableStore, warehouse: TableStore, author_index: SortedCopy
) -> Increment:
    is_new = col("asid") > last_id(warehouse.read(LAST_AUTHORSHIP), "asid")

    def read_processed(batch: DataFrame, column: str) -> DataFrame:
        if column == "aid":
            # The index is only used for file pruning, so stale entries for retracted authorships are harmless.
            batch = semi_join(author_index.near(batch), batch, ["aid"])
            column = "asid"
        return _select_authorship_keys(
            bibliography.read(AUTHORSHIPS, batch, column).filter(~is_new)
        )

    return Increment(
        read_processed,
        _select_authorship_keys(bibliography.read(AUTHORSHIPS).filter(is_new)),
    )


def _select_authorship_keys(authorships: DataFrame) -> DataFrame:
    return authorships.select("pmid", "aid").dropna()
