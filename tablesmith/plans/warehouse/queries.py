"""Warehouse jobs and reports that run on a directory of input tables. Stores are written to scratch space."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when, zeroifnull

from tablesmith.operators.joins import union_all
from tablesmith.operators.selection import max_with_ties
from tablesmith.plans.bibliography import tables
from tablesmith.plans.bibliography.load import append_publications, load_publications
from tablesmith.plans.bibliography.queries import LATER_DELIVERY
from tablesmith.plans.bibliography.records import (
    deliveries,
    read_parsed,
    read_records,
    parse_readable_records,
)
from tablesmith.plans.warehouse import legacy, load, reports, sketches, star
from tablesmith.plans.warehouse.star import (
    MEASURES,
    PERIOD_KEY,
    JOURNAL_MONTH_KEY,
    TIME_DIMENSION,
)
from tablesmith.sources.scratch import materialize, scratch_path
from tablesmith.sources.sql import query_stores
from tablesmith.sources.store import TableStore

FIRST_YEAR, LAST_YEAR = 1975, 1978
LISTED_YEARS = (1976, 1978)


def _read_article_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_article_facts(
        read_parsed(spark, data_dir, "pmid", *JOURNAL_MONTH_KEY)
    )


def _read_articles_and_authorships(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    parsed = materialize(
        read_parsed(spark, data_dir, "pmid", *JOURNAL_MONTH_KEY, "authors")
    )
    return parsed, star.extract_named_authorships(parsed)


def _build_stores(records: DataFrame) -> tuple[TableStore, TableStore]:
    bibliography = TableStore.temporary(records.sparkSession, "bibliography")
    warehouse = TableStore.temporary(records.sparkSession, "warehouse")
    load_publications(records, bibliography)
    load.build_warehouse(bibliography, warehouse)
    return bibliography, warehouse


def _get_latest_pmids(records: DataFrame) -> DataFrame:
    return parse_readable_records(max_with_ties(records, "received_at"), "pmid")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bibliography, build the star schema, and return the facts joined to the time dimension."""
    _, warehouse = _build_stores(read_records(spark, data_dir))
    return (
        load.read_star(warehouse)
        .dated()
        .select("issn", *PERIOD_KEY, *MEASURES, "jfid", "tid")
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, cut: date = LATER_DELIVERY
) -> DataFrame:
    """Build the warehouse from records received before ``cut``, merge the rest, and label each fact's change type."""
    initial_batch, incremental_batch = deliveries(spark, data_dir, cut)
    bibliography, warehouse = _build_stores(initial_batch)
    before = load.read_star(warehouse).facts.select(
        "jfid", struct(*MEASURES).alias("before")
    )
    append_publications(incremental_batch, bibliography)
    load.refresh_warehouse(bibliography, warehouse)
    change_type = (
        when(isnull("before"), "inserted")
        .when(col("before") == struct(*MEASURES), "unchanged")
        .otherwise("updated")
    )
    after = load.read_star(warehouse).dated().join(before, "jfid", "left")
    return after.select(
        "issn", *PERIOD_KEY, *MEASURES, change_type.alias("change"), "jfid", "tid"
    )


def retract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, retract the PMIDs in the latest batch, and label each fact's change type."""
    records = read_records(spark, data_dir)
    bibliography, warehouse = _build_stores(records)
    before = (
        load.read_star(warehouse)
        .dated()
        .select("jfid", "issn", *PERIOD_KEY, struct(*MEASURES).alias("before"))
    )
    load.retract(_get_latest_pmids(records), bibliography, warehouse)
    change_type = (
        when(isnull("num_articles"), "deleted")
        .when(col("before") == struct(*MEASURES), "unchanged")
        .otherwise("updated")
    )
    after = before.join(
        load.read_star(warehouse).facts.select("jfid", *MEASURES), "jfid", "left"
    )
    return after.select(
        "issn",
        *PERIOD_KEY,
        *(zeroifnull(name).alias(name) for name in MEASURES),
        change_type.alias("change")
    )


def query_stored_tables(
    spark: SparkSession, data_dir: str, years: Sequence[int] = LISTED_YEARS
) -> DataFrame:
    """Build both stores, retract the latest batch, and query them with SQL for the top author per journal and year."""
    records = read_records(spark, data_dir)
    stores = _build_stores(records)
    load.retract(_get_latest_pmids(records), *stores)
    return query_stores(
        spark,
        [store.root for store in stores],
        reports.PROLIFIC_AUTHORS,
        {"years": list(years)},
    )


def report_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build the warehouse, publish reports using only its tables, and return the chart data for the top journals."""
    _, warehouse = _build_stores(read_records(spark, data_dir))
    report_store = TableStore.temporary(spark, "reports")
    load.report_on_warehouse(warehouse, report_store, first_year, last_year)
    return report_store.read(load.LEADER_SHARES)


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and reconcile its stored facts against a fresh read of the source."""
    _, warehouse = _build_stores(read_records(spark, data_dir))
    return reports.reconcile_with_source(
        load.read_star(warehouse).dated(),
        read_parsed(spark, data_dir, "pmid", *JOURNAL_MONTH_KEY),
    )


def xml_to_journal_reports(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Run the pipeline end to end from XML, and return the union of the top-journals and quarterly reports."""
    record_reader = partial(read_records, spark, data_dir)
    target = scratch_path(spark, "journals")
    report_store = load.publish_journal_reports(
        spark, record_reader, target, first_year, last_year
    )
    report_tables = {"top": load.TOP_JOURNALS, "quarterly": load.QUARTERLY_REPORT}
    combined = union_all(
        report_store.read(table).withColumn("report", lit(name))
        for name, table in report_tables.items()
    )
    return combined.select("report", "issn", "year", "quarter", "rank", "num_articles")


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, assigning consecutive IDs to the observed months, then years, then quarters."""
    return star.new_time_members(
        read_parsed(spark, data_dir, "year", "month"), TIME_DIMENSION.empty(spark)
    )


def monthly_journal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and distinct authors per journal and month."""
    return star.build_month_facts(*_read_articles_and_authorships(spark, data_dir))


def distinct_authors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's exact distinct author count per quarter and year, with the sum of its monthly counts."""
    return star.count_authors_by_period(
        *_read_articles_and_authorships(spark, data_dir)
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one HyperLogLog sketch per journal and year, and estimate distinct authors at every aggregation level."""
    store = TableStore.temporary(spark, "sketches")
    sketches.add_authors(read_parsed(spark, data_dir, *sketches.COLUMNS), store)
    return sketches.estimate_authors(store)


def top_journals(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the top five journals by article count in a range of years."""
    return reports.top_journals(
        _read_article_facts(spark, data_dir), first_year, last_year
    )


def quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article counts per journal, year and quarter."""
    return reports.quarterly_report(_read_article_facts(spark, data_dir))


def articles_in_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = LISTED_YEARS
) -> DataFrame:
    """Return each journal's total article count across ``years``."""
    return reports.count_articles_in_years(_read_article_facts(spark, data_dir), years)


def journal_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per journal and year with its title, quarterly counts, year-over-year growth and rank."""
    parsed = materialize(
        read_parsed(spark, data_dir, *tables.JOURNAL_COLUMNS, "pmid", "year", "month")
    )
    return reports.build_journal_year_table(
        star.build_article_facts(parsed), tables.journals(parsed)
    )


def journal_month_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's share of its journal's quarterly and yearly article counts."""
    return reports.compute_month_shares(
        materialize(_read_article_facts(spark, data_dir))
    )


def fit_journal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each journal's yearly article counts and forecast the next year."""
    return reports.journal_trends(_read_article_facts(spark, data_dir))


def legacy_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy warehouse's monthly facts."""
    parsed = materialize(
        read_parsed(spark, data_dir, *tables.FORWARD_FILL_COLUMNS, "authors")
    )
    articles = materialize(
        legacy.legacy_articles(parsed.drop("authors")).select(
            "pmid", *JOURNAL_MONTH_KEY
        )
    )
    return star.build_month_facts(articles, star.extract_named_authorships(parsed))


def legacy_year_totals(
    spark: SparkSession, data_dir: str, years: Sequence[int] = LISTED_YEARS
) -> DataFrame:
    """Compare each journal's article count for ``years`` with the legacy warehouse's totals."""
    parsed = materialize(read_parsed(spark, data_dir, *tables.FORWARD_FILL_COLUMNS))
    return legacy.compare_year_totals(parsed, years)
