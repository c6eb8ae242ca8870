"""Queries that backfill each stream from a directory of input tables into scratch storage and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablesmith.plans.bibliography.records import read_records
from tablesmith.plans.bibliography.tables import AUTHORS, AUTHORSHIPS, NAME
from tablesmith.plans.courses import tables as courses
from tablesmith.plans.courses.updates import read_authors_with_update_counts
from tablesmith.plans.media.discount import INVOICES
from tablesmith.plans.prices.book import JOURNAL
from tablesmith.plans.tags.store import TagStore
from tablesmith.sources.inputs import read_table, read_tables
from tablesmith.sources.scratch import scratch_path
from tablesmith.sources.store import TableStore
from tablesmith.streaming import jobs
from tablesmith.streaming.backfill import backfill


def _run_backfill(
    job: Callable[..., DataStreamWriter],
    history: DataFrame,
    order_expr: str,
    *static_dfs: DataFrame
) -> TableStore:
    target = scratch_path(history.sparkSession, job.__name__)
    backfill(history, order_expr, lambda stream_df: job(stream_df, target, *static_dfs))
    return TableStore(history.sparkSession, target)


def stream_guarded_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streamed insert with its accepted flag and audit log ID."""
    store = _run_backfill(
        jobs.guarded_ingest, read_table(spark, data_dir, "course_changes"), "change_id"
    )
    accepted = courses.read_audit_logs(store).selectExpr(
        "change_id", "target", "TRUE AS accepted", "log_id"
    )
    return accepted.union(
        store.read(courses.QUARANTINE).selectExpr(
            "change_id", "target", "FALSE", "NULL"
        )
    )


def stream_course_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors, modules and links remaining after a stream of inserts and deletes."""
    store = _run_backfill(
        jobs.course_changes, read_table(spark, data_dir, "course_changes"), "change_id"
    )
    return courses.read_stored_rows(store).select(
        "change_id", "target", "aid", "module_number"
    )


def stream_author_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts and deletes in batch, then stream the author updates and return the resulting authors."""
    changes = read_table(spark, data_dir, "course_changes")
    store = TableStore.temporary(spark, "courses")
    courses.apply_changes(changes, store)
    backfill(
        changes,
        "change_id",
        lambda stream_df: jobs.author_updates(stream_df, store.root),
    )
    return read_authors_with_update_counts(TableStore(spark, store.root))


def stream_author_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct authors per module from a stream of links."""
    store = _run_backfill(
        jobs.author_cap, read_table(spark, data_dir, "course_changes"), "change_id"
    )
    return store.read(jobs.ADMITTED_LINKS)


def stream_price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed price adjustments that were committed, with the resulting prices."""
    requests, *price_tables = read_tables(
        spark, data_dir, "price_requests", "tracks", "invoice_items"
    )
    journal = _run_backfill(
        jobs.price_adjustments, requests, "request_id", *price_tables
    ).read(JOURNAL)
    return journal.select(
        "request_id", "track_id", "amount", "track_price", "line_price"
    )


def stream_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of streamed price requests, in total and by direction, with their net amount."""
    store = _run_backfill(
        jobs.daily_requests, read_table(spark, data_dir, "price_requests"), "request_id"
    )
    return store.read(jobs.DAILY_REQUESTS)


def stream_load_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorships of streamed records, joined with author names."""
    store = _run_backfill(jobs.publications, read_records(spark, data_dir), "record_no")
    return (
        store.read(AUTHORSHIPS)
        .join(store.read(AUTHORS), "aid", "left")
        .select("asid", "aid", "pmid", *NAME)
    )


def stream_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article and distinct author counts per journal and month, computed incrementally from streamed records."""
    return _run_backfill(
        jobs.monthly_facts, read_records(spark, data_dir), "record_no"
    ).read(jobs.MONTHLY_FACTS)


def stream_volume_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's units and discounted price after streaming its line items."""
    items, invoices = read_tables(spark, data_dir, "invoice_items", "invoices")
    store = _run_backfill(jobs.volume_discount, items, "invoice_line_id", invoices)
    return store.read(INVOICES).select("invoice_id", "units", "disc_price")


def stream_tag_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag store listing after streaming uploads in arrival order."""
    root = scratch_path(spark, "tags")
    order_expr = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', modified_at)"
    backfill(
        read_table(spark, data_dir, "tagged_files"),
        order_expr,
        lambda files: jobs.tag_store(files, root),
    )
    return TagStore(spark, root).listing().drop("path")
