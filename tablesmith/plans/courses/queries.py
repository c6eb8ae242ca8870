"""Run the course jobs and checks on a directory of input tables. Output tables are written to scratch storage."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablesmith.operators.joins import flag_matching_keys
from tablesmith.plans.courses import checks, tables, updates
from tablesmith.plans.courses.rules import COLUMNS, KEYS_ONLY
from tablesmith.sources.inputs import read_table
from tablesmith.sources.store import TableStore

BATCH_START = date(2024, 7, 1)


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_changes")


def _read_batch_and_stored(
    spark: SparkSession, data_dir: str, start: date
) -> tuple[DataFrame, DataFrame]:
    changes = _read_changes(spark, data_dir)
    return changes.filter(col("issued_at") >= start), changes.filter(
        col("issued_at") < start
    )


def _run_job(
    job: Callable[..., None], spark: SparkSession, data_dir: str, **options: object
) -> TableStore:
    store = TableStore.temporary(spark, "courses")
    job(_read_changes(spark, data_dir), store, **options)
    return store


def create_course_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inserts with only not-null, primary key and foreign key constraints, and return the stored rows."""
    store = _run_job(tables.insert_rows, spark, data_dir, rules=KEYS_ONLY, audit=False)
    return tables.read_stored_rows(store).select(
        "change_id", "target", *COLUMNS["author"], *COLUMNS["module"]
    )


def quarantine_bad_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inserts with all rules enforced, and return the rejected ones with their first rejection reason."""
    store = _run_job(tables.insert_rows, spark, data_dir, audit=False)
    return store.read(tables.QUARANTINE).select("change_id", "target", "reason")


def audit_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inserts with all rules enforced, and return the three audit logs."""
    return tables.read_audit_logs(_run_job(tables.insert_rows, spark, data_dir)).drop(
        "change_id"
    )


def insert_whole_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each insert statement atomically and return its outcome."""
    return _run_job(tables.insert_statements, spark, data_dir, audit=False).read(
        tables.STATEMENTS
    )


def replay_course_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts and deletes with all rules enforced, and return each change's outcome."""
    return tables.read_change_outcomes(_run_job(tables.apply_changes, spark, data_dir))


def module_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts and deletes, and return each remaining module's authors."""
    return tables.build_rosters(_run_job(tables.apply_changes, spark, data_dir))


def update_course_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts and deletes, then the author updates, and return the stored authors with update counts."""
    store = _run_job(tables.apply_changes, spark, data_dir)
    updates.update_authors(_read_changes(spark, data_dir), store)
    return updates.read_authors_with_update_counts(store)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all inserted keys, apply all deletes as one batch, and return each row's outcome as ``fate``."""
    store = _run_job(tables.import_rows, spark, data_dir)
    before_delete = tables.read_stored_rows(store)
    tables.delete_batch(_read_changes(spark, data_dir), store)
    outcome_expr = "CASE WHEN kept THEN 'kept' WHEN target = 'link' THEN 'cascaded' ELSE 'deleted' END AS fate"
    flagged = flag_matching_keys(
        before_delete, tables.read_stored_rows(store), ["change_id"], "kept"
    )
    return flagged.selectExpr("target", "aid", "module_number", outcome_expr)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each required column that is null in an insert."""
    return checks.find_missing_required_values(_read_changes(spark, data_dir))


def check_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author inserts whose email does not match the required pattern."""
    return checks.find_invalid_emails(_read_changes(spark, data_dir))


def check_primary_keys(
    spark: SparkSession, data_dir: str, start: date = BATCH_START
) -> DataFrame:
    """Return the inserts issued on or after ``start`` that duplicate the key of an earlier insert."""
    return checks.find_primary_key_violations(
        *_read_batch_and_stored(spark, data_dir, start)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts that reference an unknown affiliation or a parent with no earlier insert."""
    return checks.find_foreign_key_violations(_read_changes(spark, data_dir))


def check_author_cap(
    spark: SparkSession, data_dir: str, start: date = BATCH_START
) -> DataFrame:
    """Rank the new links issued on or after ``start`` per module, and flag those within the author cap."""
    return checks.author_cap(*_read_batch_and_stored(spark, data_dir, start))
