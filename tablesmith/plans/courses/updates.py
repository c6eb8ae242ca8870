"""Update stored authors by key. Only files that contain an updated author are read in full and rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr, isnull

from tablesmith.operators.joins import lookup_salting_nulls, filter_new_rows, semi_join
from tablesmith.operators.selection import first_per_key
from tablesmith.plans.courses.rules import ALL_RULES, COLUMNS, Rules
from tablesmith.plans.courses.tables import TARGETS
from tablesmith.sources.scratch import frees_scratch, materialize
from tablesmith.sources.store import Table, TableStore

AUTHORS = TARGETS["author"]
# Every processed update; ``reason`` is null for those that were applied.
UPDATES = Table(
    "author_updates", f"{AUTHORS.columns}, reason string", key=("change_id",)
)

_REJECTION_REASON = """CASE
    WHEN stored_by IS NULL THEN 'no_such_row'
    WHEN bad_email THEN 'bad_email'
    WHEN missing_value THEN 'missing_value'
    WHEN unknown_affiliation THEN 'unknown_reference'
END"""


@frees_scratch
def update_authors(
    changes: DataFrame, store: TableStore, rules: Rules = ALL_RULES
) -> None:
    """Apply the author updates in ``changes`` in order, and record each with its rejection reason, if any.

    An update must pass the same validation as an insert, and then overwrites name, email and affiliation. It never
    inserts an author or modifies modules, links or logs. Already processed updates are skipped, so reruns are idempotent.
    """
    updates = materialize(
        changes.filter("action = 'update' AND target = 'author'").distinct()
    )
    existing_authors = semi_join(
        store.read(AUTHORS, near=updates), updates, ["aid"]
    ).selectExpr("aid", "change_id AS stored_by")
    store.create(UPDATES)
    new_updates = rules.screen(
        filter_new_rows(updates, store.read(UPDATES, near=updates), "change_id")
    )
    evaluated = materialize(
        lookup_salting_nulls(
            new_updates, existing_authors, ["aid"], "change_id"
        ).withColumn("reason", expr(_REJECTION_REASON))
    )
    latest_updates = first_per_key(
        evaluated.filter("reason IS NULL"), ["aid"], [desc("change_id")]
    )
    store.commit(
        append={UPDATES: evaluated},
        upsert={AUTHORS: latest_updates.withColumn("change_id", col("stored_by"))},
    )


def read_authors_with_update_counts(store: TableStore) -> DataFrame:
    """Return the stored authors with their counts of ``applied`` and ``refused`` updates."""
    updates_by_author = (
        store.read(UPDATES)
        .filter("reason IS DISTINCT FROM 'no_such_row'")
        .groupBy("aid")
    )
    counts = updates_by_author.agg(
        count_if(isnull("reason")).alias("applied"), count("reason").alias("refused")
    )
    return (
        store.read(AUTHORS)
        .select(*COLUMNS["author"])
        .join(counts, "aid", "left")
        .fillna(0, ["applied", "refused"])
    )
