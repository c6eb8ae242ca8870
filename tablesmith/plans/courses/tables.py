"""Course table definitions and the jobs that write to them.

Each job makes a single commit and skips already processed changes, so reruns and redeliveries are idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, format_string, when

from tablesmith.functions.dates import truncate_to_seconds
from tablesmith.operators.changes import cascade_delete
from tablesmith.operators.joins import (
    flag_matching_keys,
    lookup,
    union_all,
    filter_new_rows,
    semi_join,
)
from tablesmith.operators.ordered import number_rows
from tablesmith.operators.selection import first_per_key
from tablesmith.plans.courses.inserts import validate_inserts
from tablesmith.plans.courses.replay import evaluate_changes
from tablesmith.plans.courses.rules import (
    ALL_RULES,
    KEYS,
    LOOKUP_KEYS,
    PARENTS,
    Rules,
    is_insert,
    select_keyed_changes,
)
from tablesmith.plans.courses.statements import evaluate_statements
from tablesmith.session import run_concurrently
from tablesmith.sources.copies import SortedCopy
from tablesmith.sources.inputs import SCHEMAS, create_literal_df
from tablesmith.sources.scratch import frees_scratch, materialize
from tablesmith.sources.store import Table, TableStore, TableWrites

_CHANGE_KEY = ("change_id",)

AFFILIATION = Table("affiliation", "affiliation string", key=("affiliation",))
_TARGET_COLUMNS = {
    "author": "aid bigint, author_name string, email string, affiliation string",
    "module": "module_number string, title string, length_min int",
    "link": "aid bigint, module_number string",
}
_LOG_COLUMNS = (
    "log_id bigint, log_time timestamp_ntz, log_info string, change_id bigint"
)
# Tables are clustered by the lookup keys used in validation. A deleted key can be reinserted, so the table key also
# includes the ID of the change that inserted the row.
TARGETS = {
    target: Table(
        target,
        f"change_id bigint, {columns}",
        (LOOKUP_KEYS[target], *_CHANGE_KEY),
        clustered=True,
    )
    for target, columns in _TARGET_COLUMNS.items()
}
# Secondary index for deletes: links are clustered by module, so a deleted author's links can be in any file.
LINKS_BY_AUTHOR = Table(
    "link_by_author", _TARGET_COLUMNS["link"], KEYS["link"], clustered=True
)
LOGS = {
    target: Table(f"{target}_log", _LOG_COLUMNS, key=("log_id",), serial="log_id")
    for target in TARGETS
}
ACCEPTED = Table(
    "accepted_changes",
    "change_id bigint, target string, links_removed bigint",
    _CHANGE_KEY,
)
QUARANTINE = Table(
    "quarantine", f"{SCHEMAS['course_changes']}, reason string", _CHANGE_KEY
)
STATEMENTS = Table(
    "statements",
    "statement_id bigint, row_count bigint, committed boolean, failed_change_id bigint",
    ("statement_id",),
)

# The two columns that each audit log concatenates with a hyphen to form ``log_info``.
_LOGGED_COLUMNS = {
    "author": ("aid", "author_name"),
    "module": ("module_number", "title"),
    "link": ("aid", "module_number"),
}


def create_tables(store: TableStore, rules: Rules = ALL_RULES) -> None:
    """Create any missing tables and audit logs, and seed the affiliation table if it is new."""
    store.create(*TARGETS.values(), *LOGS.values(), ACCEPTED, QUARANTINE, STATEMENTS)
    if AFFILIATION not in store:
        affiliations = create_literal_df(
            store.spark, [(name,) for name in rules.affiliations], AFFILIATION.schema
        )
        store.commit(replace={AFFILIATION: affiliations})


def read_targets(
    store: TableStore, near: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Read the author, module and link tables, optionally pruned to the key ranges that the changes in ``near`` use."""
    read_tasks = (partial(store.read, table, near) for table in TARGETS.values())
    return dict(zip(TARGETS, run_concurrently(store.spark, *read_tasks)))


@frees_scratch
def insert_rows(
    changes: DataFrame, store: TableStore, rules: Rules = ALL_RULES, audit: bool = True
) -> None:
    """Apply inserts row by row: store valid rows, log them if ``audit`` is set, and quarantine the rest."""
    create_tables(store, rules)
    inserts = changes.filter(is_insert())
    new_changes = _filter_new_changes(rules.outline(inserts), store)
    verdicts = validate_inserts(
        new_changes, read_targets(store, near=new_changes), rules
    )
    store.commit(
        append=_build_appends(
            _with_delete_defaults(_join_change_values(verdicts, inserts)), store, audit
        )
    )


@frees_scratch
def insert_statements(
    changes: DataFrame, store: TableStore, rules: Rules = ALL_RULES, audit: bool = True
) -> None:
    """Apply each insert statement atomically, quarantining the whole statement if any row is invalid."""
    create_tables(store, rules)
    inserts = _filter_new_changes(changes.filter(is_insert()), store)
    statements = materialize(
        evaluate_statements(inserts, read_targets(store, near=inserts), rules)
    )
    reason_sql = "CASE WHEN change_id = failed_change_id THEN 'failed' WHEN NOT committed THEN 'statement_aborted' END"
    evaluated = lookup(inserts, statements, ["statement_id"], "inner").selectExpr(
        *inserts.columns, f"{reason_sql} reason"
    )
    store.commit(
        append={
            **_build_appends(
                _with_delete_defaults(materialize(evaluated)), store, audit
            ),
            STATEMENTS: statements,
        }
    )


@frees_scratch
def apply_changes(
    changes: DataFrame, store: TableStore, rules: Rules = ALL_RULES
) -> None:
    """Apply inserts and cascading deletes in order. Accepted inserts are logged even if they are later deleted."""
    create_tables(store, rules)
    new_changes = _filter_new_changes(rules.outline(changes), store)
    if not any(map(store.files, TARGETS.values())):
        verdicts, _ = evaluate_changes(new_changes, read_targets(store), rules)
        store.commit(
            append=_build_appends(
                _join_change_values(verdicts, changes), store, audit=True
            )
        )
        return
    links_by_author = SortedCopy(store, LINKS_BY_AUTHOR, TARGETS["link"])
    verdicts, deleted_rows = evaluate_changes(
        new_changes, _read_affected_targets(store, new_changes, links_by_author), rules
    )
    evaluated, deleted_rows = run_concurrently(
        store.spark,
        partial(_join_change_values, verdicts, changes),
        partial(materialize, deleted_rows),
    )
    index_writes = links_by_author.catching_up(
        evaluated.filter("survives AND target = 'link'")
    )
    store.commit(
        append={**_build_appends(evaluated, store, audit=True), **index_writes},
        delete=_split_by_target(TARGETS, deleted_rows),
    )


def import_rows(changes: DataFrame, store: TableStore) -> None:
    """Overwrite the tables with the first insert per key, dropping orphan links but skipping all other validation.

    Links may precede their parents.
    """
    rows_by_target = {
        target: first_per_key(
            changes.filter(is_insert() & (col("target") == target)).dropna(
                subset=list(key)
            ),
            key,
            _CHANGE_KEY,
        )
        for target, key in KEYS.items()
    }
    for parent, key in PARENTS.items():
        rows_by_target["link"] = semi_join(
            rows_by_target["link"],
            select_keyed_changes(changes, "insert", parent),
            [key],
        )
    store.commit(replace={TARGETS[target]: df for target, df in rows_by_target.items()})


@frees_scratch
def delete_batch(changes: DataFrame, store: TableStore) -> None:
    """Apply all author and module deletes in one batch, cascading to links. Only affected files are rewritten."""
    deletes = materialize(changes.filter("action = 'delete'"))
    links_by_author = SortedCopy(store, LINKS_BY_AUTHOR, TARGETS["link"])
    deleted_keys = (
        select_keyed_changes(deletes, "delete", parent).select(key)
        for parent, key in PARENTS.items()
    )
    deleted_rows = cascade_delete(
        _read_affected_targets(store, deletes, links_by_author), *deleted_keys
    )
    store.commit(
        append=links_by_author.catching_up(),
        delete={TARGETS[target]: df for target, df in deleted_rows.items()},
    )


def read_stored_rows(store: TableStore) -> DataFrame:
    """Return the union of the author, module and link tables, labelled by ``target``."""
    return _union_target_tables(TARGETS, store)


def read_audit_logs(store: TableStore) -> DataFrame:
    """Return the union of the three audit logs, labelled by ``target``."""
    return _union_target_tables(LOGS, store)


def read_change_outcomes(store: TableStore) -> DataFrame:
    """Return the outcome of every processed change."""
    accepted = flag_matching_keys(
        store.read(ACCEPTED), read_stored_rows(store), _CHANGE_KEY, "still_stored"
    )
    accepted = accepted.selectExpr(
        "change_id",
        "TRUE AS accepted",
        "links_removed",
        "still_stored",
        "NULL AS reason",
    )
    return accepted.union(
        store.read(QUARANTINE).selectExpr("change_id", "FALSE", "0", "FALSE", "reason")
    )


def build_rosters(store: TableStore) -> DataFrame:
    """Return each module with its authors sorted by ID. The author cap bounds the size of the arrays."""
    tables = read_targets(store)
    module_authors = tables["link"].join(
        tables["author"].select("aid", "author_name"), "aid"
    )
    author_lists = module_authors.groupBy("module_number").agg(
        expr("sort_array(collect_list(struct(aid, author_name))) AS authors")
    )
    modules = tables["module"].join(author_lists, "module_number", "left")
    return modules.withColumn("authors", coalesce("authors", array())).selectExpr(
        "module_number",
        "title",
        "length_min",
        "size(authors) AS author_count",
        "authors.aid AS aids",
        "authors.author_name AS author_names",
    )


def _filter_new_changes(changes: DataFrame, store: TableStore) -> DataFrame:
    processed_ids = union_all(
        store.read(table, near=changes).select("change_id")
        for table in (ACCEPTED, QUARANTINE)
    )
    return materialize(filter_new_rows(changes.distinct(), processed_ids, "change_id"))


def _read_affected_targets(
    store: TableStore, changes: DataFrame, links_by_author: SortedCopy
) -> dict[str, DataFrame]:
    """Read the key ranges affected by ``changes``, plus the links of every module ever linked to a deleted author."""
    deleted_authors = select_keyed_changes(changes, "delete", "author")
    linked_modules = semi_join(
        links_by_author.near(deleted_authors), deleted_authors, ["aid"]
    ).select("module_number")
    keys_by_target = {
        "author": changes,
        "module": changes,
        "link": changes.select("module_number").union(linked_modules),
    }
    read_tasks = (
        partial(store.read, table, keys_by_target[target])
        for target, table in TARGETS.items()
    )
    return dict(zip(TARGETS, run_concurrently(store.spark, *read_tasks)))


def _join_change_values(verdicts: DataFrame, changes: DataFrame) -> DataFrame:
    """Join validation results to the full change records.

    Records with the same ID are identical, so deduplication and the join can share one shuffle.
    """
    return materialize(
        changes.dropDuplicates(["change_id"]).join(verdicts, "change_id")
    )


def _with_delete_defaults(evaluated: DataFrame) -> DataFrame:
    return evaluated.selectExpr("*", "0 AS links_removed", "reason IS NULL AS survives")


def _split_by_target(tables: dict[str, Table], df: DataFrame) -> TableWrites:
    return {
        table: df.filter(f"target = '{target}'") for target, table in tables.items()
    }


def _union_target_tables(tables: dict[str, Table], store: TableStore) -> DataFrame:
    return union_all(
        store.read(table).selectExpr(f"'{target}' AS target", "*")
        for target, table in tables.items()
    )


def _build_appends(evaluated: DataFrame, store: TableStore, audit: bool) -> TableWrites:
    accepted = evaluated.filter("reason IS NULL")
    return {
        **_split_by_target(TARGETS, evaluated.filter("survives")),
        **(
            _build_audit_log_writes(accepted.filter("action = 'insert'"), store)
            if audit
            else {}
        ),
        ACCEPTED: accepted,
        QUARANTINE: evaluated.filter("reason IS NOT NULL"),
    }


def _build_audit_log_writes(inserts: DataFrame, store: TableStore) -> TableWrites:
    """Number all audit log entries in one pass, then offset each log's numbers to continue from its last ID."""
    message_exprs = (
        when(col("target") == target, format_string("%s-%s", *columns))
        for target, columns in _LOGGED_COLUMNS.items()
    )
    entries = inserts.select(
        "target",
        "change_id",
        truncate_to_seconds("issued_at").alias("log_time"),
        coalesce(*message_exprs).alias("log_info"),
    )
    numbered, entry_counts, *last_ids = run_concurrently(
        store.spark,
        partial(number_rows, entries, ["target", "change_id"], "line"),
        entries.groupBy("target").count().collect,
        *(partial(store.last_id, log) for log in LOGS.values()),
    )
    writes = {}
    for (target, log), last_id in zip(LOGS.items(), last_ids):
        offset = last_id - sum(
            count for other_target, count in entry_counts if other_target < target
        )
        writes[log] = numbered.filter(col("target") == target).withColumn(
            "log_id", col("line") + offset
        )
    return writes
