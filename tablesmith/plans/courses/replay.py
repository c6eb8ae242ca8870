"""Evaluate a mix of inserts and deletes as if they were applied sequentially.

An author or module exists whenever its latest valid insert is newer than its latest delete, and remains until
its next delete. Both are computed with running aggregates, which also determine whether each link's parents
exist and which delete would cascade to it. Only module capacity has to be allocated sequentially.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablesmith.operators.capacity import admit_within_capacity
from tablesmith.operators.joins import union_all, semi_join
from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.operators.waves import WAVE_SIZE
from tablesmith.plans.courses.rules import MIN_CHANGE_ID, KEYS, PARENTS, Rules
from tablesmith.sources.scratch import materialize

_STEP_COLUMNS = ("change_id", "since", "action", "target", "aid", "module_number")
_REJECTION_REASON = """CASE
    WHEN status = 'admitted' THEN NULL
    WHEN action = 'delete' AND target IN ('author', 'module') THEN 'no_such_row'
    WHEN action <> 'insert' OR target NOT IN ('author', 'module', 'link') THEN 'unsupported_change'
    WHEN bad_email THEN 'bad_email'
    WHEN missing_value THEN 'missing_value'
    WHEN status = 'full' THEN 'module_full'
    WHEN status = 'repeated' THEN 'duplicate_key'
    ELSE 'unknown_reference'
END"""


class ReplayResult(NamedTuple):
    """Per-change ``verdicts`` as ``(change_id, reason, links_removed, survives)``, and ``removed`` existing rows."""

    verdicts: DataFrame
    removed: DataFrame


def evaluate_changes(
    changes: DataFrame,
    existing: Mapping[str, DataFrame],
    rules: Rules,
    wave_size: int = WAVE_SIZE,
) -> ReplayResult:
    """Evaluate ``changes`` (deduplicated ``Rules.outline`` output) against each target's ``existing`` rows."""
    steps = changes.selectExpr(
        "change_id",
        "change_id AS since",
        "action",
        "target",
        "IF(target = 'module', NULL, aid) AS aid",
        "IF(target = 'author', NULL, module_number) AS module_number",
    ).filter("sound OR (action = 'delete' AND target IN ('author', 'module'))")
    with_lifetimes = _with_parents_lifetime(
        steps.unionByName(_get_affected_rows(steps, existing))
    )
    existing_rows = with_lifetimes.filter(f"since = {MIN_CHANGE_ID}")
    incoming = with_lifetimes.filter(f"since > {MIN_CHANGE_ID}")

    # Capacity applies per module lifetime. Without a cap, a capacity of 1 per author rejects only duplicate links.
    lifetime_keys = ["module_number", "module_until"]
    group_keys, capacity = (
        (lifetime_keys, rules.author_cap)
        if rules.author_cap
        else ([*lifetime_keys, "aid"], 1)
    )
    is_link = col("target") == "link"
    links = admit_within_capacity(
        incoming.filter(is_link & col("present")),
        existing_rows.filter(is_link),
        group_keys,
        "aid",
        capacity,
        wave_size,
    )
    parents = incoming.filter(~is_link).selectExpr(
        "*", "IF(present = (action = 'delete'), 'admitted', 'repeated') status"
    )
    outcomes = parents.unionByName(links)

    link_delete_ids = (
        links.filter("status = 'admitted'")
        .select("until")
        .union(existing_rows.filter(is_link).select("until"))
    )
    cascade_counts = (
        link_delete_ids.dropna().groupBy(col("until").alias("change_id")).count()
    )
    with_status = changes.join(
        outcomes.select("change_id", "status", "until"), "change_id", "left"
    )
    verdicts = with_status.join(cascade_counts, "change_id", "left").selectExpr(
        "change_id",
        f"{_REJECTION_REASON} AS reason",
        "coalesce(count, 0) AS links_removed",
        "action = 'insert' AND status <=> 'admitted' AND until IS NULL AS survives",
    )
    return ReplayResult(
        verdicts,
        existing_rows.filter("until IS NOT NULL").select(
            "change_id", "target", *KEYS["link"]
        ),
    )


def _get_affected_rows(
    steps: DataFrame, existing: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the existing rows that the steps may depend on or delete, as inserts ordered before all steps."""
    affected = {
        parent: semi_join(existing[parent], steps, [key])
        for parent, key in PARENTS.items()
    }
    module_links = semi_join(existing["link"], steps, ["module_number"])
    deleted_author_links = semi_join(
        existing["link"], steps.filter("action = 'delete'"), ["aid"]
    )
    affected["link"] = module_links.union(deleted_author_links).distinct()
    affected_keys = (
        df.selectExpr("change_id", f"'{target}' AS target", *KEYS[target])
        for target, df in affected.items()
    )
    return union_all(affected_keys).selectExpr(
        "*", f"{MIN_CHANGE_ID} AS since", "'insert' AS action"
    )


def _with_parents_lifetime(steps: DataFrame) -> DataFrame:
    """Add whether each step's referenced author and module exist (``present``) and their next delete (``until``)."""
    parent_expr = "explode(array_compact(array('author ' || string(aid), 'module ' || module_number))) AS parent"
    parent_states = running_aggregates(
        steps.selectExpr(*_STEP_COLUMNS, parent_expr),
        ["parent"],
        ["since", "change_id"],
        inserted=RunningAggregate(
            "max", "IF(action = 'insert' AND target <> 'link', since, NULL)"
        ),
        deleted=RunningAggregate("max", "IF(action = 'delete', since, NULL)"),
        until=RunningAggregate("min", "IF(action = 'delete', since, NULL)", ahead=True),
    )
    return materialize(
        parent_states.groupBy(*_STEP_COLUMNS).agg(
            expr(
                "every(coalesce(inserted > deleted, inserted IS NOT NULL)) AS present"
            ),
            expr("min(until) AS until"),
            expr("min(IF(startswith(parent, 'module'), until, NULL)) AS module_until"),
        )
    )
