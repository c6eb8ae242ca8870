"""Evaluate multi-row insert statements that commit atomically.

A statement *acquires* resources (keys and author slots on a module) and *depends on* others (the parents of its links).
Its outcome depends on which earlier statements commit. Each iteration resolves, in parallel, every statement whose
outcome is independent of the pending ones. That covers most statements and unblocks most of the rest, so the pending
set shrinks geometrically until it is empty. Only a long dependency chain stalls progress. The remaining statements are
then grouped into connected components by the resources they contend for. Components are evaluated in parallel, each
sequentially and up to a bounded number of claims.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import batched, groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tablesmith.operators.components import label_components, build_star_edges
from tablesmith.operators.joins import lookup, union_all, semi_join, without_keys
from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.operators.selection import top_k_per_key
from tablesmith.operators.waves import WAVE_SIZE
from tablesmith.plans.courses.rules import MIN_CHANGE_ID, LOOKUP_KEYS, Rules
from tablesmith.sources.scratch import materialize

_RESULTS_PER_BATCH = 10_000
# An iteration has stalled if more than this fraction of the claims is still pending.
_STALL_RATIO = 0.9


def evaluate_statements(
    inserts: DataFrame,
    stored: Mapping[str, DataFrame],
    rules: Rules,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Return ``row_count``, ``committed`` and ``failed_change_id`` for each statement in the deduplicated inserts.

    Statements are ordered by their lowest ``change_id``; ``stored`` holds each target's existing rows.
    """
    validated = rules.screen(inserts)
    statements = materialize(
        validated.groupBy("statement_id").agg(
            F.min("change_id").alias("turn"),
            count("*").alias("row_count"),
            expr("min(IF(sound, NULL, change_id)) AS unsound"),
        )
    )
    max_capacity = rules.author_cap or 1
    valid_rows = lookup(
        validated.filter("sound"), statements, ["statement_id"], "inner"
    )
    existing_rows = union_all(
        semi_join(stored[target], inserts, [LOOKUP_KEYS[target]]).withColumn(
            "target", lit(target)
        )
        for target in stored
    )
    claims = materialize(
        _claims(
            union_all(
                [valid_rows, existing_rows.withColumn("turn", expr(MIN_CHANGE_ID))]
            ),
            rules.author_cap,
        )
    )
    requested = claims.filter(f"turn > {MIN_CHANGE_ID}")
    granted = _resolve_pending_statements(
        requested.filter("unsound IS NULL"),
        claims.filter(f"turn = {MIN_CHANGE_ID}"),
        max_capacity,
        wave_size,
    )

    rejected = materialize(without_keys(requested, granted, ["turn"]))
    failures = _with_prior_claim_counts(
        rejected, max_capacity, taken=semi_join(granted, rejected, ["resource"])
    ).groupBy("turn")
    failures = failures.agg(
        expr(f"min({_build_failing_row_sql('taken', 'taken')}) AS blocked")
    )
    return statements.join(failures, "turn", "left").selectExpr(
        "statement_id",
        "row_count",
        "least(unsound, blocked) IS NULL AS committed",
        "least(unsound, blocked) AS failed_change_id",
    )


def _resolve_pending_statements(
    pending: DataFrame, granted: DataFrame, max_capacity: int, wave_size: int
) -> DataFrame:
    """Resolve all pending statements and return ``granted`` plus the claims of those that commit."""
    newly_granted = granted
    pending_count = inf
    stalled = False
    pending = pending.withColumn("taken", lit(0))
    while pending_count:
        # Each claim keeps a running count of earlier grants, so an iteration only needs to read the new ones.
        claims = _with_prior_claim_counts(
            pending, max_capacity, gained=newly_granted, rivals=pending
        )
        claims = claims.withColumn("taken", col("taken") + col("gained")).drop("gained")
        outcomes = (
            _decide_in_groups(claims, wave_size)
            if stalled
            else _resolve_certain_outcomes(claims)
        )
        evaluated = materialize(lookup(claims.drop("rivals"), outcomes, ["turn"]))
        newly_granted = evaluated.filter("commits").select(*granted.columns)
        granted = granted.union(newly_granted)
        pending = evaluated.filter("commits IS NULL").drop("commits")
        pending_count, previous_count = pending.count(), pending_count
        stalled = not stalled and pending_count > _STALL_RATIO * previous_count
    # Materialize, or Spark would repeat a downstream join for each branch of the union and run them in very few tasks.
    return materialize(granted)


def _claims(rows: DataFrame, cap: int | None) -> DataFrame:
    """Build one claim per statement and resource.

    ``room`` is the resource's capacity, ``takes`` lists the first rows that acquire it, and ``needs`` is the first row
    that depends on it. The dependency is dropped if an earlier row of the same statement acquires the resource.
    """
    author_sql = "'author ' || string(aid)"
    module_sql = "'module ' || module_number"
    slot_sql = f", struct('place on ' || module_number, {cap})" if cap else ""
    resources_sql = f"""inline(CASE target
        WHEN 'author' THEN array(struct({author_sql}, 1))
        WHEN 'module' THEN array(struct({module_sql}, 1))
        ELSE array(struct({author_sql}, 0), struct({module_sql}, 0), struct({author_sql} || ' on ' || module_number, 1){slot_sql})
    END) AS (resource, room)"""
    requests = rows.selectExpr("turn", "unsound", "change_id", resources_sql)
    earliest_requests = top_k_per_key(
        requests, ["turn", "resource", "room"], ["change_id"], (cap or 1) + 1
    )
    claims = earliest_requests.groupBy("turn", "unsound", "resource").agg(
        F.max("room").alias("room"),
        expr("sort_array(collect_list(IF(room > 0, change_id, NULL))) AS takes"),
        expr("min(IF(room = 0, change_id, NULL)) AS needs"),
    )
    return claims.withColumn("needs", expr("IF(get(takes, 0) < needs, NULL, needs)"))


def _build_failing_row_sql(used_slots_sql: str, parent_count_sql: str) -> str:
    """Build SQL for a claim's first failing row, given how many times earlier statements acquired its resource."""
    return f"least(get(takes, greatest(room - ({used_slots_sql}), 0)), IF({parent_count_sql} = 0, needs, NULL))"


def _with_prior_claim_counts(
    claims: DataFrame, max_capacity: int, **claim_sets: DataFrame
) -> DataFrame:
    """Add a column for each of ``claim_sets``, counting its earlier acquisitions of each claim's resource.

    Only the first ``max_capacity`` claims that acquire a resource are counted: further claims cannot change the
    outcome, and none of them can have been granted.
    """
    acquisitions = union_all(
        claim_set.filter("size(takes) > 0").selectExpr(
            "resource", f"'{name}' AS kind", "turn", "size(takes) AS times"
        )
        for name, claim_set in claim_sets.items()
    )
    earliest = top_k_per_key(
        acquisitions, ["resource"], ["turn"], max_capacity
    ).groupBy("resource")
    earliest = earliest.agg(expr("collect_list(struct(kind, turn, times)) AS takers"))
    count_exprs = (
        f"coalesce(aggregate(takers, 0, (n, t) -> n + IF(t.kind = '{name}' AND t.turn < turn, t.times, 0)), 0) {name}"
        for name in claim_sets
    )
    return lookup(claims, earliest, ["resource"]).selectExpr(
        *claims.columns, *count_exprs
    )


def _resolve_certain_outcomes(claims: DataFrame) -> DataFrame:
    """Abort statements that fail even in the best case, and commit those that pass even in the worst case."""
    best_case_failure = _build_failing_row_sql("taken", "taken + rivals")
    worst_case_failure = _build_failing_row_sql("taken + rivals", "taken")
    commits_sql = f"CASE WHEN count({best_case_failure}) > 0 THEN FALSE WHEN count({worst_case_failure}) = 0 THEN TRUE END AS commits"
    return claims.groupBy("turn").agg(expr(commits_sql))


def _decide_in_groups(claims: DataFrame, wave_size: int) -> DataFrame:
    """Evaluate each connected component's earliest statements in order, up to ``wave_size`` claims per component."""
    # A dependency that is already satisfied does not connect a statement to any other.
    claims = materialize(claims.filter("size(takes) > 0 OR taken = 0"))
    components = label_components(
        claims.groupBy("turn").count(),
        "turn",
        build_star_edges(claims, ["resource"], "turn"),
    )
    running_counts = running_aggregates(
        components, ["component"], ["turn"], before=RunningAggregate("sum", "count")
    )
    wave_claims = lookup(
        claims,
        running_counts.filter(f"before + count <= {wave_size}"),
        ["turn"],
        "inner",
    )
    sorted_claims = wave_claims.repartition("component").sortWithinPartitions(
        "component", "turn"
    )
    return sorted_claims.mapInArrow(_evaluate_batches, "turn bigint, commits boolean")


def _evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = groupby(
        (claim for batch in batches for claim in batch.to_pylist()),
        itemgetter("component"),
    )
    outcomes = (outcome for _, claims in groups for outcome in _evaluate_group(claims))
    for chunk in batched(outcomes, _RESULTS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), ["turn", "commits"])


def _evaluate_group(group: Iterator[dict]) -> Iterator[tuple[int, bool]]:
    newly_acquired = Counter()

    def can_grant(claim: dict) -> bool:
        used_slots = claim["taken"] + newly_acquired[claim["resource"]]
        has_capacity = (
            not claim["takes"] or used_slots + len(claim["takes"]) <= claim["room"]
        )
        return has_capacity and (claim["needs"] is None or used_slots > 0)

    for turn, rows in groupby(group, itemgetter("turn")):
        claims = list(rows)
        if can_commit := all(map(can_grant, claims)):
            newly_acquired.update(
                {claim["resource"]: len(claim["takes"]) for claim in claims}
            )
        yield turn, can_commit
