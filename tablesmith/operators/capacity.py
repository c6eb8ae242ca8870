"""Admission control for a fixed number of slots per group, where slots are released at known times."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc_nulls_first,
    expr,
    lit,
    struct,
)

from tablesmith.operators.joins import lookup, union_all, semi_join
from tablesmith.operators.selection import top_k_per_key
from tablesmith.operators.waves import (
    WAVE_SIZE,
    process_in_waves,
    process_sorted_groups,
    replace_columns,
)
from tablesmith.sources.scratch import materialize

# Number of requests per group to process sequentially before checking the remainder in parallel.
HEAD_SIZE = 1_000


def admit_within_capacity(
    requests: DataFrame,
    held_slots: DataFrame,
    group: Sequence[str],
    holder: str,
    capacity: int,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Add a ``status`` to each request: ``admitted``, ``repeated`` if its holder already has a slot, or ``full``.

    A request arrives at ``since`` and, if admitted, holds its slot up to ``until``, or indefinitely if that is
    null. ``held_slots`` has the same columns and lists the slots occupied before the first request.

    The earliest requests of a hot group usually fill it for a long time, so later ones can be rejected in parallel.
    Only requests that might still be admitted are processed sequentially, in waves.
    """
    admit = partial(_admit_sequentially, group, holder, capacity)
    head_size = min(HEAD_SIZE, wave_size)

    def keep_latest_expiring(slots: DataFrame) -> DataFrame:
        # A group is full exactly while its latest-expiring slots are all occupied, so the others can be dropped.
        latest = top_k_per_key(
            slots, group, [desc_nulls_first("until"), holder], capacity, "_place"
        )
        return latest.drop("_place").withColumn("status", lit("held"))

    def get_occupied_slots(processed: DataFrame, groups: DataFrame) -> DataFrame:
        allocated = semi_join(
            processed.filter("status IN ('held', 'admitted')"), groups, group
        )
        return keep_latest_expiring(allocated.drop("status").distinct())

    def carry_over_slots(remaining: DataFrame, processed: DataFrame) -> DataFrame:
        return union_all([remaining, get_occupied_slots(processed, remaining)])

    pending = requests.withColumn("status", lit("asked"))
    head_rows = top_k_per_key(pending, group, ["since"], head_size, "_turn").drop(
        "_turn"
    )
    head_rows = materialize(
        process_sorted_groups(
            head_rows.unionByName(keep_latest_expiring(held_slots)),
            group,
            ["since"],
            admit,
        )
    )
    hot_groups = head_rows.groupBy(*group).agg(
        count("*").alias("_walked"), F.max("since").alias("_reached")
    )
    hot_groups = hot_groups.filter(f"_walked >= {head_size}")
    if hot_groups.isEmpty():
        return head_rows.filter("status <> 'held'")

    slots = get_occupied_slots(head_rows, hot_groups)
    slots_by_group = slots.groupBy(*group).agg(
        collect_list(struct(holder, "until")).alias("_places")
    )
    tail_rows = lookup(
        pending, lookup(hot_groups, slots_by_group, group), group, "inner"
    ).filter("since > _reached")
    active_slots = (
        "filter(_places, place -> place.until IS NULL OR place.until > since)"
    )
    status_sql = f"""CASE WHEN array_contains({active_slots}.{holder}, {holder}) THEN 'repeated'
        WHEN size({active_slots}) >= {capacity} THEN 'full' ELSE status END"""
    tail_rows = materialize(
        tail_rows.withColumn("status", expr(status_sql)).select(*pending.columns)
    )
    results = [head_rows, tail_rows]
    unresolved = tail_rows.filter("status = 'asked'")
    if not unresolved.isEmpty():
        results.append(
            process_in_waves(
                unresolved.unionByName(slots),
                group,
                ["since"],
                admit,
                carry_over_slots,
                wave_size,
            )
        )
    return union_all(results).filter("status NOT IN ('held', 'asked')")


def _admit_sequentially(
    group: Sequence[str], holder: str, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key, slots = None, {}
    for batch in batches:
        columns = [
            batch.column(name).to_pylist()
            for name in (holder, "since", "until", "status", *group)
        ]
        statuses = []
        for holder_id, since, until, status, *key in zip(*columns):
            if key != current_key:
                current_key, slots = key, {}
            slots = {
                owner: expiry
                for owner, expiry in slots.items()
                if expiry is None or expiry > since
            }
            if status == "asked":
                status = (
                    "repeated"
                    if holder_id in slots
                    else "full" if len(slots) >= capacity else "admitted"
                )
            if status not in ("repeated", "full"):
                slots[holder_id] = until
            statuses.append(status)
        yield replace_columns(batch, status=statuses)
