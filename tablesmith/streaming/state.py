"""Constraints enforced across micro-batches using Spark's keyed state."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, substring, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_MAX_BUFFERED_ROWS = 500_000


def cap_per_key(
    stream_df: DataFrame, key_col: str, member_col: str, order_col: str, cap: int
) -> DataFrame:
    """Return the rows for the first ``cap`` distinct members per key in a stream, with a 1-based rank in ``place``.

    ``member_col`` and ``order_col`` are integer columns; the latter orders rows within a batch. Rows with a null in any
    of the three columns are dropped. To limit skew from hot keys, each task prunes its rows to the first ``cap``
    members per key before the shuffle.

    Each batch reads only the state for its own keys. Every state row costs a Python call of a few milliseconds, so keys
    that differ only in their last byte are bucketed into one row: at most 257 keys, or ten if they are numeric.
    """
    non_null_df = stream_df.select(key_col, member_col, order_col).dropna()
    candidates = non_null_df.mapInArrow(
        partial(_select_earliest_candidates, cap), non_null_df.schema
    )
    key_type = non_null_df.schema[key_col].dataType.simpleString()
    key_bytes = col(key_col).cast("string").cast("binary")
    by_key_prefix = candidates.withColumn(
        "_stem", xxhash64(substring(key_bytes, 1, length(key_bytes) - 1))
    ).groupBy("_stem")
    return by_key_prefix.applyInPandasWithState(
        partial(_admit_new_members, cap),
        f"`{key_col}` {key_type}, `{member_col}` bigint, `{order_col}` bigint, place int",
        f"keys array<{key_type}>, members array<array<bigint>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _select_earliest_candidates(
    cap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune each buffer of rows to the earliest ``cap`` distinct members per key.

    Even if some of them are already in state, that leaves enough new members to fill the key's remaining slots.
    """

    def prune(table: pa.Table) -> list[pa.RecordBatch]:
        key_col, member_col, order_col = table.column_names
        deduplicated = table.group_by(
            [key_col, member_col], use_threads=False
        ).aggregate([(order_col, "min")])
        ordered = deduplicated.rename_columns(table.column_names).sort_by(
            [(key_col, "ascending"), (order_col, "ascending")]
        )
        within_cap = np.ones(len(ordered), bool)
        within_cap[cap:] = pc.not_equal(
            ordered[key_col][cap:], ordered[key_col][: max(len(ordered) - cap, 0)]
        )
        return ordered.filter(within_cap).to_batches()

    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _MAX_BUFFERED_ROWS:
            yield from prune(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if buffer:
        yield from prune(pa.Table.from_batches(buffer))


def _admit_new_members(
    cap: int, _stem: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add each key's earliest new members to the state, up to a total of ``cap``, and emit them."""
    members = defaultdict(list, zip(*state.get) if state.exists else ())
    candidates_by_key = defaultdict(dict)
    for frame in frames:
        for key, member, order, _ in frame.to_numpy(object).tolist():
            if member not in members[key]:
                candidates = candidates_by_key[key]
                candidates[member] = min(order, candidates.get(member, order))
                if len(members[key]) + len(candidates) > cap:
                    del candidates[max(candidates, key=candidates.get)]
    accepted_rows = []
    for key, candidates in candidates_by_key.items():
        for member in sorted(candidates, key=candidates.get):
            members[key].append(member)
            accepted_rows.append((key, member, candidates[member], len(members[key])))
    if accepted_rows:
        state.update((list(members), list(members.values())))
        yield pd.DataFrame(
            accepted_rows, columns=[*frame.columns[:-1], "place"], dtype=object
        )
