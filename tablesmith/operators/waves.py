"""Stateful processing of events whose results depend on earlier results in the same group.

Window functions cannot express this, so each group must be processed sequentially. Groups run in parallel,
and a group too large for one task is split into bounded chunks (waves), each resuming from the materialized
results of earlier waves. This bounds task memory and recomputation after executor loss, even for skewed groups.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tablesmith.operators.joins import semi_join, without_keys
from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.sources.scratch import materialize

# Maximum number of events from one group that a single task processes.
WAVE_SIZE = 1_000_000

BatchProcessor = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def process_sorted_groups(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    processor: BatchProcessor,
) -> DataFrame:
    """Apply ``processor`` to Arrow batches of events sorted by ``keys`` and ``order`` to fill in their results.

    The caller must ensure that each group fits in a single task.
    """
    # Repartition on a hash: Spark removes a shuffle on the keys themselves if the input appears partitioned by them,
    # and adaptive query execution may then redistribute that input, since mapInArrow has no required distribution.
    sorted_events = events.repartition(xxhash64(*keys)).sortWithinPartitions(
        *keys, *order
    )
    return sorted_events.mapInArrow(processor, events.schema.toNullable())


def replace_columns(batch: pa.RecordBatch, **columns: Sequence) -> pa.RecordBatch:
    """Return a record batch with the values of the given columns replaced."""
    for name, values in columns.items():
        batch = batch.set_column(
            batch.schema.get_field_index(name),
            name,
            pa.array(values, batch.column(name).type),
        )
    return batch


def process_in_waves(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    processor: BatchProcessor,
    resume: Callable[[DataFrame, DataFrame], DataFrame],
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Run ``process_sorted_groups`` on groups of any size, splitting large groups into waves.

    ``resume(pending, processed)`` updates pending events with the results of earlier ones; any rows it adds
    are assigned to the first pending wave. Waves are split in half recursively, so each event is updated only
    a logarithmic number of times.
    """

    def process_waves(df: DataFrame, first_wave: int, num_waves: int) -> DataFrame:
        if num_waves == 1:
            return materialize(
                process_sorted_groups(df.drop("_wave"), keys, order, processor)
            )
        half = num_waves // 2
        in_second_half = (col("_wave") >= first_wave + half).eqNullSafe(True)
        processed = process_waves(df.filter(~in_second_half), first_wave, half)
        pending = materialize(resume(df.filter(in_second_half), processed))
        return materialize(
            processed.unionByName(
                process_waves(pending, first_wave + half, num_waves - half)
            )
        )

    large_groups = events.groupBy(*keys).count().filter(f"count > {wave_size}")
    max_group_size = large_groups.agg(F.max("count")).first()[0]
    if max_group_size is None:
        return process_waves(events, 0, 1)
    with_waves = running_aggregates(
        semi_join(events, large_groups, keys),
        keys,
        order,
        _wave=RunningAggregate("sum", "1"),
    )
    with_waves = materialize(
        with_waves.withColumn("_wave", expr(f"_wave div {wave_size}"))
    )
    small_group_results = process_waves(without_keys(events, large_groups, keys), 0, 1)
    return small_group_results.unionByName(
        process_waves(with_waves, 0, ceil(max_group_size / wave_size))
    )
