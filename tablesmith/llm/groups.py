"""Process many small groups with one Python call per partition instead of one call per group."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tablesmith.llm.arrays import find_group_offsets

Groups = Iterator[Iterator[pa.RecordBatch]]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Groups], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Repartition by integer ``keys`` and pass each partition's groups to ``func`` as batch streams sorted by ``order``."""

    def split_batches_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(find_group_offsets(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        return func(
            map(itemgetter(1), group)
            for _, group in groupby(split_batches_by_key(batches), itemgetter(0))
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
