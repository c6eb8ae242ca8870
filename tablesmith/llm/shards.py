"""Shuffle per-word corpus entries as compressed blocks instead of individual rows.

Entries are the columns of an int64 matrix whose first row holds the keys. Each task sorts a batch of entries by shard
and emits one binary block per shard. The shard count scales with the data, so shard size does not grow.
"""

import math
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tablesmith.llm.arrays import find_group_offsets, coalesce_arrays
from tablesmith.llm.groups import Groups, map_groups

BLOCKS_SCHEMA = "shard bigint, block binary"
SHARD_ENTRIES = 1 << 20
_SHAPE_HEADER_FORMAT = "<qq"


def pack(entries: np.ndarray) -> bytes:
    """Delta-encode the keys, split the entries into byte planes and compress with zstd. Sorted keys compress best."""
    encoded = np.array(entries, "<i8", order="C")
    encoded[0, 1:] -= entries[0, :-1]
    planes = encoded.view(np.uint8).reshape(*encoded.shape, 8).transpose(0, 2, 1)
    return struct.pack(_SHAPE_HEADER_FORMAT, *encoded.shape) + pa.compress(
        np.ascontiguousarray(planes), "zstd", asbytes=True
    )


def unpack(block: bytes) -> np.ndarray:
    """Decode a block produced by ``pack`` into the original entries."""
    n_fields, n_entries = struct.unpack_from(_SHAPE_HEADER_FORMAT, block)
    planes = np.frombuffer(
        pa.decompress(
            block[struct.calcsize(_SHAPE_HEADER_FORMAT) :],
            8 * n_fields * n_entries,
            "zstd",
        ),
        np.uint8,
    )
    entries = np.zeros((n_fields, n_entries), "<i8")
    byte_view = entries.view(np.uint8).reshape(n_fields, n_entries, 8)
    for plane_idx, plane in enumerate(planes.reshape(8 * n_fields, n_entries)):
        if np.count_nonzero(plane):
            byte_view[plane_idx // 8, :, plane_idx % 8] = plane
    np.cumsum(entries[0], out=entries[0])
    return entries


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Lazily decode the ``block`` column, yielding one entry matrix per block."""
    return (unpack(block.as_py()) for batch in batches for block in batch["block"])


@dataclass(frozen=True)
class Shards:
    """A partitioner over ``count`` shards. Above ``fan_out`` shards, a multi-stage shuffle keeps blocks large."""

    count: int
    fan_out: int = 2048

    @classmethod
    def holding(cls, spark: SparkSession, n_entries: int) -> "Shards":
        """Create a partitioner sized for ``n_entries``, with at least one shard per core."""
        return cls(
            max(-(-n_entries // SHARD_ENTRIES), spark.sparkContext.defaultParallelism)
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID for each 64-bit hash by range-partitioning the hash space."""
        return ((hashes.view(np.uint64) >> 32) * np.uint64(self.count) >> 32).view(
            np.int64
        )

    def deal(self, shard_ids: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
        """Partition a task's entries by ``shard_ids`` and pack them into ``BLOCKS_SCHEMA`` rows for the shuffle."""
        return _pack_blocks(shard_ids, entries, self._strides()[0])

    def apply(
        self,
        blocks: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks produced by ``deal`` and call ``func`` with all entries of each non-empty shard."""
        for stride, next_stride in pairwise(self._strides()):
            salted = blocks.withColumn("lane", spark_partition_id() % stride)
            blocks = map_groups(
                salted,
                ["shard", "lane"],
                partial(_reroute_blocks, next_stride),
                BLOCKS_SCHEMA,
            )

        def process_shards(shards: Groups) -> Iterator[pa.RecordBatch]:
            return (func(np.hstack(list(unpack_blocks(shard)))) for shard in shards)

        return map_groups(blocks, ["shard"], process_shards, schema)

    def _strides(self) -> list[int]:
        """Return the number of adjacent shards that share a block at each shuffle stage."""
        n_stages = max(math.ceil(math.log(self.count, self.fan_out)), 1)
        stage_fan_out = math.ceil(self.count ** (1 / n_stages))
        return [
            stage_fan_out**remaining_stages
            for remaining_stages in reversed(range(n_stages))
        ]


def _pack_blocks(
    shard_ids: np.ndarray, entries: np.ndarray, stride: int
) -> pa.RecordBatch:
    if stride > 1:
        entries = np.vstack([entries, shard_ids])
        shard_ids = shard_ids // stride
    # Each stage has few destinations, so the low 16 bits distinguish them and allow a radix sort.
    order = np.argsort(shard_ids.astype(np.uint16), kind="stable")
    offsets = find_group_offsets(shard_ids[order])
    blocks = []
    for start, end in pairwise(offsets):
        block_entries = entries.take(order[start:end], axis=1)
        blocks.append(pack(block_entries.take(np.argsort(block_entries[0]), axis=1)))
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]],
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _reroute_blocks(stride: int, lanes: Groups) -> Iterator[pa.RecordBatch]:
    for batches in lanes:
        for entries in coalesce_arrays(unpack_blocks(batches), SHARD_ENTRIES):
            yield _pack_blocks(entries[-1], entries[:-1], stride)
