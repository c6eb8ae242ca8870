"""Self-join documents on hashed keys, such as shingles or anchors, without materializing pairs.

A posting is one occurrence of a key in a document. Postings are sharded by key, keys that occur only once are dropped,
and the remaining postings are reshuffled by document. Hot keys that would skew a shard are pre-aggregated, and their
postings are sharded by document instead.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablesmith.llm.arrays import find, find_group_offsets, mix, coalesce_arrays
from tablesmith.llm.shards import BLOCKS_SCHEMA, SHARD_ENTRIES, Shards
from tablesmith.llm.texts import iter_text_chunks

# Approximate bytes per word of prose, including whitespace. Only used to choose the number of shards.
BYTES_PER_WORD = 6
_MAX_HOT_KEYS = 1 << 20
_MIN_HOT_KEY_FREQUENCY = 64
# Key bits to keep beyond those needed to index the postings, so that few unique keys collide.
_SPARE_BITS = 12

PostingExtractor = Callable[[pa.RecordBatch], np.ndarray]


def summarize_shared_postings(
    texts: DataFrame,
    extract: PostingExtractor,
    estimated_postings: int,
    summarize: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Aggregate, per document, all postings with a repeated key, plus a few false positives from hash collisions.

    ``extract`` maps a batch of ``texts`` to a postings matrix with the rows: uniformly hashed 64-bit key, doc_id,
    optional payload. ``estimated_postings`` is the approximate total. ``summarize`` receives all shared postings for a
    set of documents as: doc_id, key frequency, leader, payload. The leader is a low doc_id representing the documents
    that contain the key. Frequency and leader may be approximate, but are consistent across all postings of a key.
    """
    spark = texts.sparkSession
    shards = Shards.holding(spark, estimated_postings)
    dropped_bits = max(64 - estimated_postings.bit_length() - _SPARE_BITS, 1)
    hot_keys = spark.sparkContext.broadcast(
        _find_hot_keys(texts, extract, estimated_postings)
    )

    def shard_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in coalesce_arrays(
            map(extract, iter_text_chunks(batches)), SHARD_ENTRIES
        ):
            shard_ids = shards.of(postings[0])
            hot_postings, hot_key_indices = find(hot_keys.value[0], postings[0])
            postings[0] = postings[0].view(np.uint64) >> dropped_bits
            # A negative key encodes an index into the hot key table.
            postings[0, hot_postings] = ~hot_key_indices
            shard_ids[hot_postings] = shards.of(mix(postings[1, hot_postings]))
            yield shards.deal(shard_ids, postings)

    def reshard_by_document(postings: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(postings[0])
        offsets = find_group_offsets(postings[0, order])
        counts = np.diff(offsets)
        keys = postings[0, order[offsets[:-1]]]
        is_shared = (counts > 1) | (keys < 0)
        postings = postings[1:, order[np.repeat(is_shared, counts)]]
        counts = counts[is_shared]
        keys = keys[is_shared]
        key_stats = np.stack(
            [counts, np.minimum.reduceat(postings[0], np.cumsum(counts) - counts)]
        )
        key_stats[:, keys < 0] = hot_keys.value[1:, ~keys[keys < 0]]
        return shards.deal(
            shards.of(mix(postings[0])),
            np.vstack([postings[0], key_stats.repeat(counts, 1), postings[1:]]),
        )

    by_document = shards.apply(
        texts.mapInArrow(shard_by_key, BLOCKS_SCHEMA),
        reshard_by_document,
        BLOCKS_SCHEMA,
    )
    return shards.apply(by_document, summarize, schema)


def _find_hot_keys(
    texts: DataFrame, extract: PostingExtractor, estimated_postings: int
) -> np.ndarray:
    """Return sorted hot keys with their frequencies and leaders. Each has over a millionth of the estimated postings."""

    def count_repeats_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, doc_ids in coalesce_arrays(
            (extract(chunk)[:2] for chunk in iter_text_chunks(batches)), SHARD_ENTRIES
        ):
            order = np.argsort(keys)
            offsets = find_group_offsets(keys[order])
            counts = np.diff(offsets)
            min_doc_ids = np.minimum.reduceat(doc_ids[order], offsets[:-1])
            repeated = np.flatnonzero(counts > 1)
            yield pa.record_batch(
                {
                    "key": keys[order[offsets[repeated]]],
                    "size": counts[repeated],
                    "leader": min_doc_ids[repeated],
                }
            )

    partial_counts = texts.mapInArrow(
        count_repeats_per_batch, "key bigint, size bigint, leader bigint"
    )
    totals = partial_counts.groupBy("key").agg(
        F.sum("size").alias("size"), F.min("leader")
    )
    hot_keys = totals.filter(
        col("size") > max(estimated_postings // _MAX_HOT_KEYS, _MIN_HOT_KEY_FREQUENCY)
    )
    return np.stack(
        [column.to_numpy() for column in hot_keys.toArrow().sort_by("key").columns]
    )
