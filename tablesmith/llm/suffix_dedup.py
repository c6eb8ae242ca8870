"""Deduplicate byte sequences across the corpus using suffix arrays (Lee et al., ACL 2022).

A global suffix array would shuffle many bytes per byte of text. Instead, suffixes are sharded by the anchor of their
first window, which co-locates those that share a window, and adjacent suffixes are shuffled as a single excerpt.
Suffixes with a unique anchor and later duplicates of a whole text or excerpt skip the shuffle. Each shard builds a
suffix array of its candidate duplicates, blockwise with a difference cover. Among adjacent entries that share a window,
the earliest in the corpus is the original and the rest are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tablesmith.llm.anchors import Winnowing, get_skew_threshold
from tablesmith.llm.arrays import (
    hash_ngrams,
    get_ngram_starts,
    find_group_offsets,
    lists,
    merge_spans,
    iter_batch_slices,
)
from tablesmith.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    select_text_rows,
)
from tablesmith.llm.groups import Groups, map_groups
from tablesmith.llm.spans import remove_spans
from tablesmith.llm.suffix_array import find_prefix_groups, suffix_buckets
from tablesmith.llm.texts import CHUNK_BYTES, flatten_bytes, split_bytes
from tablesmith.operators.selection import first_per_key
from tablesmith.sources.scratch import keeps_only_result, materialize

_CORPUS_ORDER = ("doc_id", "start")
_SPANS_SCHEMA = "doc_id bigint, starts array<int>, ends array<int>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    shard_suffixes: int = 1 << 20,
) -> DataFrame:
    """Remove every sequence of at least ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a lower ID or at a lower offset in the same document, including overlaps, and always
    refers to the original input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the merged removed ``spans`` and the
    ``kept`` bytes, which may contain partial characters. Null text is treated as empty, rows with a null ID are dropped,
    and duplicate IDs resolve to the maximum text value. ``anchor_bytes`` and ``shard_suffixes`` affect only performance.

    Empty input returns no rows, and other columns are ignored. Each text is loaded in full by a single task, using
    memory proportional to its length.
    """
    texts = deduplicate_by_id(select_text_rows(docs))
    duplicate_spans = _find_duplicate_spans(
        texts, Winnowing(min_bytes, min(anchor_bytes, min_bytes)), shard_suffixes
    )
    return remove_spans(texts, duplicate_spans, split_bytes).withColumnRenamed(
        "n_units", "n_bytes"
    )


@keeps_only_result
def _find_duplicate_spans(
    texts: DataFrame, winnowing: Winnowing, shard_suffixes: int
) -> DataFrame:
    """Return ``(doc_id, starts, ends)`` with the byte spans covering each document's duplicate windows."""
    digests = materialize(
        texts.selectExpr(
            "doc_id", "octet_length(text) AS size", "unhex(sha2(text, 256)) AS digest"
        )
    )
    exact_duplicates = materialize(
        _find_exact_duplicates(digests.filter(col("size") >= winnowing.window))
    )
    texts = texts.join(
        broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    runs = materialize(
        winnowing.recurring_runs(
            texts, _bytes_to_uint64, digests.agg(F.sum("size")).first()[0] or 0
        )
    )
    excerpts = winnowing.excerpts(texts, runs, split_bytes, thin=_deduplicate_excerpts)
    joined = runs.join(
        _original_suffixes(excerpts, winnowing, shard_suffixes), "doc_id", "left"
    )
    return joined.mapInArrow(
        partial(_build_duplicate_spans, winnowing.window), _SPANS_SCHEMA
    ).unionByName(exact_duplicates)


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return one full-text span per exact duplicate of an earlier document, since none of its windows is original."""
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return digests.join(originals, "doc_id", "left_anti").selectExpr(
        "doc_id", "array(0) AS starts", "array(size) AS ends"
    )


def _deduplicate_excerpts(excerpts: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the earliest occurrence of each excerpt. Text that repeats a short pattern has one excerpt per repetition."""
    excerpts = excerpts.sort_by([(name, "ascending") for name in _CORPUS_ORDER])
    return excerpts.take(_first_occurrence_indices(excerpts["excerpt"]))


def _first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """Return the index of the first occurrence of each distinct value, in ascending order."""
    return find_group_offsets(
        np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    )[:-1]


def _build_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build duplicate byte spans by subtracting the ranges of original windows from each document's runs."""

    def pack_row_offsets(column: pa.ListArray, values: pa.Array) -> np.ndarray:
        return (
            column.value_parent_indices().to_numpy().astype(np.int64) << 32
            | values.to_numpy()
        )

    for batch in batches:
        run_offsets, run_lengths, _ = batch["runs"].flatten().flatten()
        run_starts = pack_row_offsets(batch["runs"], run_offsets)
        original_starts, original_ends = (
            pack_row_offsets(batch[name], batch[name].flatten())
            for name in ("original_starts", "original_ends")
        )
        starts, stops = np.sort(np.append(run_starts, original_ends)), np.sort(
            np.append(run_starts + run_lengths.to_numpy(), original_starts)
        )
        starts, stops = merge_spans(starts[starts < stops], stops[starts < stops])
        span_offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        starts, ends = (
            lists(span_offsets, positions.astype(np.int32))
            for positions in (starts, stops + window - 1)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "starts": starts, "ends": ends}
        )


def _bytes_to_uint64(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return np.frombuffer(data, np.uint8).astype(np.uint64), offsets


@keeps_only_result
def _original_suffixes(
    excerpts: DataFrame, winnowing: Winnowing, shard_suffixes: int
) -> DataFrame:
    """Return, per document, the ranges of excerpt suffixes whose first window has no earlier occurrence."""
    window = winnowing.window
    anchor_sql = (
        f"xxhash64(substring(excerpt, offset + 1, {winnowing.anchor})) AS anchor"
    )
    distinct_excerpts = first_per_key(materialize(excerpts), ["excerpt"], _CORPUS_ORDER)
    window_count_sql = f"length(excerpt) - {window - 1} AS n"
    distinct_excerpts = materialize(
        distinct_excerpts.selectExpr(
            *_CORPUS_ORDER, "excerpt", anchor_sql, window_count_sql
        )
    )
    n_excerpts, n_suffixes = distinct_excerpts.agg(
        count("*"), zeroifnull(F.sum("n"))
    ).first()
    n_shards = max(
        -(-n_suffixes // shard_suffixes),
        excerpts.sparkSession.sparkContext.defaultParallelism,
    )

    def find_earliest_per_shard(df: DataFrame, with_bytes: bool) -> DataFrame:
        df = df.select(
            *_CORPUS_ORDER, "excerpt", pmod("anchor", lit(n_shards)).alias("shard")
        )
        schema = "doc_id bigint, start int, end int" + (
            ", excerpt binary" if with_bytes else ""
        )
        return map_groups(
            df,
            ["shard"],
            partial(_sort_shards, window, with_bytes),
            schema,
            _CORPUS_ORDER,
        )

    # A skewed anchor would overload its shard, so its excerpts are first spread across all shards and deduplicated
    # locally. The remaining suffixes are repartitioned individually by their full window and sorted with the rest.
    is_skewed = (count("*") > get_skew_threshold(distinct_excerpts, n_excerpts)) | (
        F.sum("n") > shard_suffixes
    )
    skewed_anchors = materialize(
        distinct_excerpts.groupBy("anchor")
        .agg(is_skewed.alias("crowded"))
        .filter("crowded")
    )
    skewed = distinct_excerpts.join(skewed_anchors, "anchor", "left_semi").withColumn(
        "anchor", xxhash64("excerpt")
    )
    windows = find_earliest_per_shard(skewed, with_bytes=True).selectExpr(
        "*", "explode(sequence(0, end - start - 1)) AS skip"
    )
    windows = windows.selectExpr(
        "doc_id",
        "start + skip AS start",
        f"substring(excerpt, skip + 1, {window}) excerpt",
    )
    non_skewed = distinct_excerpts.join(skewed_anchors, "anchor", "left_anti").drop("n")
    originals = find_earliest_per_shard(
        non_skewed.unionByName(windows.withColumn("anchor", xxhash64("excerpt"))),
        with_bytes=False,
    )
    return originals.groupBy("doc_id").agg(
        *(collect_list(name).alias(f"original_{name}s") for name in ("start", "end"))
    )


def _sort_shards(
    window: int, with_bytes: bool, shards: Groups
) -> Iterator[pa.RecordBatch]:
    for batches in shards:
        shard = pa.concat_batches(list(batches))
        data, offsets = flatten_bytes(shard["excerpt"])
        # Excerpts are in corpus order, so a window's lowest position is its earliest occurrence.
        unique_starts, candidate_starts = _split_by_hash_uniqueness(
            data, offsets, window
        )
        positions = np.sort(
            np.append(
                unique_starts, _find_earliest_suffixes(data, candidate_starts, window)
            )
        )
        excerpt_idx = np.searchsorted(offsets, positions, "right") - 1
        range_offsets = find_group_offsets(
            excerpt_idx, positions - np.arange(len(positions))
        )
        excerpt_idx = excerpt_idx[range_offsets[:-1]]
        range_starts = positions[range_offsets[:-1]]
        start = (
            shard["start"].to_numpy()[excerpt_idx] + range_starts - offsets[excerpt_idx]
        ).astype(np.int32)
        end = start + np.diff(range_offsets).astype(np.int32)
        originals = pa.record_batch(
            {"doc_id": shard["doc_id"].take(excerpt_idx), "start": start, "end": end}
        )
        if with_bytes:
            spans = zip(
                range_starts.tolist(),
                (range_starts + end - start + window - 1).tolist(),
            )
            originals = originals.append_column(
                "excerpt", pa.array([data[a:b] for a, b in spans], pa.binary())
            )
        yield originals


def _split_by_hash_uniqueness(
    data: bytes, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split window start positions into those with a unique hash (guaranteed unique) and candidate duplicates."""
    byte_values = np.frombuffer(data, np.uint8)
    hashes = []
    for rows in iter_batch_slices(offsets, CHUNK_BYTES // 8):
        batch_offsets = offsets[rows.start : rows.stop + 1]
        hashes.append(
            hash_ngrams(
                byte_values[batch_offsets[0] : batch_offsets[-1]].astype(np.uint32),
                window,
            )[get_ngram_starts(batch_offsets - batch_offsets[0], window)]
        )
    starts = get_ngram_starts(offsets, window)
    sorted_keys = np.sort(np.concatenate(hashes).astype(np.int64) << 32 | starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(sorted_keys >> 32) != 0
    is_unique = is_boundary[:-1] & is_boundary[1:]
    starts = sorted_keys & 0xFFFFFFFF
    return starts[is_unique], np.sort(starts[~is_unique])


def _find_earliest_suffixes(
    data: bytes, positions: np.ndarray, window: int
) -> np.ndarray:
    """Return the first of the sorted ``positions`` per distinct window, using a suffix array of only the covered bytes."""
    if not len(positions):
        return positions
    range_offsets = find_group_offsets(positions - np.arange(len(positions)))
    starts = positions[range_offsets[:-1]]
    ends = positions[range_offsets[1:] - 1] + window
    segments = pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.large_binary(),
    )
    first_indices = _first_occurrence_indices(segments)
    text, offsets = flatten_bytes(segments.take(first_indices))
    buckets = suffix_buckets(text, get_ngram_starts(offsets, window))
    earliest = np.concatenate(
        [
            np.minimum.reduceat(bucket, find_prefix_groups(text, bucket, window))
            for bucket in buckets
        ]
    )
    earliest.sort()
    return (
        earliest
        + (starts[first_indices] - offsets[:-1])[
            np.searchsorted(offsets, earliest, "right") - 1
        ]
    )
