"""Detect exact and approximate benchmark contamination in documents using q-gram filtering and banded alignment.

The filter follows Rasmussen, Stoye and Myers (2006). A passage of m characters that occurs with at most k edits
shares m - q + 1 - kq of its q-grams with the text, on k + 1 adjacent diagonals. Hits are counted in diagonal bands that
overlap by half, so one band contains them all. Only bands that reach the threshold are aligned, and no match is lost.
Each item's q-grams are indexed once, and a sliding window over each band's hits lets a passage start at any offset.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tablesmith.llm.arrays import (
    lengths_to_offsets,
    hash_ngrams,
    get_ngram_starts,
    find_group_offsets,
    mix,
    get_segment_ids,
    concat_ranges,
    iter_batch_slices,
)
from tablesmith.llm.corpus import broadcast_if_small, select_text_rows, sanitized_text
from tablesmith.llm.texts import CHUNK_BYTES, iter_text_chunks, normalize_code_points
from tablesmith.operators.joins import union_all
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.scratch import keeps_only_result, materialize

_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, passage bigint, edits bigint, short boolean"
)
_PASSAGES_PER_SEGMENT = 1 << 12
_HITS_PER_BATCH = 1 << 19
_BANDS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class LeakRule:
    """Leak matching criteria. Texts are lowercased, with whitespace and punctuation collapsed to single spaces.

    A passage is any ``passage_chars`` consecutive characters of an item. A document leaks the item if it contains a
    passage with at most ``error_rate`` edits per character. A shorter item is a single passage, and one with fewer than
    ``min_chars`` characters must match exactly. An item with fewer than ``min_chars`` UTF-8 bytes is *short*: it can
    match by chance, so it is reported but does not count as contamination. Null and empty items never match.
    """

    passage_chars: int = 80
    error_rate: float = 0.08
    q: int = 10
    min_chars: int = 24

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("0 < q <= min_chars <= passage_chars is required")
        if (
            not 0
            <= int(self.error_rate * self.passage_chars)
            < self.passage_chars // self.q
        ):
            raise ValueError(
                "at this error rate a passage need not keep any q-gram whole; lower q"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed in a passage of this length."""
        return np.int64(self.error_rate * length) * (length >= self.min_chars)

    def suited_to(self, length: int) -> "LeakRule":
        """Return this rule, or a copy with a smaller q if edits could leave no q-gram intact at this passage length."""
        max_q = length // (int(self.budget(length)) + 1)
        return self if max_q >= self.q else replace(self, q=1 << max_q.bit_length() - 1)


class _QGramIndex(NamedTuple):
    """Distinct item segments, concatenated in ``characters``, and their q-grams sorted by hash.

    A passage is identified by its start offset. ``lengths`` holds each segment's passage length, ``digests`` holds
    each passage's hash, and ``is_first`` marks the first occurrence of a passage's text within its segment.
    """

    items: pa.ListArray
    characters: np.ndarray
    bounds: np.ndarray
    piece_at: np.ndarray
    lengths: np.ndarray
    is_short: np.ndarray
    digests: np.ndarray
    is_first: np.ndarray
    grams: np.ndarray
    gram_places: np.ndarray
    has_prefix: np.ndarray
    prefix_shift: int


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark (item_id, text)``.

    ``n_passages`` counts the item's distinct matched passages, ``edits`` is the minimum edit distance, and ``short``
    flags short items. Tasks split the items into segments, which are broadcast in blocks of about ``block_chars``
    characters. Each block requires one scan of the documents, which are never shuffled. The scanning tasks build the
    index locally because it is about eight times the size of the block. Rows with the same ID, including null, count
    as one document or item.

    Empty input returns no rows, and other columns are ignored. Texts are never split: each is loaded in full by one
    task, using memory proportional to its length.
    """
    spark = docs.sparkSession
    texts = select_text_rows(docs)
    leak_dfs = [create_literal_df(spark, [], _LEAKS_SCHEMA)]
    for block in _iter_benchmark_blocks(benchmark, rule, block_chars):
        broadcast_block = spark.sparkContext.broadcast(block)
        leak_dfs.append(
            materialize(
                texts.mapInArrow(
                    partial(_search_partition, broadcast_block, rule), _LEAKS_SCHEMA
                )
            )
        )
        broadcast_block.destroy()
    aggregates = [
        count_distinct("passage").alias("n_passages"),
        *(F.min(name).alias(name) for name in ("edits", "short")),
    ]
    return union_all(leak_dfs).groupBy("doc_id", "item_id").agg(*aggregates)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, n_passages, edits, n_short_items)`` for each non-null document ID.

    Short items count only toward ``n_short_items``. Null and empty texts are never flagged, and an empty benchmark
    flags nothing.
    """
    leaks = find_leaks(docs, benchmark, rule)
    dfs = [
        select_text_rows(docs).select("doc_id"),
        leaks.filter("NOT short"),
        leaks.filter("short").select("doc_id", "short"),
    ]
    return (
        union_all(dfs)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            (count("edits") > 0).alias("contaminated"),
            count("edits").alias("n_items"),
            zeroifnull(F.sum("n_passages")).alias("n_passages"),
            F.min("edits").alias("edits"),
            count_if("short").alias("n_short_items"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows with a null or contaminated document ID, ignoring short items. All columns are preserved."""
    leaks = broadcast_if_small(
        find_leaks(docs, benchmark, rule).filter("NOT short").select("doc_id")
    )
    return docs.filter("doc_id IS NOT NULL").join(
        leaks, docs["doc_id"] == leaks["doc_id"], "left_anti"
    )


def _split_benchmark_items(
    rule: LeakRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split normalized items into bounded code point segments that overlap so each passage is in exactly one."""
    for chunk in iter_text_chunks(batches):
        code_points, offsets = normalize_code_points(chunk["text"])
        lengths = np.diff(offsets) - 2
        counts = np.where(
            lengths > 0,
            np.maximum(lengths - rule.passage_chars, 0) // _PASSAGES_PER_SEGMENT + 1,
            0,
        )
        rows = get_segment_ids(lengths_to_offsets(counts))
        starts = offsets[rows] + 1 + concat_ranges(0, counts) * _PASSAGES_PER_SEGMENT
        ends = np.minimum(
            starts + _PASSAGES_PER_SEGMENT + rule.passage_chars - 1,
            offsets[rows + 1] - 1,
        )
        segments = pa.array(
            [code_points[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].take(rows),
                "piece": segments,
                "chars": ends - starts,
            }
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, rule: LeakRule, block_chars: int
) -> Iterator[pa.Table]:
    """Yield benchmark segments as ``(item_id, piece, chars)`` tables, one block at a time."""
    items = benchmark.select(col("item_id").cast("bigint"), sanitized_text())
    segments = items.mapInArrow(
        partial(_split_benchmark_items, rule),
        "item_id bigint, piece binary, chars bigint",
    )
    segments = materialize(segments.distinct())
    num_blocks = -(-(segments.agg(F.sum("chars")).first()[0] or 0) // block_chars)
    for block_id in range(num_blocks):
        # Include the ID in the hash to avoid skewed blocks, even if a third of all IDs share the same text.
        if len(
            block := segments.filter(
                pmod(xxhash64("item_id", "piece"), lit(num_blocks)) == block_id
            ).toArrow()
        ):
            yield block


def _build_indexes_by_rule(
    block: pa.Table, rule: LeakRule
) -> dict[LeakRule, _QGramIndex]:
    """Group a block's segments by their length-adjusted rule and build one index per rule."""
    segments_by_rule = defaultdict(list)
    for item_id, segment, num_chars in zip(*block.to_pydict().values()):
        segments_by_rule[rule.suited_to(min(num_chars, rule.passage_chars))].append(
            (item_id, segment)
        )
    return {
        index_rule: _build_index(segments, index_rule)
        for index_rule, segments in segments_by_rule.items()
    }


def _build_index(
    segments: Sequence[tuple[int | None, bytes]], rule: LeakRule
) -> _QGramIndex:
    ids_by_segment = defaultdict(set)
    for item_id, segment in segments:
        ids_by_segment[segment].add(item_id)
    code_points = np.frombuffer(b"".join(ids_by_segment), np.uint32)
    offsets = lengths_to_offsets(
        np.array([len(segment) // code_points.itemsize for segment in ids_by_segment])
    )
    lengths = np.minimum(np.diff(offsets), rule.passage_chars)
    char_hashes = mix(code_points)
    digests = np.zeros(len(code_points), np.int64)
    is_first = np.zeros(len(code_points), bool)
    for start, end, length in zip(offsets, offsets[1:], lengths.tolist()):
        hashes = hash_ngrams(char_hashes[start:end], length).view(np.int64)
        digests[start : start + len(hashes)] = hashes
        is_first[start + np.unique(hashes, return_index=True)[1]] = True

    qgrams = hash_ngrams(code_points, rule.q)
    starts = get_ngram_starts(offsets, rule.q)
    starts = starts[np.argsort(qgrams[starts])]
    shift = max(32 - len(starts).bit_length() - 3, 0)
    has_prefix = np.zeros(1 << (32 - shift), bool)
    has_prefix[qgrams[starts] >> shift] = True
    item_ids = pa.array(
        [list(ids) for ids in ids_by_segment.values()], pa.list_(pa.int64())
    )
    is_short = np.array(
        [
            len(segment.decode("utf-32-le").encode()) < rule.min_chars
            for segment in ids_by_segment
        ]
    )
    passage_fields = (
        code_points,
        offsets,
        get_segment_ids(offsets).astype(np.int32),
        lengths,
        is_short,
        digests,
        is_first,
    )
    return _QGramIndex(
        item_ids,
        *passage_fields,
        qgrams[starts],
        starts.astype(np.int32),
        has_prefix,
        shift,
    )


def _search_partition(
    shared: Broadcast, rule: LeakRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexes = _build_indexes_by_rule(shared.value, rule)
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        normalized = normalize_code_points(chunk["text"])
        for index_rule, index in indexes.items():
            yield from _find_leaks(index, index_rule, chunk["doc_id"], *normalized)


def _find_leaks(
    index: _QGramIndex,
    rule: LeakRule,
    doc_ids: pa.Array,
    code_points: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for rows, passages, diagonals in _find_candidate_bands(
        index, rule, code_points, offsets
    ):
        edits = _compute_banded_edit_distances(
            index,
            rule,
            code_points,
            offsets[rows],
            offsets[rows + 1],
            passages,
            diagonals,
        )
        segment_ids = index.piece_at[passages]
        if len(
            matches := np.flatnonzero(edits <= rule.budget(index.lengths[segment_ids]))
        ):
            matches = matches[
                np.lexsort((edits[matches], passages[matches], rows[matches]))
            ]
            best_matches = matches[
                find_group_offsets(rows[matches], passages[matches])[:-1]
            ]
            item_ids = index.items.take(segment_ids[best_matches])
            item_matches = np.repeat(best_matches, item_ids.value_lengths().to_numpy())
            id_columns = {
                "doc_id": doc_ids.take(rows[item_matches]),
                "item_id": item_ids.flatten(),
            }
            match_columns = {
                "passage": index.digests[passages[item_matches]],
                "edits": edits[item_matches],
            }
            yield pa.record_batch(
                {
                    **id_columns,
                    **match_columns,
                    "short": index.is_short[segment_ids[item_matches]],
                }
            )


def _band_step(rule: LeakRule) -> int:
    return int(rule.budget(rule.passage_chars)) + 1


def _find_candidate_bands(
    index: _QGramIndex, rule: LeakRule, code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row, passage and lowest diagonal of each band with enough shared q-grams, in bounded batches."""
    qgrams = hash_ngrams(code_points, rule.q)
    positions = np.flatnonzero(index.has_prefix.take(qgrams >> index.prefix_shift))
    hit_starts = np.searchsorted(index.grams, qgrams[positions])
    hit_counts = np.searchsorted(index.grams, qgrams[positions], "right") - hit_starts
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    step = _band_step(rule)
    lookahead = rule.passage_chars + step
    diagonal_offset = int(np.diff(index.bounds).max()) + step
    shape = (
        len(offsets),
        len(index.lengths),
        (len(code_points) + diagonal_offset) // step + 1,
    )

    for hit_slice in iter_batch_slices(lengths_to_offsets(hit_counts), _HITS_PER_BATCH):
        # Extend the slice so that a match starting in this batch is counted in full.
        hit_slice = slice(
            hit_slice.start,
            np.searchsorted(positions, positions[hit_slice.stop - 1] + lookahead),
        )
        index_positions = index.gram_places[
            concat_ranges(hit_starts[hit_slice], hit_counts[hit_slice])
        ]
        segment_ids = index.piece_at[index_positions]
        band = (
            np.repeat(positions[hit_slice], hit_counts[hit_slice])
            - (index_positions - index.bounds[segment_ids])
            + diagonal_offset
        ) // step
        keys = np.ravel_multi_index(
            (
                np.repeat(row_indices[hit_slice], hit_counts[hit_slice]),
                segment_ids,
                band,
            ),
            shape,
        )
        keys, starts, counts = _find_candidate_passages(
            index, rule, np.concatenate([keys, keys - 1]), np.tile(index_positions, 2)
        )
        for band_slice in iter_batch_slices(
            lengths_to_offsets(counts), _BANDS_PER_BATCH
        ):
            passages = concat_ranges(starts[band_slice], counts[band_slice])
            if (is_first := index.is_first[passages]).any():
                rows, segment_ids, band = np.unravel_index(
                    np.repeat(keys[band_slice], counts[band_slice])[is_first], shape
                )
                yield rows, passages[
                    is_first
                ], band * step - diagonal_offset + passages[is_first] - index.bounds[
                    segment_ids
                ]


def _find_candidate_passages(
    index: _QGramIndex, rule: LeakRule, bands: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the band, start and size of disjoint passage ranges with enough of their band's hits at ``positions``."""
    order = np.lexsort((positions, bands))
    bands, positions = bands[order], positions[order]
    segment_ids = index.piece_at[positions]
    lengths = index.lengths[segment_ids]
    # A passage qualifies if it spans both a hit and the later hit at which the count reaches the q-gram threshold.
    last_hits = (
        np.arange(len(positions)) + lengths - rule.q - rule.budget(lengths) * rule.q
    )
    min_starts = np.maximum(
        positions.take(last_hits, mode="clip") + rule.q - lengths,
        index.bounds[segment_ids],
    )
    max_starts = np.minimum(positions, index.bounds[segment_ids + 1] - lengths)
    is_candidate = (
        (last_hits < len(positions))
        & (bands.take(last_hits, mode="clip") == bands)
        & (min_starts <= max_starts)
    )
    bands = bands[is_candidate]
    min_starts = min_starts[is_candidate]
    max_starts = max_starts[is_candidate]
    min_starts[1:] = np.maximum(
        min_starts[1:], np.where(bands[1:] == bands[:-1], max_starts[:-1] + 1, 0)
    )
    return bands, min_starts, max_starts - min_starts + 1


def _compute_banded_edit_distances(
    index: _QGramIndex,
    rule: LeakRule,
    code_points: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    passages: np.ndarray,
    diagonals: np.ndarray,
) -> np.ndarray:
    """Compute the minimum edit distance from each passage to any substring of its text, restricted to its band."""
    width = 2 * _band_step(rule)
    positions = diagonals + np.arange(rule.passage_chars + width)[:, None]
    text = np.where(
        (text_starts <= positions) & (positions < text_ends),
        code_points.take(positions, mode="clip"),
        0,
    )
    lengths = index.lengths[index.piece_at[passages]]
    band_offsets = np.arange(width, dtype=np.int32)[:, None]
    costs = np.zeros((width, len(passages)), np.int32)
    distances = np.zeros(len(passages), np.int64)
    characters = index.characters.take(
        passages + np.arange(lengths.max())[:, None], mode="clip"
    )
    for i, character in enumerate(characters):
        next_costs = costs + (text[i : i + width] != character)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
        if (finished := lengths == i + 1).any():
            distances[finished] = costs[:, finished].min(axis=0)
    return distances
