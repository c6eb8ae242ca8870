"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplicate identical texts.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles. Each text is assigned to candidate
   neighbourhoods keyed by the leaders of its rarest shingles. A text with enough unique shingles is assigned to none.
3. Partition each neighbourhood into size bands, wide enough that similar sets fall in the same or adjacent bands, and
   split the bands into tiles of bounded size. A pair is compared only in its first shared neighbourhood.
4. Within a tile, use the Hamming distance between hashed bitmaps to get an upper bound on the overlap (Sandes, Teodoro
   and Melo, "Bitmap Filter", 2020). Verify the remaining candidates by intersecting their sorted shingle arrays.
5. Unless link counts are requested, skip pairs that the first few tiles have already connected.

No filter introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    least,
    lit,
    ln,
    sha2,
    unhex,
    when,
)

from tablesmith.llm.arrays import (
    lengths_to_offsets,
    find,
    hash_ngrams,
    find_group_offsets,
    lists,
    mix,
    get_segment_ids,
    concat_ranges,
)
from tablesmith.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    select_text_rows,
)
from tablesmith.llm.postings import summarize_shared_postings
from tablesmith.llm.texts import iter_text_chunks, split_words, hash_words
from tablesmith.llm.tiles import (
    Pairs,
    connect_buckets,
    partition_into_tiles,
    group_exact_duplicates,
    assign_components,
    link_tiles,
)
from tablesmith.sources.scratch import keeps_only_result, materialize

_BUCKET_KEYS = ("leader", "band")
# When sizing blocks, a text occupies one slot plus an extra slot per this many shingles.
_SHINGLES_PER_SLOT = 1000


@keeps_only_result
def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_texts: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words`` words
    yields one shingle. A null text or one without words yields none and is never linked. Rows with a null ID are
    dropped, and duplicate IDs are resolved by keeping the greatest text.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the connected component), ``n_links`` and
    ``kept`` (whether the document has that minimum ID). ``block_texts`` limits task memory without affecting results.

    Counting links requires comparing every pair in a group of near-duplicates. With ``count_links=False``, the cost is
    linear in the group size, ``n_links`` is omitted and the other columns are unchanged.

    Empty input returns no rows, and extra columns are ignored. Texts are never truncated or split across tasks, so
    each needs memory proportional to its length.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies in (0, 1], and a shingle has at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)

    @arrow_udf("bigint")
    def count_shingles(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            yield pa.array(np.diff(build_shingle_sets(chunk["text"], shingle_words)[1]))

    texts_df = deduplicate_by_id(select_text_rows(docs)).withColumnRenamed(
        "doc_id", "id"
    )
    members_df = group_exact_duplicates(texts_df, "id", unhex(sha2("text", 256)))
    distinct_df = texts_df.join(
        broadcast_if_small(
            members_df.filter("id = representative").select("id", "copies")
        ),
        "id",
    )
    distinct_df = materialize(
        distinct_df.select(
            "id", "copies", "text", count_shingles("text").alias("n_shingles")
        )
    )

    banded_df = _assign_size_bands(
        _assign_neighbourhoods(distinct_df, ratio, shingle_words), ratio
    )
    block_fraction = least(
        (1 + col("n_shingles") / _SHINGLES_PER_SLOT) / block_texts, lit(0.5)
    )
    payload_df = distinct_df.drop("n_shingles")
    find_pairs = partial(_similar_pairs, ratio, shingle_words)
    if count_links:
        links_df = link_tiles(
            partition_into_tiles(
                banded_df, _BUCKET_KEYS, block_fraction, needed="at_home"
            ).join(payload_df, "id"),
            _BUCKET_KEYS,
            find_pairs,
        )
    else:
        links_df = connect_buckets(
            banded_df,
            payload_df,
            _BUCKET_KEYS,
            block_fraction,
            find_pairs,
            needed="at_home",
        )
    clusters_df = assign_components(
        members_df, links_df, distinct_df.select("id", "n_shingles")
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "IF(n_shingles > 0, component_id, id) AS component_id",
        "IF(n_shingles > 0, n_links, 0) AS n_links",
        "n_shingles = 0 OR component_id = id AS kept",
    )
    return clusters_df if count_links else clusters_df.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row for the lowest ID in each near-duplicate cluster, preserving all columns."""
    kept_ids_df = (
        jaccard_classes(docs, threshold, shingle_words, count_links=False)
        .filter("kept")
        .select("doc_id")
    )
    deduped_df = deduplicate_by_id(docs)
    return deduped_df.join(
        broadcast_if_small(kept_ids_df),
        deduped_df["doc_id"] == kept_ids_df["doc_id"],
        "left_semi",
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts, lower=True)
    word_hashes = hash_words(words)
    word_counts = np.diff(words.bounds)
    # Zero-pad texts that have at least one word but too few for a full shingle.
    pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = (
        np.insert(word_hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
        if pad_lengths.any()
        else word_hashes
    )
    shingle_counts = np.maximum(word_counts + pad_lengths - width + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(word_counts + pad_lengths)[:-1], shingle_counts
    )
    offsets = lengths_to_offsets(shingle_counts)
    shingles = mix(hash_ngrams(padded, width)[starts])
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _assign_neighbourhoods(
    distinct_df: DataFrame, ratio: Fraction, width: int
) -> DataFrame:
    """Return ``(id, n_shingles, leader, earlier)`` per text and neighbourhood; ``earlier`` lists its lower leaders."""

    def build_postings(chunk: pa.RecordBatch) -> np.ndarray:
        shingles, offsets = build_shingle_sets(chunk["text"], width)
        return np.stack(
            [
                shingles.view(np.int64),
                np.repeat(chunk["id"].to_numpy(), np.diff(offsets)),
            ]
        )

    total_shingles = distinct_df.agg(F.sum("n_shingles")).first()[0] or 0
    schema = "id bigint, ranked array<struct<leader: bigint, rank: bigint>>"
    ranked_df = summarize_shared_postings(
        distinct_df.select("id", "text"),
        build_postings,
        total_shingles,
        _rank_leaders,
        schema,
    )
    # A similar text shares at least threshold * size shingles, so the rarest shared one has at least that rank.
    prefix_expr = f"filter(ranked, shingle -> shingle.rank * {ratio.denominator} >= n_shingles * {ratio.numerator})"
    sized_df = ranked_df.join(distinct_df.select("id", "n_shingles"), "id")
    leaders_df = materialize(
        sized_df.selectExpr(
            "id",
            "n_shingles",
            f"sort_array(array_distinct({prefix_expr}.leader)) AS leaders",
        )
    )
    exploded_df = leaders_df.selectExpr("*", "posexplode(leaders) AS (place, leader)")
    return exploded_df.selectExpr(
        "id", "n_shingles", "leader", "slice(leaders, 1, place) AS earlier"
    )


def _rank_leaders(postings: np.ndarray) -> pa.RecordBatch:
    """Rank each text's shared shingles by descending frequency, keeping the last rank in each run of equal leaders."""
    ids, _, leaders = postings[:, np.lexsort((postings[2], -postings[1], postings[0]))]
    text_offsets = find_group_offsets(ids)
    run_ends = find_group_offsets(ids, leaders)[1:] - 1
    ranked = pa.StructArray.from_arrays(
        [leaders[run_ends], concat_ranges(1, np.diff(text_offsets))[run_ends]],
        ["leader", "rank"],
    )
    return pa.record_batch(
        {
            "id": ids[text_offsets[:-1]],
            "ranked": lists(np.searchsorted(run_ends, text_offsets), ranked),
        }
    )


def _assign_size_bands(members_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Assign each text to its primary size band (flagged ``at_home``) and replicate it to the band below."""
    # Widen the bands slightly so that rounding errors cannot put similar texts two bands apart.
    primary_band = floor(ln("n_shingles") / (math.log(1 / ratio) + 1e-6))
    replicated_df = members_df.withColumn("at_home", explode(lit([True, False])))
    return replicated_df.withColumn(
        "band", when(col("at_home"), primary_band).otherwise(primary_band - 1)
    )


def _similar_pairs(
    ratio: Fraction, width: int, tile: pa.RecordBatch, compared: np.ndarray
) -> Pairs:
    is_primary = tile["at_home"].to_numpy(zero_copy_only=False)
    sizes = tile["n_shingles"].to_numpy()
    left, right = np.nonzero(
        compared
        & (is_primary[:, None] | is_primary)
        & ~_already_compared_mask(tile["earlier"])
    )

    def filter_candidates(diff_counts: np.ndarray) -> Pairs:
        """Return the pairs that meet the threshold given these symmetric difference sizes."""
        scaled_limit = (sizes[left] + sizes[right]) * (
            ratio.denominator - ratio.numerator
        )
        meets_threshold = (
            diff_counts * (ratio.denominator + ratio.numerator) <= scaled_limit
        )
        return left[meets_threshold], right[meets_threshold]

    left, right = filter_candidates(np.abs(sizes[left] - sizes[right]))
    if not len(left):
        return left, right
    shingles, offsets = build_shingle_sets(tile["text"], width)
    bitmaps = _build_bitmaps(shingles, offsets)
    left, right = filter_candidates(
        np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1, dtype=np.int64)
    )
    if len(left) > 4 * len(tile):
        shingles, offsets = _diff_from_majority(shingles, offsets)
    return filter_candidates(_count_exact_differences(shingles, offsets, left, right))


def _already_compared_mask(earlier: pa.ListArray) -> np.ndarray:
    leaders, leader_indices = np.unique(
        earlier.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(earlier), len(leaders)), np.float32)
    membership[earlier.value_parent_indices().to_numpy(), leader_indices] = 1
    return membership @ membership.T > 0


def _build_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each set to a bitmap with at least one bit per shingle. Each differing bit implies an unshared shingle."""
    index_bits = max(int(np.diff(offsets).max()).bit_length(), 7)
    bits = np.zeros((len(offsets) - 1, 1 << index_bits), bool)
    bits[get_segment_ids(offsets), (shingles >> (64 - index_bits)).view(np.int64)] = (
        True
    )
    return np.packbits(bits, axis=1).view(np.uint64)


def _diff_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """XOR each set with the majority shingles, shrinking near-duplicates while preserving pairwise differences."""
    values, counts = np.unique(shingles, return_counts=True)
    majority = values[2 * counts >= len(offsets)]
    deltas = [
        np.setxor1d(shingle_set, majority, assume_unique=True)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    return np.concatenate(deltas), lengths_to_offsets([len(delta) for delta in deltas])


def _count_exact_differences(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's symmetric difference size, batching the sorted-array intersections by left set."""
    sizes = np.diff(offsets)
    overlaps = np.zeros(len(left), np.int64)
    for start, end in pairwise(find_group_offsets(left).tolist()):
        left_index = left[start]
        right_indices = right[start:end]
        match_indices, _ = find(
            shingles[offsets[left_index] : offsets[left_index + 1]],
            shingles[concat_ranges(offsets[right_indices], sizes[right_indices])],
        )
        overlaps[start:end] = np.diff(
            np.searchsorted(match_indices, lengths_to_offsets(sizes[right_indices]))
        )
    return sizes[left] + sizes[right] - 2 * overlaps
