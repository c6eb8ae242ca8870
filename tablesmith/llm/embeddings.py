"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, STOC 2002), exact cosines and connected components.

A vector's signature in a hash table has one sign bit for each of the table's hyperplanes. Vectors with the same label
and signature share a bucket and are compared in tiles of bounded size.

1. Real embeddings are anisotropic, which skews bucket sizes. Bucket sizes are therefore measured, and hyperplanes are
   added to each table as long as that reduces the cost.
2. Only a sketch of 256 additional sign bits is shuffled per table. Similar vectors have a small Hamming distance.
3. A full vector is fetched only for buckets where its sketch matched another. Candidates are then verified by exact
   cosine similarity, and each pair is counted only in the first table where it collides.
"""

import math
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    size,
    xxhash64,
)

from tablesmith.llm.arrays import lists
from tablesmith.llm.corpus import deduplicate_by_id
from tablesmith.llm.tiles import (
    PairMatcher,
    Pairs,
    partition_into_tiles,
    group_exact_duplicates,
    assign_components,
    link_tiles,
)
from tablesmith.operators.joins import union_all
from tablesmith.sources.scratch import keeps_only_result, materialize

_BUCKET_KEYS = ("scope", "table", "signature")
_LEAST_PLANES, _MOST_PLANES = 8, 63
_VECTORS_PER_BUCKET = 128
# Each table shuffles one row per vector, so limit how many tables are on disk at a time.
_TABLES_PER_PASS = 8
_COMPONENTS_PER_BATCH = 1024
_SKETCH_WORDS = 4
# Fraction of the false negative budget allocated to the sketch filter; the rest goes to the hash tables.
_SKETCH_MISS_RATE = 0.1
# Tables and sketches draw their hyperplanes from independent random streams.
_FOR_TABLES, _FOR_SKETCHES = 1, 2


class LshParams(NamedTuple):
    """The number of hash ``tables``, ``planes`` per table, and the resulting ``bucket_size`` averaged over vectors."""

    planes: int
    tables: int
    bucket_size: float

    @property
    def cost(self) -> float:
        """Estimated comparisons per vector, counting each shuffle as one bucket of the target size."""
        return self.tables * (_VECTORS_PER_BUCKET + self.bucket_size)


def estimate_lsh_shape(
    num_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the hyperplane count that keeps uniform buckets small and the table count for ``recall`` at ``threshold``."""
    planes = max((num_vectors // _VECTORS_PER_BUCKET).bit_length(), _LEAST_PLANES)
    return planes, _count_required_tables(planes, threshold, recall)


def fit_lsh_params(
    vectors: DataFrame, threshold: float, recall: float, seed: int = 0
) -> LshParams:
    """Add hyperplanes until buckets are near the target size, measured on all ``(scope, embedding)`` rows.

    Only the first few tables are measured. Hyperplanes cannot separate true near-duplicates, so the search also stops
    once the extra tables needed to maintain ``recall`` would cost more than the smaller buckets save.
    """
    probes = materialize(
        vectors.select(
            "scope",
            _compute_lsh_signatures(_MOST_PLANES, _TABLES_PER_PASS, seed).alias(
                "signatures"
            ),
        )
    )
    probes = probes.selectExpr("scope", "posexplode(signatures) AS (table, signature)")

    def evaluate_params(planes: int) -> LshParams:
        buckets = probes.groupBy(
            "scope", "table", col("signature").bitwiseAND((1 << planes) - 1)
        ).count()
        bucket_size = buckets.selectExpr(
            "sum(double(count) * count) / sum(count)"
        ).first()[0]
        return LshParams(
            planes, _count_required_tables(planes, threshold, recall), bucket_size or 0
        )

    max_scope_size = (
        vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    best = evaluate_params(estimate_lsh_shape(max_scope_size, threshold, recall)[0])
    while best.bucket_size > 2 * _VECTORS_PER_BUCKET:
        extra_planes = math.ceil(math.log2(best.bucket_size / _VECTORS_PER_BUCKET))
        candidate = evaluate_params(min(best.planes + extra_planes, _MOST_PLANES))
        if candidate.cost >= best.cost:
            break
        best = candidate
    return best


@keeps_only_result
def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
    block_vectors: int = 512,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows by linking same-label vectors with cosine similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, more similar pairs with higher probability,
    and pairs below it are never linked. Returns ``vec_id``, ``n_links``, ``component_id`` (the lowest ID in the
    connected component) and ``kept``.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has no label.
    Vectors of different dimensions are never linked. Rows with a null ID are dropped, and the greatest vector is kept
    for duplicate IDs. ``block_vectors`` bounds task memory and does not affect the result.

    Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold lies in (0, 1] and the recall in (0, 1)")
    deduplicated_df = deduplicate_by_id(
        embeddings.select(
            col("vec_id").cast("bigint").alias("id"), "embedding", "label"
        ),
        "id",
    )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    valid_df = deduplicated_df.filter(
        isnotnull("label") & (squared_norm > 0) & (squared_norm < math.inf)
    )
    digest = array(*(xxhash64(lit(salt), "label", "embedding") for salt in (0, 1)))
    members = group_exact_duplicates(valid_df, "id", digest)
    scope = xxhash64("label", size("embedding")).alias("scope")
    vectors = valid_df.join(members.filter("id = representative"), "id").select(
        "id", "copies", "embedding", scope
    )
    vectors = materialize(vectors)

    sketch_miss_rate = (1 - recall) * _SKETCH_MISS_RATE
    planes, tables, _ = fit_lsh_params(
        vectors, threshold, recall + sketch_miss_rate, seed
    )
    hash_columns = {
        "signatures": _compute_lsh_signatures(planes, tables, seed),
        "sketch": _compute_lsh_signatures(64, _SKETCH_WORDS, seed, _FOR_SKETCHES),
    }
    signatures = materialize(vectors.withColumns(hash_columns).drop("embedding"))

    sketch_matcher = partial(
        _filter_pairs_by_sketch, _max_hamming_distance(threshold, sketch_miss_rate)
    )
    sketches = signatures.selectExpr(
        "*", "posexplode(signatures) AS (table, signature)"
    ).drop("signatures")
    candidate_edges = _find_edges(sketches, tables, block_vectors, sketch_matcher)

    candidate_tables = materialize(
        candidate_edges.groupBy("id").agg(collect_set("table").alias("tables"))
    )
    candidate_vectors = materialize(
        vectors.join(candidate_tables, "id").join(
            signatures.select("id", "signatures"), "id"
        )
    )
    hashed_df = candidate_vectors.withColumn("table", explode("tables")).selectExpr(
        *vectors.columns,
        "table",
        "signatures[table] AS signature",
        "slice(signatures, 1, table) AS earlier"
    )
    edges = (
        candidate_edges
        if candidate_tables.isEmpty()
        else _find_edges(
            hashed_df, tables, block_vectors, partial(_close_pairs, threshold)
        )
    )
    return (
        deduplicated_df.select("id")
        .join(assign_components(members, edges, vectors.select("id")), "id", "left")
        .selectExpr(
            "id AS vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component_id, id) AS component_id",
            "coalesce(component_id, id) = id AS kept",
        )
    )


def _count_required_tables(planes: int, threshold: float, recall: float) -> int:
    collision_prob = (1 - math.acos(threshold) / math.pi) ** planes
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with probability <= ``miss_rate``."""
    bits = 64 * _SKETCH_WORDS
    flip_prob = math.acos(threshold) / math.pi
    probabilities = (
        math.comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
        for k in range(bits, 0, -1)
    )
    return sum(tail_prob > miss_rate for tail_prob in accumulate(probabilities))


def _find_edges(
    hashed_df: DataFrame, tables: int, block_vectors: int, link: PairMatcher
) -> DataFrame:
    """Apply the ``link`` matcher to the tiles of all hash tables, a few tables per pass."""
    pass_starts = range(0, tables, _TABLES_PER_PASS)
    pass_dfs = (
        hashed_df.filter(col("table").between(start, start + _TABLES_PER_PASS - 1))
        for start in pass_starts
    )
    row_weight = lit(1 / block_vectors)
    return union_all(
        link_tiles(
            partition_into_tiles(df, _BUCKET_KEYS, row_weight),
            _BUCKET_KEYS,
            link,
            keep=["table"],
        )
        for df in pass_dfs
    )


def _to_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _compute_lsh_signatures(
    planes: int, tables: int, seed: int, rng_stream: int = _FOR_TABLES
) -> Column:
    """Compute the signature of ``embedding`` in each table. Using fewer planes gives the same signature's low bits."""

    @arrow_udf("array<bigint>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        signatures = np.zeros((len(embeddings), tables), np.int64)
        for length in np.unique(lengths):
            split_points = range(_COMPONENTS_PER_BATCH, length, _COMPONENTS_PER_BATCH)
            blocks = np.split(
                _to_matrix(embeddings.filter(lengths == length)).astype(np.float64),
                split_points,
                axis=1,
            )
            for table in range(tables):
                projections = sum(
                    block
                    @ np.random.default_rng([seed, table, n, rng_stream])
                    .standard_normal((planes, block.shape[1]))
                    .T
                    for n, block in enumerate(blocks)
                )
                signatures[lengths == length, table] = (projections > 0) @ (
                    1 << np.arange(planes)
                )
        return lists(np.arange(len(embeddings) + 1) * tables, signatures.ravel())

    return hash_embeddings("embedding")


def _filter_pairs_by_sketch(
    most_differences: int, tile: pa.RecordBatch, compared: np.ndarray
) -> Pairs:
    hamming_distances = np.zeros(compared.shape, np.uint16)
    for word in _to_matrix(tile["sketch"]).view(np.uint64).T:
        hamming_distances += np.bitwise_count(word[:, None] ^ word)
    return np.nonzero(compared & (hamming_distances <= most_differences))


def _close_pairs(threshold: float, tile: pa.RecordBatch, compared: np.ndarray) -> Pairs:
    vectors = _to_matrix(tile["embedding"]).astype(np.float64)
    dot_products = vectors @ vectors.T
    norms = np.sqrt(dot_products.diagonal())
    left, right = np.nonzero(
        compared & (dot_products / np.outer(norms, norms) >= threshold)
    )
    if len(left):
        for signature in _to_matrix(tile["earlier"]).T:
            is_new_pair = signature[left] != signature[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
    return left, right
