import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tablesmith.llm import embeddings, jaccard
from tablesmith.llm.embeddings import (
    embedding_classes,
    fit_lsh_params,
    estimate_lsh_shape,
)
from tablesmith.llm.jaccard import jaccard_classes
from tablesmith.sources.inputs import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    max_text_by_id,
    documents,
    tangled_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected_clusters(rows, threshold, shingle_size):
    shingle_sets = {
        doc_id: brute_force.shingles(text, shingle_size)
        for doc_id, text in max_text_by_id(rows).items()
    }

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap > 0 and Fraction(overlap, len(a) + len(b) - overlap) >= threshold

    clusters = brute_force.classes(shingle_sets, is_similar)
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, n_links, min_id == doc_id)
        for doc_id, (n_links, min_id) in clusters.items()
    ]


def test_jaccard_classes_match_brute_force_across_multiple_tiles(spark):
    # The first two share 8 of 10 shingles, exactly the threshold; the third shares 7 of 9 with the second.
    boundary_texts = [
        "a b c d e f g h i j k l m n",
        "a b c d e f g h i j k l",
        "z b c d e f g h i j k l",
    ]
    rows = [*tangled_documents(), *enumerate(boundary_texts, 20_000)]
    expected = expected_clusters(rows, Fraction(4, 5), 5)
    assert (20_001, 8, 20_000, 1, False) in expected and (
        20_002,
        8,
        20_002,
        0,
        True,
    ) in expected
    assert_rows(jaccard_classes(documents(spark, rows), block_texts=32), expected)


def test_jaccard_classes_match_brute_force_with_high_shingle_overlap(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(1, 25))))
        for doc_id in range(150)
    ]
    result_df = jaccard_classes(documents(spark, rows), threshold=0.6, shingle_words=2)
    assert_rows(result_df, expected_clusters(rows, Fraction(3, 5), 2))


def without_links(clusters):
    return [
        (doc_id, size, min_id, is_canonical)
        for doc_id, size, min_id, _, is_canonical in clusters
    ]


def track_comparisons(spark, monkeypatch, module, func_name):
    """Patch a comparison function and return accumulators counting its input rows and candidate pairs."""
    compare = getattr(module, func_name)
    row_count = spark.sparkContext.accumulator(0)
    pair_count = spark.sparkContext.accumulator(0)

    def spy(*args):
        row_count.add(len(args[-1]))
        pair_count.add(int(args[-1].sum()))
        return compare(*args)

    monkeypatch.setattr(module, func_name, spy)
    return row_count, pair_count


def test_disabling_link_counts_preserves_clusters(spark):
    rows = tangled_documents()
    result_df = jaccard_classes(
        documents(spark, rows), block_texts=8, count_links=False
    )
    assert_rows(result_df, without_links(expected_clusters(rows, Fraction(4, 5), 5)))


def test_single_link_merges_clusters_spanning_multiple_blocks(spark):
    # Shingles are unigrams. Texts share 18 of 20 words within a group and at most 17 of 21 across groups.
    prefix = " ".join(f"c{n}" for n in range(17))
    texts = [
        f"{prefix} g{group} own{group}x{n}" for group in range(4) for n in range(30)
    ]
    # One link connects groups 0 and 1, and another connects 1 and 2. One text links to only one member of group 3.
    texts += [
        f"{prefix} g0 bridge",
        f"{prefix} g1 bridge",
        f"{prefix} g1 ford",
        f"{prefix} g2 ford",
    ]
    texts += [
        f"{prefix} own3x7 far",
        f"{prefix} pair one",
        f"{prefix} pair two",
        f"{prefix} all alone",
    ]
    rows = list(enumerate(texts))
    expected = without_links(expected_clusters(rows, Fraction(9, 10), 1))
    assert [doc_id for doc_id, *_, is_canonical in expected if is_canonical] == [
        0,
        90,
        125,
        127,
    ]
    assert_rows(
        jaccard_classes(
            documents(spark, rows), 0.9, 1, block_texts=2, count_links=False
        ),
        expected,
    )


def test_comparisons_scale_linearly_with_near_duplicates(spark, monkeypatch):
    _, pair_count = track_comparisons(spark, monkeypatch, jaccard, "_similar_pairs")
    prefix = " ".join(f"w{n}" for n in range(40))
    comparison_counts = []
    for size in (600, 1200):
        docs_df = documents(
            spark, [(doc_id, f"{prefix} end{doc_id}") for doc_id in range(size)]
        )
        clusters_df = jaccard_classes(docs_df, block_texts=24, count_links=False)
        assert_rows(clusters_df.groupBy("component_id").count(), [(0, size)])
        comparison_counts.append(pair_count.value - sum(comparison_counts))
    assert (
        0 < comparison_counts[1] < 2.3 * comparison_counts[0]
        and comparison_counts[1] < 1200**2 / 20
    )


def cosine_linked(a, b):
    (x, x_label), (y, y_label) = a, b
    if x_label is None or x_label != y_label or not x or not y or len(x) != len(y):
        return False
    if not all(value is not None and math.isfinite(value) for value in x + y) or not (
        any(x) and any(y)
    ):
        return False
    return np.dot(x, y) / (math.hypot(*x) * math.hypot(*y)) >= 0.93


def test_embedding_classes_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 24))
    vectors = [
        (centroids[n % 40] + rng.normal(size=24) * 0.27, n % 40 % 3) for n in range(240)
    ]
    vectors += [(centroids[0] + rng.normal(size=24) * 0.01, 0) for _ in range(70)] + [
        (centroids[1], 1)
    ] * 30
    vectors += [
        (centroids[1], 2),
        (centroids[1] * 1e30, 1),
        (centroids[1] * 1e-30, 1),
        (-centroids[1], 1),
        (centroids[1][:8], 1),
    ]
    items = [(np.float32(vector).tolist(), label) for vector, label in vectors]
    for edge_case in (
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
    ):
        items += [(edge_case, 0), (edge_case, 0), (edge_case, None), (edge_case, None)]
    items = dict(zip(rng.permutation(1000).tolist(), items))
    rows = [(vec_id, *item) for vec_id, item in items.items()]
    embeddings_df = with_conflicting_columns(
        create_literal_df(
            spark, [*rows, rows[0], (None, *rows[1][1:])], EMBEDDINGS_SCHEMA
        )
    )

    expected = brute_force.classes(items, cosine_linked)
    assert_rows(
        embedding_classes(embeddings_df, recall=0.99999, block_vectors=16),
        [
            (vec_id, n_links, min_id, vec_id == min_id)
            for vec_id, (n_links, min_id) in expected.items()
        ],
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_correlated_vectors(rng, count):
    """Generate unit vectors with a pairwise cosine similarity of about 0.5."""
    return l2_normalize(
        l2_normalize(rng.normal(size=64)) + l2_normalize(rng.normal(size=(count, 64)))
    )


def make_embeddings_df(spark, vectors):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": list(np.float32(vectors)),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "0 AS label", "0 AS scope"
    )


def test_lsh_bucket_size_stays_near_target_for_correlated_vectors(spark):
    params = fit_lsh_params(
        make_embeddings_df(
            spark, generate_correlated_vectors(np.random.default_rng(5), 30_000)
        ),
        0.93,
        0.999,
    )
    assert (
        params.planes > estimate_lsh_shape(30_000, 0.93, 0.999)[0]
        and params.bucket_size <= 256
    )
    assert (
        1 - (1 - (1 - math.acos(0.93) / math.pi) ** params.planes) ** params.tables
        >= 0.999
    )


def test_lsh_adds_no_hyperplanes_for_near_duplicates(spark):
    near_duplicates = 1 + np.random.default_rng(6).normal(size=(3_000, 64)) * 0.001
    assert fit_lsh_params(make_embeddings_df(spark, near_duplicates), 0.93, 0.999)[
        :2
    ] == estimate_lsh_shape(3_000, 0.93, 0.999)


def test_lsh_finds_pairs_at_threshold_and_fetches_few_candidates(spark, monkeypatch):
    rng, (fetched_count, _) = np.random.default_rng(7), track_comparisons(
        spark, monkeypatch, embeddings, "_close_pairs"
    )
    vectors = generate_correlated_vectors(rng, 12_000)
    noise = rng.normal(size=(600, 64))
    orthogonal = l2_normalize(
        noise - (noise * vectors[:600]).sum(axis=1, keepdims=True) * vectors[:600]
    )
    cosines = np.repeat([0.931, 0.929], [500, 100])[:, None]
    neighbors = cosines * vectors[:600] + np.sqrt(1 - cosines**2) * orthogonal
    linked_rows = (
        embedding_classes(make_embeddings_df(spark, np.vstack([vectors, neighbors])))
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.n_links == 1 and row.vec_id % 12_000 == row.component_id < 500
        for row in linked_rows
    )
    assert len(linked_rows) >= 2 * 498
    assert (
        0
        < fetched_count.value
        < 12_600 * estimate_lsh_shape(12_600, 0.93, 0.999)[1] / 2
    )


@pytest.mark.parametrize("vectors", [0, 10**3, 10**6, 10**10])
def test_lsh_shape_meets_bucket_size_and_recall_targets(vectors):
    planes, tables = estimate_lsh_shape(vectors, 0.93, 0.999)
    assert vectors / 2**planes <= 128
    assert 1 - (1 - (1 - math.acos(0.93) / math.pi) ** planes) ** tables >= 0.999


def test_empty_input_returns_no_clusters(spark):
    assert_rows(jaccard_classes(documents(spark, [])), [])
    assert_rows(jaccard_classes(documents(spark, []), count_links=False), [])
    assert_rows(embedding_classes(create_literal_df(spark, [], EMBEDDINGS_SCHEMA)), [])
