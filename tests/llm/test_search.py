from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablesmith.llm import search
from tablesmith.sources.scratch import materialize
from tests.llm.brute_force import bm25_ranking
from tests.llm.corpora import max_text_by_id, documents, prose, tangled_documents
from tests.support import assert_rows


def make_queries_df(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def generate_edge_case_queries(docs):
    rng = Random(5)
    texts = [prose(rng, rng.randint(1, 30)) for _ in range(25)] + [
        (text or "")[:300] for _, text in docs[:15]
    ]
    texts += [
        None,
        "",
        "?!",
        "unheard",
        "ONE,one;One",
        "语言",
        "É é",
        "a\0b",
        "x" * 100,
        "ka " * 500,
    ]
    return [*enumerate(texts), (3, "zz ka"), (4, texts[4]), (None, "ka")]


@pytest.mark.parametrize(
    ("segment_terms", "block_queries", "k"), [(2_000, 12, 5), (10**7, 1_000, 20)]
)
def test_rankings_match_brute_force_bm25(
    spark, scattered, segment_terms, block_queries, k
):
    rows = tangled_documents()
    queries = generate_edge_case_queries(rows)
    index_df = materialize(search.build_index(documents(spark, rows), segment_terms))
    ranked_df = search.search(
        index_df, make_queries_df(spark, queries), k, block_queries=block_queries
    )
    assert_rows(
        ranked_df, bm25_ranking(max_text_by_id(rows), max_text_by_id(queries), k)
    )


def test_ties_break_by_lowest_doc_id_across_segments(spark):
    rows = [
        (doc_id, "rare common" if doc_id % 2 else "common other")
        for doc_id in reversed(range(200))
    ]
    index_dfs = [
        materialize(search.build_index(documents(spark, batch), 30))
        for batch in (rows[:100], rows[100:])
    ]
    ranked_df = search.search(
        index_dfs[0].union(index_dfs[1]),
        make_queries_df(spark, [(1, "rare common")]),
        k=3,
    )
    assert_rows(ranked_df.select("rank", "doc_id"), [(1, 1), (2, 3), (3, 5)])


def test_frequent_term_is_probed_only_for_unpruned_candidates(monkeypatch):
    postings = {
        "n_docs": [3, 1_000],
        "places": [[5, 6, 7], list(range(1_000))],
        "counts": [[1, 9, 9], [1] * 1_000],
    }
    segment = search._Segment(pa.record_batch(postings), np.full(1_000, 1_000))
    probes = []
    find = search.find
    monkeypatch.setattr(
        search,
        "find",
        lambda positions, targets: probes.append(targets.tolist())
        or find(positions, targets),
    )
    positions, scores = segment.contenders(
        np.array([0, 1]), np.array([100, 1]), k=2, bar=1
    )
    assert (
        probes == [[6, 7]]
        and positions.tolist() == [6, 7]
        and scores.tolist() == [90_500_000] * 2
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, " .")], [(1, "a")])],
    ids=str,
)
def test_empty_index_or_queries_return_no_rows(spark, rows, asked):
    assert_rows(
        search.rank_documents(documents(spark, rows), make_queries_df(spark, asked)), []
    )
