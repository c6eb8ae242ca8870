import random
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.llm import suffix_dedup
from tablesmith.llm.anchors import Winnowing
from tablesmith.llm.arrays import lengths_to_offsets
from tablesmith.llm.substring_dedup import remove_repeated_passages
from tablesmith.llm.suffix_array import DIFFERENCE_COVER, PERIOD, suffix_buckets
from tablesmith.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import duplicate_masks, mask_to_spans
from tests.llm.corpora import max_text_by_id, documents, tangled_documents
from tests.support import assert_rows, collect_rows


def few_letters():
    """Generate texts from a two-letter alphabet to produce heavily overlapping matches across documents."""
    rng = random.Random(4)
    return [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 30))))
        for doc_id in range(60)
    ]


def expected_removals(texts, window, within_document):
    return {
        doc_id: (
            len(mask),
            sum(mask),
            mask_to_spans(mask),
            list(compress(texts[doc_id], (not masked for masked in mask))),
        )
        for doc_id, mask in duplicate_masks(texts, window, within_document).items()
    }


@pytest.mark.parametrize(
    ("corpus", "window", "anchor"), [(tangled_documents, 50, 12), (few_letters, 9, 6)]
)
def test_remove_repeated_passages_matches_brute_force(spark, corpus, window, anchor):
    texts = max_text_by_id(corpus())
    expected = expected_removals(
        {doc_id: tuple(text.encode().split()) for doc_id, text in texts.items()},
        window,
        False,
    )
    result = collect_rows(
        remove_repeated_passages(documents(spark, corpus()), window, anchor)
    )
    assert sorted(row[0] for row in result) == list(expected)
    assert not [
        doc_id
        for doc_id, *counts, text in result
        if (*counts, text.encode().split()) != expected[doc_id]
    ]
    assert all(
        text == texts[doc_id]
        for doc_id, _, n_removed, _, text in result
        if not n_removed
    )


@pytest.mark.parametrize(
    ("corpus", "window", "anchor"), [(tangled_documents, 100, 32), (few_letters, 19, 4)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, corpus, window, anchor):
    expected = expected_removals(
        {doc_id: text.encode() for doc_id, text in max_text_by_id(corpus()).items()},
        window,
        True,
    )
    result = collect_rows(
        remove_repeated_bytes(
            documents(spark, corpus()), window, anchor, shard_suffixes=8000
        )
    )
    assert sorted(row[0] for row in result) == list(expected)
    assert not [
        doc_id
        for doc_id, *counts, deduplicated in result
        if (*counts, list(deduplicated)) != expected[doc_id]
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert_rows(remove(documents(spark, [])), [])


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text("\0a\xff", min_size=1, max_size=9), st.integers(1, 60)),
        min_size=1,
        max_size=5,
    )
)
def test_concatenated_buckets_equal_suffix_array(patterns):
    data = "".join(pattern * repeats for pattern, repeats in patterns).encode("latin-1")
    buckets = list(suffix_buckets(data, np.arange(len(data)), bucket_size=50))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_winnowing_covers_each_window_once_with_consistent_anchors(
    texts, anchor, extra
):
    window = anchor + extra
    tokens = np.array(sum(texts, []), np.uint64)
    positions, anchors = [], {}
    for row, start, count, offset, key in zip(
        *Winnowing(window, anchor).runs(
            tokens, lengths_to_offsets(list(map(len, texts)))
        )
    ):
        for pos in range(start, start + count):
            positions.append((row, pos))
            selected_anchor = (key, start + offset - pos)
            assert (
                anchors.setdefault(
                    tuple(texts[row][pos : pos + window]), selected_anchor
                )
                == selected_anchor
            )
    assert positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_duplicate_and_periodic_texts_emit_few_excerpts(spark, monkeypatch):
    excerpt_counts = []
    original_suffixes = suffix_dedup._original_suffixes

    def spy(excerpts_df, *args):
        excerpt_counts.append(excerpts_df.count())
        return original_suffixes(excerpts_df, *args)

    monkeypatch.setattr(suffix_dedup, "_original_suffixes", spy)
    duplicate_text = "".join(random.Random(1).choices("abcdefgé ", k=2000))
    corpus = list(
        enumerate(
            [duplicate_text, "short", duplicate_text[:99]] * 40
            + ["=" * 5000, "ab" * 3000]
        )
    )
    expected = expected_removals(
        {doc_id: text.encode() for doc_id, text in corpus}, 100, True
    )
    result = collect_rows(remove_repeated_bytes(documents(spark, corpus)))
    assert {
        doc_id: (*counts, list(deduplicated))
        for doc_id, *counts, deduplicated in result
    } == expected
    assert excerpt_counts[0] < 50


def test_sorts_only_suffixes_with_candidate_duplicate_windows(monkeypatch):
    input_sizes = []

    def spy(data, positions):
        input_sizes.append(len(data))
        return suffix_buckets(data, positions)

    monkeypatch.setattr(suffix_dedup, "suffix_buckets", spy)
    excerpts = [random.Random(seed).randbytes(130) for seed in range(200)]
    excerpts.append(excerpts[0][20:] + b"end")
    shard = pa.record_batch(
        {"doc_id": list(range(201)), "start": [0] * 201, "excerpt": excerpts}
    )
    (originals,) = suffix_dedup._sort_shards(100, False, [[shard]])
    assert list(zip(*originals.to_pydict().values())) == [
        *((n, 0, 31) for n in range(200)),
        (200, 11, 14),
    ]
    assert input_sizes == [110]
