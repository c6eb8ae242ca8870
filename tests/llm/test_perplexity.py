import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tablesmith.llm.kneser_ney import train_kneser_ney, unpack_counts
from tablesmith.llm.perplexity import (
    apply_language_thresholds,
    score_perplexity,
    judge_quality,
)
from tablesmith.llm.texts import split_words, hash_words
from tablesmith.sources.inputs import create_literal_df
from tests.llm.brute_force import KneserNey
from tests.llm.corpora import (
    max_text_by_id,
    documents,
    prose,
    tangled_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def tokenize(text):
    return (text or "").encode().lower().split()


def test_perplexity_matches_reference_with_split_and_salted_contexts(spark):
    rng = random.Random(5)
    trusted_rows = [
        (n, prose(rng, 150) + " of the ka" * (n % 4)) for n in range(80)
    ] + [(80, None), (81, " ")]
    rows = [
        *tangled_documents(),
        *((20_000 + n, " of the ".join(prose(rng, 200).split())) for n in range(40)),
    ]
    model = train_kneser_ney(documents(spark, trusted_rows))
    actual = collect_rows(
        score_perplexity(documents(spark, rows), model, max_passes=2, shard_tokens=4000)
    )

    vocabulary = {
        "</s>",
        "<unk>",
        *(word for _, text in trusted_rows for word in tokenize(text)),
    }
    reference_model = KneserNey(
        [tokenize(text) for _, text in trusted_rows], len(vocabulary)
    )
    texts = {doc_id: tokenize(text) for doc_id, text in max_text_by_id(rows).items()}
    unigram_counts = [
        unpack_counts(bytes(row.block))[1]
        for row in model.counts.filter("order = 1").collect()
    ]
    assert model.smoothing.word_probabilities(
        np.concatenate([[0], *unigram_counts])
    ).sum() == pytest.approx(1)
    assert sorted(actual) == [
        (
            doc_id,
            len(text) + bool(text),
            pytest.approx(reference_model.perplexity(text), rel=1e-5) if text else None,
        )
        for doc_id, text in texts.items()
    ]


def test_hash_prefix_collision_does_not_lower_unseen_word_perplexity(spark):
    words = [f"longword{n}" for n in range(300_000)]
    hashes = hash_words(split_words(pa.array(words)))
    order = np.argsort(hashes)
    collision_index = np.flatnonzero(np.diff(hashes[order] >> 32) == 0)[0]
    known_word, colliding_word = (
        words[n] for n in order[collision_index : collision_index + 2]
    )
    rows = [
        (n, f"ka {word} lo {word}")
        for n, word in enumerate([known_word, colliding_word, "other"])
    ]
    result_df = judge_quality(
        documents(spark, rows), create_literal_df(spark, [(0, 1)], LABELS_SCHEMA)
    )
    perplexities = dict(collect_rows(result_df.select("doc_id", "perplexity")))
    assert perplexities[0] < perplexities[1] == perplexities[2]


@pytest.mark.parametrize("most_broadcast_ids", [0, 1_000])
def test_filters_unlabelled_documents_by_quality(
    spark, monkeypatch, most_broadcast_ids
):
    monkeypatch.setattr("tablesmith.llm.corpus._MOST_BROADCAST_IDS", most_broadcast_ids)
    rng = random.Random(6)
    rows = [(n, prose(rng, 200), "ab"[n % 2]) for n in range(240)]
    # Deliberately corrupted synthetic text, making up 10% of the documents outside the training set.
    rows += [
        (n, prose(rng, 200).replace(" ", "$$ "), "ab"[n % 2]) for n in range(240, 260)
    ]
    labels = [
        *((n, 1) for n in range(60)),
        (0, 1),
        (250, 0),
        (251, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = documents(spark, [*rows, (260, None, "a")])
    result_df = judge_quality(
        docs_df,
        with_conflicting_columns(create_literal_df(spark, labels, LABELS_SCHEMA)),
    )
    assert_rows(
        result_df.select("doc_id", "trusted", "kept"),
        [(n, n < 60, n < 240) for n in range(261)],
    )

    trusted_tokens = [tokenize(text) for _, text, _ in rows[:60]]
    reference_model = KneserNey(trusted_tokens, len(set().union(*trusted_tokens)) + 2)
    expected = {n: reference_model.perplexity(tokenize(text)) for n, text, _ in rows}
    assert dict(
        collect_rows(result_df.select("doc_id", "perplexity").dropna())
    ) == pytest.approx(expected, rel=1e-5)


def test_thresholds_are_exact_per_language_and_include_ties(spark):
    rows = (
        [("a", float(n)) for n in range(1, 11)]
        + [("b", 5.0)] * 4
        + [(None, 7.0), (None, None), ("c", None)]
    )
    result_df = apply_language_thresholds(
        create_literal_df(spark, rows, "lang string, perplexity double"), 0.7
    )
    thresholds = {"a": 7.0, "b": 5.0, None: 7.0, "c": None}
    expected = [
        (lang, value, thresholds[lang], (value or math.inf) <= (thresholds[lang] or 0))
        for lang, value in rows
    ]
    assert sorted(collect_rows(result_df), key=str) == sorted(expected, key=str)


def test_word_probabilities_are_uniform_without_trusted_text(spark):
    result_df = judge_quality(
        documents(spark, [(1, "some words"), (2, "")]),
        create_literal_df(spark, [], LABELS_SCHEMA),
    )
    assert_rows(
        result_df.select("doc_id", "perplexity", "kept"),
        [(1, 2.0, True), (2, None, False)],
    )


def test_empty_table_returns_no_rows(spark):
    assert_rows(
        judge_quality(
            documents(spark, []), create_literal_df(spark, [(1, 1)], LABELS_SCHEMA)
        ),
        [],
    )
