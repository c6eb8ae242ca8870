import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tablesmith.llm.toxicity import (
    _select_features,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tablesmith.sources.inputs import create_literal_df
from tests.llm.corpora import abusive, documents, prose, with_conflicting_columns
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def hashed_grams(text):
    """Count the 22-bit polynomial hashes of character n-grams (n = 4 to 6) in a text of lowercase words."""
    counts, padded = Counter(), f" {text} "
    for gram in (
        padded[start : start + length]
        for length in (4, 5, 6)
        for start in range(len(padded) - length + 1)
    ):
        hash_value = sum(
            ord(char) * 0x7F4A7C15**power
            for power, char in enumerate(reversed(gram), 1)
        )
        counts[hash_value % 2**32 >> 10] += 1
    return counts


def test_log_ratios_and_scores_match_reference_implementation(spark):
    rng = random.Random(10)
    texts = [
        (prose if n % 4 else abusive)(rng, rng.randint(20, 300)) for n in range(80)
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "toxic", expr("int(doc_id % 4 = 0)")
    )
    model = train_toxicity(docs_df, docs_df)
    gram_counts = list(map(hashed_grams, texts))
    doc_freqs = [
        Counter(
            g
            for n, counts in enumerate(gram_counts)
            if (n % 4 == 0) == toxic
            for g in counts
        )
        for toxic in (0, 1)
    ]
    total = doc_freqs[0].total() + doc_freqs[1].total()
    rates = [
        [
            (freqs[gram] + 2 * freqs.total() / total) / freqs.total()
            for freqs in doc_freqs
        ]
        for gram in model.grams
    ]
    assert _select_features(docs_df, 4096, 20.0)[1] == pytest.approx(
        [math.log(toxic / non_toxic) for non_toxic, toxic in rates]
    )

    def expected_score(text, counts):
        features = (
            math.sqrt(min(counts[gram] * 1000 / (len(text) + 2), 1))
            for gram in model.grams
        )
        return 1 / (1 + math.exp(-model.bias - math.sumprod(features, model.weights)))

    assert len(model.grams) > 10
    assert_rows(
        score_toxicity(docs_df, model).drop("predicted"),
        enumerate(map(expected_score, texts, gram_counts)),
    )


def test_classifies_held_out_and_edge_case_texts(spark):
    rng = random.Random(9)
    rows = [
        (n, (prose if n % 4 else abusive)(rng, rng.randint(20, 300)))
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (0, 1),
        (1, None),
        (None, 1),
        (301, 7),
        (400, 0),
        (999, 1),
    ]
    edge_cases = [
        (400, None),
        (401, ""),
        (402, prose(rng, 80_000)),
        (403, abusive(rng, 80_000)),
    ]
    edge_cases += [(404, rows[0][1].upper().replace("SS", "ß"))]
    docs_df = documents(spark, [*rows, *edge_cases, rows[1], (None, rows[0][1])])
    model = train_toxicity(
        docs_df,
        with_conflicting_columns(create_literal_df(spark, labels, LABELS_SCHEMA)),
        max_examples=250,
    )

    scored_rows = collect_rows(score_toxicity(docs_df, model))
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == 407 and all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )
    assert sum((scores[n] >= 0.5) == (n % 4 == 0) for n in range(300, 400)) >= 98
    assert scores[400] == scores[401] < 0.5 and scores[402] < 0.5 < scores[403]
    assert scores[0] == scores[404] == scores[None]
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert_rows(
        non_toxic_df.select("doc_id"),
        [(doc_id,) for doc_id, _, predicted in scored_rows if not predicted],
    )


@pytest.mark.parametrize(
    ("labels", "prior"),
    [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5), ([(1, 1), (2, 1)], 3 / 5)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs_df = documents(spark, [(1, "some words"), (2, "other words")])
    model = train_toxicity(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA))
    assert_rows(
        score_toxicity(docs_df, model), [(n, prior, int(prior > 0.5)) for n in (1, 2)]
    )
    assert_rows(score_toxicity(documents(spark, []), model), [])
