"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (ACL 2012). An n-gram's feature value is its log-count ratio times
its rate: the square root of its occurrences per thousand characters, capped at 1. This length normalization lets one
insult flag a short comment without an incidental match flagging a long document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablesmith.llm.arrays import (
    hash_ngrams,
    find_group_offsets,
    lists,
    get_segment_ids,
)
from tablesmith.llm.corpus import select_text_rows, sanitized_text
from tablesmith.llm.texts import iter_text_chunks, normalize_code_points
from tablesmith.operators.selection import first_per_key
from tablesmith.sources.scratch import materialize, scratch_scope

NGRAM_LENGTHS = (4, 5, 6)
THRESHOLD = 0.5
_HASH_BITS = 22
_RATE_CHARACTERS = 1000
# Additive smoothing pseudocount per n-gram, split between the classes in proportion to their sizes.
_SMOOTHING = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram hashes in ascending order and their weights, premultiplied by the log-count ratios."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is toxic. Null or empty text is scored on the bias alone."""

        @arrow_udf("double")
        def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ngram_mask = _build_ngram_lookup(self.grams)
            for chunk in iter_text_chunks(
                pa.record_batch({"text": texts}) for texts in text_batches
            ):
                rows, ngrams, rates = _compute_ngram_rates(chunk["text"], ngram_mask)
                terms = rates * self.weights[np.searchsorted(self.grams, ngrams)]
                margins = self.bias + np.bincount(rows, terms, len(chunk))
                yield pa.array(np.exp(-np.logaddexp(0, -margins)))

        return toxicity(sanitized_text())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 4096,
    min_chi_square: float = 20.0,
    l2_penalty: float = 3.0,
) -> ToxicityModel:
    """Train a classifier on the full text of ``docs`` using ``labels (doc_id, toxic)``.

    Samples up to ``max_examples`` labelled documents by a hash of their id. The features are the top
    ``max_features`` n-grams by chi-square statistic, among those scoring at least ``min_chi_square``.
    ``l2_penalty`` is the regularization strength relative to the summed loss.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids count once, with their maximum label and text.
    If a class is missing or no n-gram qualifies, the model predicts the toxic class prior, smoothed with one toxic
    and two non-toxic pseudo-examples, so an empty training set classifies nothing as toxic.
    """
    spark = docs.sparkSession
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = first_per_key(
        select_text_rows(docs).join(broadcast(sample), "doc_id"),
        ["doc_id"],
        [desc("text")],
    )
    with scratch_scope(spark):
        examples = materialize(labelled.select("text", col("toxic").cast("double")))
        total, num_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
        ngrams, ratios = _select_features(examples, max_features, min_chi_square)
        if not len(ngrams):
            return ToxicityModel(
                ngrams, ratios, math.log((num_toxic + 1) / (total - num_toxic + 2))
            )
        schema = StructType().add("label", "double").add("features", VectorUDT())
        vectors = examples.mapInArrow(
            partial(_build_feature_vectors, ngrams, ratios), schema
        )
        model = LogisticRegression(
            regParam=l2_penalty / total, standardization=False, maxIter=50, tol=1e-4
        ).fit(vectors)
    return ToxicityModel(ngrams, ratios * model.coefficients.toArray(), model.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, including duplicates and rows with a null id.

    Empty input returns no rows, and extra columns are ignored. Texts are never split or truncated, so a task needs
    memory proportional to the text length.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows classified as toxic, preserving all columns."""
    return docs.where(model.score() < THRESHOLD)


def _select_features(
    examples: DataFrame, max_features: int, min_chi_square: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by chi-square statistic, in ascending hash order, and their log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "gram bigint, harmless bigint, toxic bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("harmless", "toxic")]
    counts = materialize(partial_counts.groupBy("gram").agg(*sums))
    total_harmless, total_toxic = counts.agg(*sums).first()
    if not total_harmless or not total_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    prior = total_toxic / (total_harmless + total_toxic)
    doc_freq = col("harmless") + col("toxic")
    chi_square = (col("toxic") - doc_freq * prior) ** 2 / (
        (doc_freq + _SMOOTHING) * prior * (1 - prior)
    )
    top_ngrams = (
        counts.where(chi_square >= min_chi_square)
        .orderBy(chi_square.desc(), "gram")
        .limit(max_features)
    )
    ngrams, harmless, toxic = (
        np.array(sorted(top_ngrams.collect()), np.int64).reshape(-1, 3).T
    )
    toxic_likelihood = (toxic + _SMOOTHING * prior) / total_toxic
    harmless_likelihood = (harmless + _SMOOTHING * (1 - prior)) / total_harmless
    return ngrams.copy(), np.log(toxic_likelihood / harmless_likelihood)


def _build_ngram_lookup(ngrams: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << _HASH_BITS, bool)
    mask[ngrams] = True
    return mask


def _compute_ngram_rates(
    texts: pa.Array, ngram_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (row, n-gram, rate) arrays for each text's distinct n-grams, limited to ``ngram_mask`` if given."""
    code_points, offsets = normalize_code_points(texts)
    row_ids, pairs = get_segment_ids(offsets), []
    for length in NGRAM_LENGTHS:
        ngrams = hash_ngrams(code_points, length) >> (32 - _HASH_BITS)
        starts = (
            np.arange(len(ngrams))
            if ngram_mask is None
            else np.flatnonzero(ngram_mask.take(ngrams))
        )
        starts = starts[row_ids[starts] == row_ids[length - 1 :][starts]]
        pairs.append(row_ids[starts] << _HASH_BITS | ngrams[starts])
    pairs = np.sort(np.concatenate(pairs))
    group_offsets = find_group_offsets(pairs)
    rows, ngrams = np.divmod(pairs[group_offsets[:-1]], 1 << _HASH_BITS)
    return (
        rows,
        ngrams,
        np.sqrt(
            np.minimum(
                np.diff(group_offsets) * _RATE_CHARACTERS / np.diff(offsets)[rows], 1
            )
        ),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for chunk in iter_text_chunks(batches):
        rows, ngrams, _ = _compute_ngram_rates(chunk["text"])
        np.add.at(
            counts, 2 * ngrams + (chunk["toxic"].to_numpy() == 1)[rows], np.int32(1)
        )
    harmless, toxic = counts[0::2], counts[1::2]
    seen = np.flatnonzero(harmless | toxic)
    yield pa.record_batch(
        {
            "gram": seen,
            "harmless": np.int64(harmless[seen]),
            "toxic": np.int64(toxic[seen]),
        }
    )


def _build_feature_vectors(
    chosen: np.ndarray, ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_mask = _build_ngram_lookup(chosen)
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    for chunk in iter_text_chunks(batches):
        rows, ngrams, rates = _compute_ngram_rates(chunk["text"], ngram_mask)
        feature_idx = np.searchsorted(chosen, ngrams).astype(np.int32)
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        sparse_type = np.zeros(len(chunk), np.int8)
        size = np.full(len(chunk), len(chosen), np.int32)
        field_values = [
            sparse_type,
            size,
            lists(offsets, feature_idx),
            lists(offsets, rates * ratios[feature_idx]),
        ]
        arrays = [
            pa.array(values).cast(field.type)
            for values, field in zip(field_values, fields)
        ]
        yield pa.record_batch(
            {
                "label": chunk["toxic"],
                "features": pa.StructArray.from_arrays(arrays, fields=fields),
            }
        )
