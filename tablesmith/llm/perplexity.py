"""Score document quality by perplexity under a Kneser-Ney model of trusted text, using a sharded join on n-gram counts.

Every count needed for P(w | u, v) involves v, except the unigram count of w. Corpus trigrams and model counts are
therefore sharded by v and joined once. To handle skew, a hot v is split across several shards by u, with its bigram
counts replicated to each, and a hot (u, v) is salted across several of those, with its trigram counts replicated to
each. Only the salted trigrams are pre-aggregated. All other training trigrams are counted within their shard, and a
trigram used for both training and scoring is shuffled only once. The join runs in a few passes, so that only part of
the shuffle data is on disk at a time.

Each observed bigram also stores the unigram count of its w. For an unseen bigram, P(w) is just a multiplicative factor,
so each word's unigram probability is applied one token later, where that word is v. That of EOS is applied at the start.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when, zeroifnull

from tablesmith.llm.arrays import mix, coalesce_arrays, concat_ranges
from tablesmith.llm.corpus import (
    is_broadcastable,
    deduplicate_by_id,
    count_text_bytes,
    select_text_rows,
)
from tablesmith.llm.kneser_ney import (
    KneserNeyModel,
    Smoothing,
    count_trigrams,
    compute_ngram_keys,
    sum_by_gram,
    sum_by_key,
    train_kneser_ney,
    extract_trigrams,
    unpack_counts,
    lookup_values,
)
from tablesmith.llm.postings import BYTES_PER_WORD
from tablesmith.llm.shards import BLOCKS_SCHEMA, SHARD_ENTRIES, Shards
from tablesmith.llm.texts import iter_text_chunks
from tablesmith.operators.joins import lookup, union_all
from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.sources.scratch import keeps_only_result, materialize

# An entry has four fields plus a kind: the n-gram order for a model count, or usage flags for a trigram and its doc_id.
_NUM_FIELDS = 4
_TO_SCORE, _TO_COUNT = 4, 8
# Contexts are bucketed by the high bits of their hashes. Contexts in a bucket share shards but keep separate counts.
_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Costs (negative log probabilities) are summed as integer multiples of this many bits, so sums are order-independent.
_COST_UNIT = 2.0**-20
_PASSES, _SHARD_TOKENS = 5, 700_000


@keeps_only_result
def judge_quality(
    docs: DataFrame, labels: DataFrame, quantile: float = 0.9
) -> DataFrame:
    """Train on the documents with ``quality = 1`` in ``labels (doc_id, quality)``, then score every document.

    Returns ``doc_id``, ``lang``, the ``trusted`` flag, ``n_tokens``, ``perplexity``, the per-language ``threshold``
    and ``kept``; see ``score_perplexity`` and ``apply_language_thresholds``. Other labels and null ids are ignored,
    and empty input returns no rows.
    """
    texts = deduplicate_by_id(select_text_rows(docs, "lang"))
    trusted_ids = materialize(
        labels.filter("quality = 1").selectExpr("doc_id", "TRUE AS trusted").distinct()
    )
    can_broadcast = is_broadcastable(trusted_ids)
    flagged = texts.join(
        broadcast(trusted_ids) if can_broadcast else trusted_ids, "doc_id", "left"
    ).fillna({"trusted": False})
    if can_broadcast:
        with_usage = flagged.selectExpr(
            "doc_id", "text", f"{_TO_SCORE} + IF(trusted, {_TO_COUNT}, 0) AS use"
        )
        scores = _compute_perplexities(
            with_usage,
            train_kneser_ney(flagged.filter("trusted")),
            _PASSES,
            _SHARD_TOKENS,
        )
    else:
        # Materialize the trusted texts once; otherwise the join would shuffle the texts on every pass.
        scores = score_perplexity(
            texts, train_kneser_ney(materialize(flagged.filter("trusted")))
        )
    return apply_language_thresholds(
        flagged.drop("text").join(scores, "doc_id"), quantile, trusted="trusted"
    )


def score_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    max_passes: int = _PASSES,
    shard_tokens: int = _SHARD_TOKENS,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, perplexity)`` for each document. Tokens are the text's words plus an EOS token.

    A null text or one without words has zero tokens and a null perplexity. Null ids are dropped, and duplicate ids
    keep the lexicographically greatest text. A task tokenises each text in full, using about 100 bytes per word.
    ``max_passes`` and ``shard_tokens`` affect performance only.
    """
    scoring_texts = deduplicate_by_id(select_text_rows(docs)).withColumn(
        "use", lit(_TO_SCORE)
    )
    training_texts = model.texts.selectExpr(
        "0L AS doc_id", "text", f"{_TO_COUNT} AS use"
    )
    return _compute_perplexities(
        scoring_texts.unionByName(training_texts), model, max_passes, shard_tokens
    )


def apply_language_thresholds(
    scores: DataFrame, quantile: float, trusted: str | None = None
) -> DataFrame:
    """Add the exact per-``lang`` ``quantile`` of ``perplexity`` as ``threshold``, and flag rows up to it as ``kept``.

    The threshold is the lowest perplexity that covers at least this fraction of the language's rows, so ties are kept
    together. Null languages form their own group. Rows with a null perplexity are excluded from the quantile and not
    kept. Perplexity is biased low on training text, so rows flagged by the ``trusted`` column are excluded but kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile lies in (0, 1]")
    scores = materialize(scores.drop("threshold", "kept"))
    is_trusted = col(trusted) if trusted else lit(False)
    grouped = scores.filter(isnotnull("perplexity") & ~is_trusted).groupBy(
        "lang", "perplexity"
    )
    running_counts = {
        "lower": RunningAggregate("sum", "n"),
        "higher": RunningAggregate("sum", "n", ahead=True),
    }
    ranked = running_aggregates(
        grouped.agg(F.count("*").alias("n")), ["lang"], ["perplexity"], **running_counts
    )
    candidates = ranked.filter(
        f"lower + n >= (lower + n + higher) * CAST({quantile} AS decimal(10, 9))"
    )
    with_threshold = lookup(
        scores,
        candidates.groupBy("lang").agg(F.min("perplexity").alias("threshold")),
        ["lang"],
    )
    cutoff = when(is_trusted, col("perplexity")).otherwise(col("threshold"))
    return with_threshold.withColumn(
        "kept", (col("perplexity") <= cutoff).eqNullSafe(True)
    )


@keeps_only_result
def _compute_perplexities(
    texts: DataFrame, model: KneserNeyModel, max_passes: int, shard_tokens: int
) -> DataFrame:
    """Compute per-document perplexity. The ``use`` column flags each row of ``texts`` for scoring, training or both."""
    spark = texts.sparkSession
    estimated_tokens = count_text_bytes(texts) // BYTES_PER_WORD + 1
    min_shards = -(-estimated_tokens // shard_tokens)
    parallelism = spark.sparkContext.defaultParallelism
    num_passes = min(-(-min_shards // (2 * parallelism)), max_passes)
    pass_shards = Shards(max(-(-min_shards // num_passes), parallelism))
    shard_count = pass_shards.count * num_passes
    salt_factors = spark.sparkContext.broadcast(
        _compute_salt_factors(
            texts, estimated_tokens, -(-shard_tokens // 2), shard_count
        )
    )

    def is_salted(trigrams: Sequence[np.ndarray]) -> np.ndarray:
        return _places(salt_factors.value, trigrams)[-1] > 1

    counts = model.counts
    if (salt_factors.value[_NUM_BUCKETS:] > 1).any():
        hot_counts = count_trigrams(
            texts.filter(f"use & {_TO_COUNT} > 0"), pass_shards, wanted=is_salted
        )
        counts = counts.union(hot_counts.select(*counts.columns))
    partial_sums = [texts.filter(f"use & {_TO_SCORE} > 0").select("doc_id")]
    for first_shard in range(0, shard_count, pass_shards.count):
        router = _ShardRouter(salt_factors, shard_count, first_shard, pass_shards)
        blocks = texts.mapInArrow(router.trigrams, BLOCKS_SCHEMA).unionByName(
            counts.mapInArrow(router.counts, BLOCKS_SCHEMA)
        )
        costs = pass_shards.apply(
            blocks, partial(_score_shard, model.smoothing, pass_shards), BLOCKS_SCHEMA
        )
        partial_sums.append(
            materialize(
                pass_shards.apply(
                    costs,
                    _sum_document_costs,
                    "doc_id bigint, tokens bigint, cost bigint",
                )
            )
        )
    return (
        union_all(partial_sums)
        .groupBy("doc_id")
        .agg(
            zeroifnull(F.sum("tokens")).alias("n_tokens"),
            F.pow(2, F.sum("cost") * _COST_UNIT / F.sum("tokens")).alias("perplexity"),
        )
    )


def _hash_to_buckets(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Hash n-grams to buckets. Uses just one multiplication per word, since every token is routed on every pass."""
    hashes = ngrams[0].view(np.uint64) * _HASH_MULTIPLIER
    for words in ngrams[1:]:
        hashes += words.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
    hashes >>= 64 - _BUCKET_BITS
    return hashes.view(np.int64)


def _get_context_buckets(
    trigrams: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's v and (u, v) buckets, as indices into a table of size ``2 * _NUM_BUCKETS``."""
    return _hash_to_buckets(trigrams[:1]), _hash_to_buckets(trigrams[:2]) + _NUM_BUCKETS


def _places(
    salt_factors: np.ndarray, ngrams: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each entry's v and (u, v) buckets, followed by their salt factors."""
    word_buckets, pair_buckets = _get_context_buckets(ngrams)
    word_factors = salt_factors.take(word_buckets)
    return (
        word_buckets,
        pair_buckets,
        word_factors,
        np.minimum(salt_factors.take(pair_buckets), word_factors),
    )


def _compute_salt_factors(
    texts: DataFrame, estimated_tokens: int, tokens_per_salt: int, shard_count: int
) -> np.ndarray:
    """Return the number of shards to spread each context bucket over, targeting ``tokens_per_salt`` tokens in each."""

    def count_hot_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _NUM_BUCKETS, np.int64)
        for chunk in iter_text_chunks(batches):
            np.add.at(
                counts,
                np.concatenate(
                    _get_context_buckets(extract_trigrams(chunk["text"])[0])
                ),
                1,
            )
        # Across all tasks, this filter undercounts a bucket by at most tokens_per_salt / 4.
        buckets = np.flatnonzero(
            counts
            > counts[:_NUM_BUCKETS].sum() / estimated_tokens * tokens_per_salt / 4
        )
        yield pa.record_batch({"cell": buckets, "load": counts[buckets]})

    by_bucket = texts.mapInArrow(count_hot_buckets, "cell bigint, load bigint").groupBy(
        "cell"
    )
    hot_buckets = (
        by_bucket.agg(F.sum("load").alias("load"))
        .filter(col("load") > tokens_per_salt)
        .toArrow()
    )
    salt_factors = np.ones(2 * _NUM_BUCKETS, np.int32)
    salt_factors[hot_buckets["cell"].to_numpy()] = np.minimum(
        -(-hot_buckets["load"].to_numpy() // tokens_per_salt), shard_count
    )
    return salt_factors


@dataclass(frozen=True)
class _ShardRouter:
    """Routes entries to the ``shards`` of one pass, which start at index ``first`` out of ``shard_count`` in total."""

    lanes: Broadcast
    shard_count: int
    first: int
    shards: Shards

    def trigrams(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self._deal(map(self._salted, iter_text_chunks(batches)))

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block for batch in batches for block in zip(batch["order"], batch["block"])
        )
        return self._deal(
            part
            for order, block in blocks
            for part in self._copied(order.as_py(), block.as_py())
        )

    @cached_property
    def _takes_part(self) -> np.ndarray:
        """Boolean mask of the v buckets that have at least one shard in this pass."""
        start = (
            np.arange(_NUM_BUCKETS) * self.shard_count >> _BUCKET_BITS
        ) - self.first
        start[start < 0] += self.shard_count
        return (start < self.shards.count) | (
            start + self.lanes.value[:_NUM_BUCKETS] > self.shard_count
        )

    def _salted(self, chunk: pa.RecordBatch) -> np.ndarray:
        trigrams, sizes = extract_trigrams(
            chunk["text"],
            lambda ngrams: self._takes_part.take(_hash_to_buckets(ngrams[:1])),
        )
        doc_ids = chunk["doc_id"].to_numpy()
        usage_flags = np.repeat(chunk["use"].to_numpy(), sizes)
        word_buckets, pair_buckets, word_factors, pair_factors = _places(
            self.lanes.value, trigrams
        )
        usage_flags[pair_factors > 1] &= _TO_SCORE
        salt = concat_ranges((mix(doc_ids) >> 32).view(np.int64), sizes) % pair_factors
        return self._in_pass(
            word_buckets,
            (pair_buckets + salt) % word_factors,
            [*trigrams, np.repeat(doc_ids, sizes), usage_flags],
        )

    def _copied(self, order: int, block: bytes) -> Iterator[np.ndarray]:
        entries, salt = unpack_counts(block), 0
        entries = entries.compress(
            self._takes_part[_hash_to_buckets(entries[:1])], axis=1
        )
        entries = np.pad(entries, ((0, _NUM_FIELDS - len(entries)), (0, 0)))
        while entries.size:
            word_buckets, pair_buckets, word_factors, pair_factors = _places(
                self.lanes.value, entries
            )
            yield self._in_pass(
                word_buckets,
                (pair_buckets + salt) % word_factors,
                [*entries, np.full(len(word_buckets), order)],
            )
            salt += 1
            entries = entries.compress(
                (pair_factors if order == 3 else word_factors) > salt, axis=1
            )

    def _in_pass(
        self,
        word_buckets: np.ndarray,
        shard_offsets: np.ndarray,
        fields: list[np.ndarray],
    ) -> np.ndarray:
        """Return the shard ids and fields of the entries in this pass that have a nonzero kind."""
        shard_ids = (word_buckets * self.shard_count >> _BUCKET_BITS) + shard_offsets
        shard_ids = (
            np.where(
                shard_ids < self.shard_count, shard_ids, shard_ids - self.shard_count
            )
            - self.first
        )
        mask = (shard_ids >= 0) & (shard_ids < self.shards.count) & (fields[-1] > 0)
        return np.stack([shard_ids, *fields]).compress(mask, axis=1)

    def _deal(self, parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return (
            self.shards.deal(batch[0], batch[1:])
            for batch in coalesce_arrays(parts, SHARD_ENTRIES)
        )


def _sum_by_context(
    lookup_keys: np.ndarray,
    contexts: np.ndarray,
    counts: np.ndarray,
    discounts: np.ndarray,
) -> list:
    """Sum the counts and discounts for each context in ``lookup_keys``. The result is independent of input order."""
    encoded = pa.array(contexts).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    counts_of_counts = np.bincount(
        4 * codes + np.minimum(counts, 3), minlength=4 * len(encoded.dictionary)
    )
    discount_mass = sum(
        discounts[count] * counts_of_counts[count::4] for count in (1, 2, 3)
    )
    return lookup_values(
        lookup_keys, encoded.dictionary, np.bincount(codes, counts), discount_mass
    )


def _score_shard(
    smoothing: Smoothing, shards: Shards, entries: np.ndarray
) -> pa.RecordBatch:
    """Join a shard's trigrams with its counts, and emit per-document token counts and costs sharded by doc_id."""

    def interpolate(
        order: int,
        backoff_probs: np.ndarray,
        counts: np.ndarray,
        *context_args: np.ndarray,
    ) -> np.ndarray:
        discounts = smoothing.discounts[order]
        total, discount_mass = _sum_by_context(*context_args, discounts)
        # Back off entirely to the lower order for unseen contexts.
        return np.divide(
            counts - discounts[np.minimum(counts, 3)] + discount_mass * backoff_probs,
            total,
            backoff_probs.copy(),
            where=total > 0,
        )

    fields = entries[:_NUM_FIELDS]
    kinds = entries[_NUM_FIELDS]
    v, u, w, doc_ids = fields.compress(kinds & _TO_SCORE, axis=1)
    unigrams, bigrams, hot_trigrams = (
        fields.compress(kinds == order, axis=1) for order in (1, 2, 3)
    )
    trigrams = np.hstack(
        [hot_trigrams, sum_by_gram(fields[:3].compress(kinds & _TO_COUNT, axis=1))]
    )
    (v_counts,) = lookup_values(v, *unigrams[:2])
    bigram_counts, w_counts = lookup_values(
        compute_ngram_keys([v, w]), compute_ngram_keys(bigrams[:2]), *bigrams[2:]
    )
    (trigram_counts,) = lookup_values(
        compute_ngram_keys([v, u, w]), compute_ngram_keys(trigrams[:3]), trigrams[3]
    )

    unigram_probs = smoothing.word_probabilities(w_counts)
    bigram_probs = interpolate(
        2, unigram_probs, bigram_counts, v, bigrams[0], bigrams[2]
    )
    trigram_probs = interpolate(
        3,
        bigram_probs,
        trigram_counts,
        compute_ngram_keys([v, u]),
        compute_ngram_keys(trigrams[:2]),
        trigrams[3],
    )
    adjusted_probs = (
        trigram_probs / unigram_probs * smoothing.word_probabilities(v_counts)
    )
    costs = np.rint(np.log2(adjusted_probs) / -_COST_UNIT).astype(np.int64)
    doc_totals = sum_by_key(np.stack([doc_ids, np.ones_like(costs), costs]))
    return shards.deal(shards.of(mix(doc_totals[0])), doc_totals)


def _sum_document_costs(entries: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(sum_by_key(entries)), ["doc_id", "tokens", "cost"])
