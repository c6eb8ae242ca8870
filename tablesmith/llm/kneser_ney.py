"""Train a word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Texts are split on ASCII whitespace and ASCII letters are lowercased. Words are encoded as 64-bit IDs, so the vocabulary
grows with the corpus. Each text is padded with two start tokens and one end token. All n-grams are counted, without
pruning. Each n-gram is stored as a matrix column: (v, u, w) for the trigram u v w, and (v, w) for the bigram v w.

Most trigrams occur only once, so a trigram count table would be larger than the corpus. The model stores the training
texts instead, and trigram counts are recomputed on demand in the shards that need them.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablesmith.llm.arrays import (
    sliding_uint64_view,
    find_group_offsets,
    sum_segments,
    mix,
    coalesce_arrays,
)
from tablesmith.llm.corpus import count_text_bytes, sanitized_text
from tablesmith.llm.groups import Groups, map_groups
from tablesmith.llm.postings import BYTES_PER_WORD
from tablesmith.llm.shards import BLOCKS_SCHEMA, SHARD_ENTRIES, Shards, pack, unpack
from tablesmith.llm.texts import Words, iter_text_chunks, split_words, hash_words
from tablesmith.operators.joins import union_all
from tablesmith.sources.scratch import keeps_only_result, materialize

# The start token is never predicted and the end token is never a context, so they can share an ID.
BOUNDARY_TOKEN_ID = 0
# Fallback discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0, 0.5, 1, 1.5)
_HEADER_FORMAT = "<qq"
_COUNTS_SCHEMA = f"order bigint, {BLOCKS_SCHEMA}, size bigint, total bigint, counts_of_counts array<bigint>"
_SPACE_PADDING = int.from_bytes(b" " * 8)

# Takes the rows v, u and w and returns a boolean mask of the trigrams to keep.
NgramFilter = Callable[[Sequence[np.ndarray]], np.ndarray]


class Smoothing(NamedTuple):
    """Smoothing parameters: per-order discounts, the total unigram continuation count and a per-word pseudocount."""

    discounts: dict[int, np.ndarray]
    total: int
    share: float

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the given continuation counts. Unseen words have a count of 0."""
        return (
            counts - self.discounts[1][np.minimum(counts, 3)] + self.share
        ) / self.total


class KneserNeyModel(NamedTuple):
    """A trained model: the training ``texts`` and a ``counts`` table of serialized blocks of ``order`` 1 and 2.

    Decode the blocks with ``unpack_counts``. Each entry holds an n-gram and its continuation count. Bigram entries also
    hold the continuation count of their last word, w.
    """

    texts: DataFrame
    counts: DataFrame
    smoothing: Smoothing


def encode_words(words: Words) -> np.ndarray:
    """Encode words as 64-bit IDs. Space-pad words of up to eight bytes, which compresses well, and hash longer ones."""
    lengths = words.ends - words.starts
    padding_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    ids = (
        (sliding_uint64_view(words.data)[words.starts] ^ _SPACE_PADDING)
        << padding_bits
        >> padding_bits
    )
    ids[long_indices] = hash_words(
        words._replace(starts=words.starts[long_indices], ends=words.ends[long_indices])
    )
    return ids.view(np.int64)


def extract_trigrams(
    texts: pa.Array, wanted: NgramFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return one trigram per word and end token, and the trigram count per text. Texts without words yield none."""
    words = split_words(texts, lower=True)
    padded_ids = np.insert(
        encode_words(words), np.repeat(words.bounds, 2), BOUNDARY_TOKEN_ID
    )
    v = padded_ids[1:-1]
    u = padded_ids[:-2]
    w = padded_ids[2:]
    within_text = (v != BOUNDARY_TOKEN_ID) | (w != BOUNDARY_TOKEN_ID)
    indices = np.flatnonzero(within_text & wanted([v, u, w]) if wanted else within_text)
    trigrams_per_text = np.diff(
        np.searchsorted(indices, words.bounds + 2 * np.arange(len(words.bounds)))
    )
    return np.stack([v[indices], u[indices], w[indices]]), trigrams_per_text


def compute_ngram_keys(grams: Sequence[np.ndarray]) -> np.ndarray:
    """Hash the words of each n-gram into a 64-bit key."""
    keys = mix(grams[0])
    for word_ids in grams[1:]:
        keys = mix(keys + word_ids.view(np.uint64))
    return keys.view(np.int64)


def lookup_values(
    wanted: np.ndarray, keys: np.ndarray | pa.Array, *fields: np.ndarray
) -> list[np.ndarray]:
    """Look up each field's values for the ``wanted`` keys, defaulting to 0 if missing. ``keys`` must be unique."""
    indices = (
        pc.index_in(pa.array(wanted), pa.array(keys)).fill_null(len(keys)).to_numpy()
    )
    return [np.append(field, 0).take(indices) for field in fields]


def pack_counts(entries: np.ndarray, order: int) -> bytes:
    """Serialize entries, dictionary-encoding their ``order`` leading word IDs because hashes do not compress."""
    encoded_words = pa.array(entries[:order].ravel()).dictionary_encode()
    encoded_entries = np.vstack(
        [encoded_words.indices.to_numpy().reshape(order, -1), entries[order:]]
    )
    dictionary = encoded_words.dictionary.to_numpy()
    return (
        struct.pack(_HEADER_FORMAT, order, len(dictionary))
        + dictionary.tobytes()
        + pack(encoded_entries)
    )


def unpack_counts(block: bytes) -> np.ndarray:
    """Deserialize a block written by ``pack_counts``."""
    (order, dictionary_size), header_size = struct.unpack_from(
        _HEADER_FORMAT, block
    ), struct.calcsize(_HEADER_FORMAT)
    dictionary = np.frombuffer(block, np.int64, dictionary_size, header_size)
    entries = unpack(block[header_size + dictionary.nbytes :])
    entries[:order] = dictionary.take(entries[:order])
    return entries


def sum_by_key(entries: np.ndarray) -> np.ndarray:
    """Group entries by key and sum the other fields, returning keys in ascending order."""
    keys, *values = entries.take(np.argsort(entries[0]), axis=1)
    offsets = find_group_offsets(keys)
    return np.stack(
        [keys[offsets[:-1]], *(sum_segments(field, offsets) for field in values)]
    )


def sum_by_gram(grams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Group by n-gram and sum ``counts``, or count occurrences if ``counts`` is omitted."""
    sort_indices = np.argsort(keys := compute_ngram_keys(grams))
    offsets = find_group_offsets(keys[sort_indices])
    sums = (
        np.diff(offsets)
        if counts is None
        else sum_segments(counts[sort_indices], offsets)
    )
    return np.vstack([grams.take(sort_indices[offsets[:-1]], axis=1), sums])


def train_kneser_ney(train_df: DataFrame) -> KneserNeyModel:
    """Train a model on the ``text`` column of ``train_df``, without truncating texts or deduplicating rows.

    Null texts and texts without words are ignored. The vocabulary consists of the observed words, the end token and one
    unknown token for all out-of-vocabulary words. If the corpus has no words, those two tokens are equally likely.
    """
    texts = train_df.select(sanitized_text())
    shards = Shards.holding(
        texts.sparkSession, count_text_bytes(texts) // BYTES_PER_WORD
    )
    counts_df = _count_all_orders(texts, shards)
    discounts = {
        order: _estimate_discounts(counts_df.filter(col("order") == order))
        for order in (1, 2, 3)
    }

    sum_columns = ("total", "size", "counts_of_counts[1]", "counts_of_counts[2]")
    total, vocab_size, n1, n2 = (
        counts_df.filter("order = 1")
        .selectExpr(*(f"sum({column})" for column in sum_columns))
        .first()
    )
    if total:
        smoothing = Smoothing(
            discounts,
            total,
            discounts[1] @ [0, n1, n2, vocab_size - n1 - n2] / (vocab_size + 1),
        )
    else:
        smoothing = Smoothing(discounts, total=2, share=1)
    return KneserNeyModel(
        texts, counts_df.filter("order < 3").select("order", "block"), smoothing
    )


def count_trigrams(texts: DataFrame, shards: Shards, wanted: NgramFilter) -> DataFrame:
    """Count the trigrams in ``text`` that pass the ``wanted`` filter and return them as blocks of ``order`` 3."""
    return materialize(
        _aggregate_shard_counts(_partition_trigrams(texts, shards, wanted), shards)
    )


@keeps_only_result
def _count_all_orders(texts: DataFrame, shards: Shards) -> DataFrame:
    """Count all orders, deriving continuation counts (distinct preceding words) from the next order's n-gram types."""
    counts_df = _count_bigrams(texts, shards)
    bigrams_df = counts_df.filter("order = 2")
    word_blocks_df = bigrams_df.mapInArrow(
        lambda batches: _deal(
            (entries[[1]] for entries in _iter_unpacked_counts(batches)), shards
        ),
        BLOCKS_SCHEMA,
    )
    unigrams_df = materialize(_aggregate_shard_counts(word_blocks_df, shards))
    return union_all(
        [
            unigrams_df,
            _with_word_counts(bigrams_df, unigrams_df, shards),
            counts_df.filter("order = 3"),
        ]
    )


@keeps_only_result
def _count_bigrams(texts: DataFrame, shards: Shards) -> DataFrame:
    """Compute bigram continuation counts. For trigrams, keep only the statistics needed to estimate discounts."""

    def to_bigrams(entries: np.ndarray) -> pa.RecordBatch:
        v, _, w, counts = sum_by_gram(entries[:-1], entries[-1])
        (blocks,) = _deal([np.stack([v, w])], shards)
        stats_column = pa.array(
            [_counts_of_counts(counts), *[None] * (len(blocks) - 1)]
        )
        return blocks.append_column("counts_of_counts", stats_column)

    schema = f"{BLOCKS_SCHEMA}, counts_of_counts array<bigint>"
    bigram_blocks_df = materialize(
        shards.apply(_partition_trigrams(texts, shards), to_bigrams, schema)
    )
    trigram_stats_df = bigram_blocks_df.selectExpr(
        "3L AS order", "counts_of_counts"
    ).dropna()
    return union_all(
        [
            _aggregate_shard_counts(bigram_blocks_df.drop("counts_of_counts"), shards),
            trigram_stats_df,
        ]
    )


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(counts[counts <= 4], minlength=5).tolist()


def _build_counts_row(
    entries: np.ndarray, order: int, shards: Shards
) -> pa.RecordBatch:
    """Build a row containing one shard's serialized ``block`` and its count statistics."""
    shard = shards.of(compute_ngram_keys(entries[:order, :1]))
    counts = entries[order]
    stats = {
        "size": [len(counts)],
        "total": [counts.sum()],
        "counts_of_counts": [_counts_of_counts(counts)],
    }
    return pa.record_batch(
        {
            "order": [order],
            "shard": shard,
            "block": [pack_counts(entries, order)],
            **stats,
        }
    )


def _iter_unpacked_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        unpack_counts(block.as_py()) for batch in batches for block in batch["block"]
    )


def _deal(
    ngram_arrays: Iterable[np.ndarray], shards: Shards
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts in batches and hash-partition them into shards."""
    for partial_counts in map(
        sum_by_gram, coalesce_arrays(ngram_arrays, SHARD_ENTRIES)
    ):
        yield shards.deal(
            shards.of(compute_ngram_keys(partial_counts[:-1])), partial_counts
        )


def _partition_trigrams(
    texts: DataFrame, shards: Shards, wanted: NgramFilter | None = None
) -> DataFrame:
    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _deal(
            (
                extract_trigrams(chunk["text"], wanted)[0]
                for chunk in iter_text_chunks(batches)
            ),
            shards,
        )

    return texts.mapInArrow(partition_batches, BLOCKS_SCHEMA)


def _aggregate_shard_counts(blocks_df: DataFrame, shards: Shards) -> DataFrame:
    def aggregate_shard(entries: np.ndarray) -> pa.RecordBatch:
        aggregated = sum_by_gram(entries[:-1], entries[-1])
        return _build_counts_row(
            aggregated.take(np.argsort(aggregated[0]), axis=1),
            len(aggregated) - 1,
            shards,
        )

    return shards.apply(blocks_df, aggregate_shard, _COUNTS_SCHEMA)


def _with_word_counts(
    bigrams_df: DataFrame, unigrams_df: DataFrame, shards: Shards
) -> DataFrame:
    """Join the unigram count of w onto each bigram. Lookups are deduplicated per shard to avoid skew from hot keys."""

    # A request is (word ID, ~requesting shard). The complement is negative, which distinguishes it from a count.
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, entries in zip(
                batch["shard"].to_pylist(), _iter_unpacked_counts([batch])
            ):
                word_ids = pc.unique(entries[1]).to_numpy()
                yield shards.deal(
                    shards.of(compute_ngram_keys([word_ids])),
                    np.stack([word_ids, np.full(len(word_ids), ~shard)]),
                )

    def partition_unigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            shards.deal(shards.of(compute_ngram_keys(entries[:1])), entries)
            for entries in _iter_unpacked_counts(batches)
        )

    def resolve_requests(entries: np.ndarray) -> pa.RecordBatch:
        word_ids, encoded_shards = entries.compress(entries[1] < 0, axis=1)
        return shards.deal(
            ~encoded_shards,
            np.stack(
                [
                    word_ids,
                    *lookup_values(word_ids, *entries.compress(entries[1] > 0, axis=1)),
                ]
            ),
        )

    def join_word_counts(groups: Groups) -> Iterator[pa.RecordBatch]:
        for group in groups:
            bigram_block, *response_blocks = (
                block.as_py() for batch in group for block in batch["block"]
            )
            entries = unpack_counts(bigram_block)
            word_counts = lookup_values(
                entries[1], *np.hstack(list(map(unpack, response_blocks)))
            )
            yield _build_counts_row(np.vstack([entries, *word_counts]), 2, shards)

    bigrams_df = bigrams_df.select("shard", "block")
    lookup_input_df = bigrams_df.mapInArrow(build_requests, BLOCKS_SCHEMA).unionByName(
        unigrams_df.mapInArrow(partition_unigrams, BLOCKS_SCHEMA)
    )
    responses_df = shards.apply(lookup_input_df, resolve_requests, BLOCKS_SCHEMA)
    combined_df = bigrams_df.withColumn("is_answer", lit(False)).unionByName(
        responses_df.withColumn("is_answer", lit(True))
    )
    return map_groups(
        combined_df, ["shard"], join_word_counts, _COUNTS_SCHEMA, ["is_answer"]
    )


def _estimate_discounts(counts_df: DataFrame) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    n = counts_df.agg(
        *(F.sum(col("counts_of_counts")[count]) for count in range(5))
    ).first()
    if all(n[1:]):
        scale = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array(_DEFAULT_DISCOUNTS)
