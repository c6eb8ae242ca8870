"""Exact top-k BM25 search using term-at-a-time scoring with limited accumulators (after Moffat and Zobel, 1996).

The inverted index is partitioned by document into bounded segments, so a very common term spans many short rows. A
search joins the index with the query terms and sends each (query block, segment) pair to a task, which processes each
query's terms rarest first. Once the remaining terms cannot raise a new document to the k-th partial score, no more
accumulators are created, and the long posting lists of frequent terms are only probed for the remaining candidates.

All scores are integers, so results do not depend on how the corpus is partitioned.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from tablesmith.llm.arrays import (
    lengths_to_offsets,
    find,
    find_group_offsets,
    lists,
    get_segment_ids,
)
from tablesmith.llm.corpus import deduplicate_by_id, select_text_rows, sanitized_text
from tablesmith.llm.groups import Groups, map_groups
from tablesmith.llm.texts import ALPHANUMERIC, iter_text_chunks, split_words
from tablesmith.operators.joins import lookup, union_all, semi_join
from tablesmith.operators.selection import top_k_per_key
from tablesmith.sources.scratch import keeps_only_result, materialize

# Each row is a posting list: segment-local document indices (``places``) and term frequencies (``counts``). The
# empty-term row is the segment header: it lists all document ids and lengths, and ``n_docs`` counts those with any term.
INDEX_SCHEMA = "segment bigint, term string, n_docs int, places array<int>, counts array<int>, doc_ids array<bigint>"
SEGMENT_TERMS = 1 << 21
BLOCK_QUERIES = 2_000

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_DELIMITERS = bytes(byte for byte in range(256) if not ALPHANUMERIC[byte])


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: k1 controls term frequency saturation and b controls document length normalisation."""

    k1_tenths: int = 12
    b_percent: int = 25

    def damping(
        self, doc_lengths: list[int], corpus_docs: int, corpus_terms: int
    ) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / mean_length)`` for each document, in thousandths."""
        scaled_lengths = np.array(
            [
                self.b_percent * length * corpus_docs // corpus_terms
                for length in doc_lengths
            ]
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths)


@keeps_only_result
def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, ranking: Bm25 = Bm25()
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``search`` on it."""
    return search(materialize(build_index(docs)), queries, k, ranking)


def build_index(docs: DataFrame, segment_terms: int = SEGMENT_TERMS) -> DataFrame:
    """Build a full-text inverted index (``INDEX_SCHEMA``) without a shuffle. Materialize it before searching.

    Terms are split on ASCII whitespace, punctuation and control characters, with A to Z lowercased. A null or empty
    text has no terms. Null ids are dropped, duplicate ids keep the lexicographically greatest text, and other columns
    are ignored. A task holds one segment in memory: about ``segment_terms`` terms, or one longer text, at roughly 60
    bytes per term. Indexes of disjoint document sets can be combined with a union.
    """
    return deduplicate_by_id(select_text_rows(docs)).mapInArrow(
        partial(_build_segments, segment_terms), INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    ranking: Bm25 = Bm25(),
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` documents for each of ``queries (item_id, text)`` as ``(item_id, rank, doc_id, score)``.

    Terms are weighted by their frequency in the query. Only positive scores are ranked, so a query with no indexed
    terms returns no rows, as does an empty index or query table. Ties are broken by ascending ``doc_id``. Queries are
    preprocessed like documents. ``block_queries`` affects performance only.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    size_exprs = (
        "sum(n_docs)",
        "sum(aggregate(counts, 0L, (total, length) -> total + length))",
    )
    corpus_docs, corpus_terms = (
        size or 0 for size in index.filter("term = ''").selectExpr(*size_exprs).first()
    )
    matched_postings = lookup(
        index,
        _weight_query_terms(index, queries, corpus_docs, block_queries),
        ["term"],
        "inner",
    )
    damping = partial(
        ranking.damping, corpus_docs=corpus_docs, corpus_terms=corpus_terms
    )
    schema = "item_id bigint, doc_id bigint, score bigint"
    candidates = map_groups(
        matched_postings,
        ["block", "segment"],
        partial(_search_segments, k, damping),
        schema,
        ["df", "term"],
    )
    ranked = top_k_per_key(candidates, ["item_id"], [desc("score"), "doc_id"], k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _build_segments(
    segment_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_chunks, pending_size = [], 0
    for chunk in iter_text_chunks(batches, min(segment_terms, 1 << 18)):
        words = split_words(chunk["text"], lower=True, letters=ALPHANUMERIC)
        buffers = map(
            pa.py_buffer,
            (
                lengths_to_offsets(words.ends - words.starts),
                words.data.translate(None, _TERM_DELIMITERS),
            ),
        )
        terms = pa.LargeStringArray.from_buffers(len(words.starts), *buffers)
        pending_chunks.append(
            (chunk["doc_id"].to_numpy().copy(), np.diff(words.bounds), terms)
        )
        pending_size += len(terms) + len(chunk)
        if pending_size >= segment_terms:
            yield from _invert_segment(*zip(*pending_chunks))
            pending_chunks, pending_size = [], 0
    if pending_chunks:
        yield from _invert_segment(*zip(*pending_chunks))


def _invert_segment(
    doc_ids: tuple, doc_lengths: tuple, terms: tuple
) -> Iterator[pa.RecordBatch]:
    """Build one segment's index rows from chunks of document ids, lengths and terms."""
    doc_ids, doc_lengths = np.concatenate(doc_ids), np.concatenate(doc_lengths)

    def build_batch(
        row_terms: pa.Array,
        doc_freqs: np.ndarray,
        offsets: np.ndarray,
        *list_values: np.ndarray,
        ids: pa.Array,
    ):
        columns = [
            np.full(len(row_terms), doc_ids[0]),
            row_terms.cast(pa.string()),
            pa.array(doc_freqs, pa.int32()),
        ]
        columns += [
            lists(np.asarray(offsets), values.astype(np.int32))
            for values in list_values
        ]
        return pa.record_batch(
            [*columns, ids],
            ["segment", "term", "n_docs", "places", "counts", "doc_ids"],
        )

    encoded = pa.concat_arrays(terms).dictionary_encode()
    term_doc_pairs = encoded.indices.to_numpy().astype(
        np.int64
    ) << 32 | get_segment_ids(lengths_to_offsets(doc_lengths))
    term_doc_pairs, term_freqs = np.unique(term_doc_pairs, return_counts=True)
    if len(term_doc_pairs):
        header_offsets = np.array([0, len(doc_ids)])
        term_offsets = find_group_offsets(term_doc_pairs >> 32)
        ids = lists(header_offsets, doc_ids)
        yield build_batch(
            pa.array([""]),
            [np.count_nonzero(doc_lengths)],
            header_offsets,
            np.arange(len(doc_ids)),
            doc_lengths,
            ids=ids,
        )
        null_ids = pa.nulls(len(encoded.dictionary), ids.type)
        yield build_batch(
            encoded.dictionary,
            np.diff(term_offsets),
            term_offsets,
            term_doc_pairs & 0xFFFFFFFF,
            term_freqs,
            ids=null_ids,
        )


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, corpus_docs: int, block_queries: int
) -> DataFrame:
    """Return each query block's terms with their corpus document frequency (``df``) and per-query weights."""
    queries = deduplicate_by_id(
        queries.select(col("item_id").cast("bigint"), sanitized_text()), "item_id"
    )
    block = pmod(xxhash64("item_id"), lit(queries.count() // block_queries + 1))
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = queries.select(
        "item_id",
        explode(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0)).alias("term"),
    )
    terms = materialize(
        terms.groupBy("item_id", "term").count().withColumn("block", block)
    )

    doc_freqs = (
        semi_join(index, terms, ["term"])
        .groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
    )
    weight = col("count") * floor(
        1000 * ln(float(2 * corpus_docs + 2) / (2 * col("df") + 1))
    )
    weighted = (
        lookup(terms, doc_freqs, ["term"], "inner")
        .withColumn("weight", weight)
        .filter("weight > 0")
    )
    queries_by_term = weighted.groupBy("block", "term", "df").agg(
        collect_list(struct("item_id", "weight")).alias("askers")
    )
    return materialize(
        union_all(
            [
                queries_by_term,
                terms.selectExpr("block", "'' AS term", "0L AS df").distinct(),
            ]
        )
    )


class _Segment:
    """One segment's postings for the terms of one query block, with precomputed unweighted impact scores."""

    def __init__(self, rows: pa.RecordBatch, damping: np.ndarray):
        self._size = len(damping)
        self._bounds = lengths_to_offsets(rows["n_docs"].to_numpy())
        self._places = rows["places"].flatten().to_numpy().astype(np.intp)
        term_freqs = rows["counts"].flatten().to_numpy().astype(np.int64)
        self._impacts = (
            10**9 * term_freqs // (1000 * term_freqs + damping[self._places])
        )
        self._peaks = np.maximum.reduceat(self._impacts, self._bounds[:-1])

    def contenders(
        self, terms: np.ndarray, weights: np.ndarray, k: int, bar: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and exact scores of the top-k documents (with ties) reaching ``bar``. Pass terms rarest first."""
        upper_bounds = np.cumsum((weights * self._peaks[terms])[::-1])[::-1]
        scores = np.zeros(self._size, np.int64)
        has_accumulator = np.zeros(self._size, bool)
        accumulators = self._places[:0]
        for term, weight, upper_bound in zip(
            terms.tolist(), weights.tolist(), upper_bounds.tolist()
        ):
            postings = slice(self._bounds[term], self._bounds[term + 1])
            doc_indices = self._places[postings]
            impacts = self._impacts[postings]
            # A document that only equals the threshold may still win the tie-break.
            if upper_bound >= bar:
                accumulators = np.concatenate(
                    [accumulators, doc_indices[~has_accumulator[doc_indices]]]
                )
                has_accumulator[doc_indices] = True
                scores[doc_indices] += weight * impacts
            else:
                accumulators = accumulators[scores[accumulators] + upper_bound >= bar]
                _, hits = find(doc_indices, accumulators)
                scores[doc_indices[hits]] += weight * impacts[hits]
            if len(accumulators) >= k:
                bar = max(bar, np.partition(scores[accumulators], -k)[-k])
        candidates = accumulators[scores[accumulators] >= bar]
        return candidates, scores[candidates]


def _search_segments(
    k: int, damping: partial, groups: Groups
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's top documents per query, using the task's running top-k scores to prune later segments."""
    current_block, top_scores = None, {}
    for group in groups:
        rows = pa.concat_batches(list(group))
        (header,), rows = rows[:1].to_pylist(), rows[1:]
        if not len(rows):
            continue
        if header["block"] != current_block:
            current_block, top_scores = header["block"], {}
        segment = _Segment(rows, damping(header["counts"]))
        doc_ids = np.array(header["doc_ids"])
        results = []
        for item_id, terms, weights in _group_terms_by_query(rows["askers"]):
            prev_scores = top_scores.get(item_id, np.zeros(0, np.int64))
            doc_indices, scores = segment.contenders(
                terms, weights, k, bar=prev_scores[0] if len(prev_scores) == k else 1
            )
            top_k = np.lexsort((doc_ids[doc_indices], -scores))[:k]
            top_scores[item_id] = np.sort(np.concatenate([prev_scores, scores[top_k]]))[
                -k:
            ]
            results.append(
                np.stack(
                    [
                        np.full(len(top_k), item_id),
                        doc_ids[doc_indices[top_k]],
                        scores[top_k],
                    ]
                )
            )
        yield pa.record_batch(list(np.hstack(results)), ["item_id", "doc_id", "score"])


def _group_terms_by_query(
    queries_by_term: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Invert per-term query lists into per-query terms and weights, preserving term order."""
    item_ids, weights = (
        field.to_numpy() for field in queries_by_term.flatten().flatten()
    )
    terms = get_segment_ids(
        lengths_to_offsets(pc.list_value_length(queries_by_term).to_numpy())
    )
    order = np.argsort(item_ids, kind="stable")
    for start, end in pairwise(find_group_offsets(item_ids[order])):
        indices = order[start:end]
        yield int(item_ids[indices[0]]), terms[indices], weights[indices]
