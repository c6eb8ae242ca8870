"""Find candidate duplicate text windows using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window's anchor is its fixed-length n-gram with the minimum hash, taking the leftmost on ties. Identical windows have
the same anchor at the same offset, so a window whose anchor is not selected anywhere else is unique. Consecutive
windows usually share an anchor and are processed together as a single run.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesmith.llm.arrays import hash_ngrams, find_group_offsets, lists, mix
from tablesmith.llm.postings import summarize_shared_postings
from tablesmith.llm.texts import Words, iter_text_chunks

_POSITION_BITS = 32
_RUNS_PER_BATCH = 10_000
_MIN_SKEWED_RUNS = 200


class Runs(NamedTuple):
    """Parallel arrays describing runs of consecutive windows that share an anchor.

    Each run covers ``count`` windows of text ``row``, beginning at ``start``. Its anchor is at ``start + offset``.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    offset: np.ndarray
    anchor_hash: np.ndarray


@dataclass(frozen=True)
class Winnowing:
    """Winnowing with the given window and anchor lengths, both measured in tokens such as words or bytes."""

    window: int
    anchor: int

    def __post_init__(self):
        if not 0 < self.anchor <= self.window:
            raise ValueError("an anchor is neither empty nor longer than its window")

    def runs(self, tokens: np.ndarray, offsets: np.ndarray) -> Runs:
        """Group each text's windows into runs that share an anchor. ``tokens`` are unsigned 64-bit integers."""
        hashes = hash_ngrams(tokens, self.anchor)
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        ngrams_per_window = self.window - self.anchor + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.zeros(len(tokens) + 1, bool)
        is_boundary[1 : len(minima)] = minima[1:] != minima[:-1]
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        is_valid = boundaries[:-1] < start_limits[row]
        row = row[is_valid]
        start = boundaries[:-1][is_valid]
        anchor_pos = minima[start].astype(np.uint32).astype(np.int64)
        return Runs(
            row,
            start - offsets[row],
            np.diff(boundaries)[is_valid],
            anchor_pos - start,
            mix(hashes[anchor_pos]),
        )

    def recurring_runs(
        self,
        texts_df: DataFrame,
        tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        total_tokens: int,
    ) -> DataFrame:
        """Return ``(doc_id, runs)`` for runs that share an anchor with another run.

        Only these runs can contain duplicate windows.
        """

        def build_anchor_postings(chunk: pa.RecordBatch) -> np.ndarray:
            row, start, count, offset, anchor_hash = self.runs(*tokenize(chunk["text"]))
            return np.stack(
                [
                    anchor_hash.view(np.int64),
                    chunk["doc_id"].to_numpy()[row],
                    start,
                    count,
                    offset,
                ]
            )

        estimated_postings = 2 * total_tokens // (self.window - self.anchor + 2)
        schema = (
            "doc_id bigint, runs array<struct<start: int, count: int, offset: int>>"
        )
        return summarize_shared_postings(
            texts_df,
            build_anchor_postings,
            estimated_postings,
            _collect_runs_by_doc,
            schema,
        )

    def excerpts(
        self,
        texts_df: DataFrame,
        runs_df: DataFrame,
        tokenize: Callable[[pa.Array], Words],
        thin: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    ) -> DataFrame:
        """Return ``(doc_id, start, offset, excerpt)`` per run, where ``excerpt`` holds the bytes its windows span.

        ``thin`` is an optional map-side filter applied to each output batch.
        """

        def extract_excerpts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                tokens, row = (
                    tokenize(chunk["text"]),
                    chunk["runs"].value_parent_indices().to_numpy(),
                )
                start, count, offset = (
                    field.to_numpy() for field in chunk["runs"].flatten().flatten()
                )
                first_idx = tokens.bounds[row] + start
                spans = zip(
                    tokens.starts[first_idx].tolist(),
                    tokens.ends[first_idx + count + self.window - 2].tolist(),
                )
                locations = pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(row),
                        "start": start,
                        "offset": offset,
                    }
                )
                for batch_idx, batch_spans in enumerate(
                    batched(spans, _RUNS_PER_BATCH)
                ):
                    excerpt_array = pa.array(
                        [tokens.data[begin:end] for begin, end in batch_spans],
                        pa.binary(),
                    )
                    yield thin(
                        locations.slice(
                            batch_idx * _RUNS_PER_BATCH, len(excerpt_array)
                        ).append_column("excerpt", excerpt_array)
                    )

        schema = "doc_id bigint, start int, offset int, excerpt binary"
        return texts_df.join(runs_df, "doc_id").mapInArrow(extract_excerpts, schema)


def get_skew_threshold(runs_df: DataFrame, total_runs: int) -> int:
    """Return the run count above which an anchor is treated as a skewed key.

    A skewed anchor has more runs than the average shuffle partition, so there are fewer such anchors than partitions.
    """
    return max(
        total_runs
        // int(runs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MIN_SKEWED_RUNS,
    )


def _collect_runs_by_doc(postings: np.ndarray) -> pa.RecordBatch:
    doc_ids, _, _, *fields = postings.take(np.argsort(postings[0]), axis=1)
    offsets = find_group_offsets(doc_ids)
    order = np.argsort(
        np.repeat(offsets[:-1], np.diff(offsets)) << _POSITION_BITS | fields[0]
    )
    runs = pa.StructArray.from_arrays(
        [field[order].astype(np.int32) for field in fields],
        ["start", "count", "offset"],
    )
    return pa.record_batch(
        {"doc_id": doc_ids[offsets[:-1]], "runs": lists(offsets, runs)}
    )
