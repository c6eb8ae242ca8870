"""Remove word or byte spans from documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesmith.llm.arrays import lengths_to_offsets, sum_segments, lists, merge_spans
from tablesmith.llm.texts import Words, iter_text_chunks, flatten_bytes

_RESULT_SCHEMA = "doc_id bigint, n_units bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_spans(
    texts: DataFrame, spans: DataFrame, tokenize: Callable[[pa.Array], Words]
) -> DataFrame:
    """Remove from each text the half-open token spans listed in its ``(doc_id, starts, ends)`` row, if any.

    Returns the token count ``n_units``, ``n_removed``, the merged removed ``spans`` and the ``kept`` bytes. Separators
    between tokens are preserved unless they follow a removed token.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens, (data, text_offsets) = tokenize(chunk["text"]), flatten_bytes(
                chunk["text"]
            )
            # Leave a one-position gap between texts so that spans from different texts are never merged.
            base_offsets = tokens.bounds + np.arange(len(tokens.bounds))
            shift = base_offsets[chunk["starts"].value_parent_indices().to_numpy()]
            starts, ends = merge_spans(
                *(
                    chunk[name].flatten().to_numpy() + shift
                    for name in ("starts", "ends")
                )
            )
            span_offsets = np.searchsorted(starts, base_offsets)
            row_idx = np.searchsorted(base_offsets, starts, "right") - 1

            byte_starts = tokens.starts[starts - row_idx]
            reaches_end = ends - row_idx == tokens.bounds[row_idx + 1]
            byte_ends = np.where(
                reaches_end,
                text_offsets[row_idx + 1],
                tokens.starts.take(ends - row_idx, mode="clip"),
            )
            kept_bytes = b"".join(
                data[a:b]
                for a, b in zip(
                    [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(data)]
                )
            )
            kept_offsets = (
                text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
            removed_spans = pa.StructArray.from_arrays(
                [starts - base_offsets[row_idx], ends - base_offsets[row_idx]],
                ["start", "end"],
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_units": np.diff(tokens.bounds),
                    "n_removed": sum_segments(ends - starts, span_offsets),
                    "spans": lists(span_offsets, removed_spans),
                    "kept": pa.Array.from_buffers(pa.binary(), len(chunk), buffers),
                }
            )

    return texts.join(spans, "doc_id", "left").mapInArrow(
        remove_from_batches, _RESULT_SCHEMA
    )
