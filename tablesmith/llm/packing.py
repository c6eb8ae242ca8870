"""Pack tokenised documents into fixed-length training sequences using best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024): only documents longer than the sequence
length are split, and no tokens are dropped. Documents are sharded by a seeded hash and each shard is packed
independently, so the result does not depend on the input partitioning.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tablesmith.llm.arrays import (
    lengths_to_offsets,
    find_group_offsets,
    sum_segments,
    lists,
    get_segment_ids,
    concat_ranges,
)
from tablesmith.llm.corpus import count_text_bytes, select_text_rows
from tablesmith.llm.groups import Groups, map_groups
from tablesmith.llm.texts import flatten_bytes
from tablesmith.llm.tokenizer import Vocabulary

SEQUENCES_SCHEMA = (
    "shard bigint, sequence bigint, n_tokens int, dtype string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_numbers array<bigint>, doc_offsets array<bigint>"
)
# Maximum number of copies of a row to pack separately. A higher limit would produce many mostly padded sequences.
MAX_EPOCHS = 16


class CapacityTree:
    """Max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for ``size`` and return its id and free space, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        largest = free_space if self._sequences[free_space] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            largest = max(largest, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign a zero-based sequence id to each segment of 1 to ``capacity`` tokens. Ties are placed in input order."""
    tree = CapacityTree(capacity)
    num_sequences = 0
    sequence_ids = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment_idx, size in zip(order.tolist(), sizes[order].tolist()):
        sequence_id, free_space = tree.take(size) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[segment_idx] = sequence_id
        tree.add(sequence_id, free_space - size)
    return sequence_ids


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    seed: int = 0,
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenise each text in full, append the vocabulary's EOS token, and return one row per packed sequence.

    - ``shard`` and ``sequence`` identify the row; a shard has about ``shard_bytes`` of text.
    - ``input_ids`` and ``position_ids`` hold ``length`` values of the NumPy type ``dtype``. Values after the first
      ``n_tokens`` are padding (the EOS token at position 0). Positions reset at each segment.
    - ``cu_seqlens`` holds the cumulative segment lengths, starting at 0.
    - ``doc_ids``, ``doc_numbers`` and ``doc_offsets`` hold each segment's document id, that document's index within
      the shard, and the segment's token offset within the document.

    Every row of ``docs`` is packed, including duplicates and null ids. A null or empty text yields only the EOS token.
    Up to ``MAX_EPOCHS`` rows with the same id and text are guaranteed not to share a sequence.

    Empty input returns no rows, and other columns are ignored. Texts are never truncated: a task loads each one in
    full, using memory proportional to its length.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    texts = select_text_rows(docs)
    num_shards = count_text_bytes(texts) // shard_bytes + 1
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    sharded = texts.withColumn("draw", row_hash).withColumn(
        "shard", pmod("draw", lit(num_shards))
    )
    pack_fn = partial(_pack_shards, vocabulary, length, 2 * shard_bytes)
    return map_groups(
        sharded, ["shard"], pack_fn, SEQUENCES_SCHEMA, order=["draw", "doc_id"]
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to Parquet and read them back. ``path`` must not already exist."""
    sequences.write.parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` into a matrix with one row per sequence, for use in a data loader."""
    if not len(sequences):
        return np.zeros((0, 0), np.uint16)
    data, _ = flatten_bytes(sequences[column].combine_chunks())
    return np.frombuffer(data, sequences["dtype"][0].as_py()).reshape(
        len(sequences), -1
    )


def _pack_shards(
    vocabulary: Vocabulary, length: int, pool_bytes: int, shards: Groups
) -> Iterator[pa.RecordBatch]:
    eos_id = vocabulary.end_id
    dtype = np.dtype("<u2" if max(eos_id, length - 1) < 1 << 16 else "<u4")
    encode = vocabulary.encoder(dtype)
    for shard in shards:
        num_docs = num_sequences = 0
        for batch in chain.from_iterable(
            map(_split_by_epoch, _iter_bounded_batches(shard, pool_bytes))
        ):
            tokens, offsets = encode(batch["text"])
            tokens = np.insert(tokens, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            packed = _pack_batch(
                batch, tokens, offsets, length, eos_id, num_docs, num_sequences
            )
            num_docs = num_docs + len(batch)
            num_sequences = num_sequences + len(packed)
            yield packed


def _iter_bounded_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a shard's rows to about ``target_bytes`` per batch, bounding memory even for heavily duplicated rows."""
    buffer, bytes_seen, current_id = [], 0, 0
    for batch in batches:
        byte_offsets = bytes_seen + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 16
        )
        bytes_seen = byte_offsets[-1]
        batch_ids = byte_offsets[:-1] // target_bytes
        row_offsets = find_group_offsets(batch_ids)
        for start, end in zip(row_offsets[:-1], row_offsets[1:]):
            if batch_ids[start] != current_id:
                yield pa.concat_batches(buffer)
                buffer, current_id = [], batch_ids[start]
            buffer.append(batch[start:end])
    yield pa.concat_batches(buffer)


def _split_by_epoch(pool: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into the first copy of each row, the second copy, and so on. Duplicates share a ``draw`` hash."""
    epochs = (
        concat_ranges(0, np.diff(find_group_offsets(pool["draw"].to_numpy())))
        % MAX_EPOCHS
    )
    return (pool.filter(epochs == epoch) for epoch in range(epochs.max() + 1))


def _pack_batch(
    pool: pa.RecordBatch,
    tokens: np.ndarray,
    token_offsets: np.ndarray,
    length: int,
    pad_id: int,
    first_doc_number: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    segments_per_doc = -(-np.diff(token_offsets) // length)
    doc_idx = get_segment_ids(lengths_to_offsets(segments_per_doc))
    doc_offsets = concat_ranges(0, segments_per_doc) * length
    sizes = np.minimum(np.diff(token_offsets)[doc_idx] - doc_offsets, length)
    sequence_ids = best_fit_decreasing(sizes, length)
    order = np.lexsort((-sizes, sequence_ids))
    doc_idx = doc_idx[order]
    doc_offsets = doc_offsets[order]
    sizes = sizes[order]
    sequence_ids = sequence_ids[order]

    sequence_offsets = find_group_offsets(sequence_ids)
    num_sequences = len(sequence_offsets) - 1
    cumulative_sizes = lengths_to_offsets(sizes)
    dst_starts = (
        cumulative_sizes[:-1] - cumulative_sizes[sequence_offsets[sequence_ids]]
    )
    input_ids = np.full((num_sequences, length), pad_id, tokens.dtype)
    position_ids = np.zeros((num_sequences, length), tokens.dtype)
    position_range = np.arange(length, dtype=tokens.dtype)
    src_starts = token_offsets[doc_idx] + doc_offsets
    for row, dst, src, size in zip(
        sequence_ids.tolist(), dst_starts.tolist(), src_starts.tolist(), sizes.tolist()
    ):
        input_ids[row, dst : dst + size] = tokens[src : src + size]
        position_ids[row, dst : dst + size] = position_range[:size]

    cu_seqlens = np.insert(dst_starts + sizes, sequence_offsets[:-1], 0).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "shard": pa.repeat(pool["shard"][0], num_sequences),
            "sequence": first_sequence_id + np.arange(num_sequences),
            "n_tokens": sum_segments(sizes, sequence_offsets).astype(np.int32),
            "dtype": pa.repeat(tokens.dtype.str, num_sequences),
            "input_ids": pa.array([row.tobytes() for row in input_ids], pa.binary()),
            "position_ids": pa.array(
                [row.tobytes() for row in position_ids], pa.binary()
            ),
            "cu_seqlens": lists(
                sequence_offsets + np.arange(num_sequences + 1), cu_seqlens
            ),
            "doc_ids": lists(sequence_offsets, pool["doc_id"].take(doc_idx)),
            "doc_numbers": lists(sequence_offsets, first_doc_number + doc_idx),
            "doc_offsets": lists(sequence_offsets, doc_offsets),
        }
    )
