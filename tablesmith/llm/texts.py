"""Split Arrow text arrays into words or characters without creating a Python object per element."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesmith.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_view,
    mix,
    concat_ranges,
    iter_batch_slices,
)

# Bytes of text processed at a time, sized so that a task's working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Lookup tables that flag word bytes. Non-ASCII bytes always count as part of a word.
NOT_WHITE_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` of ``text``, which must be non-null."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), chunk_bytes
        ):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_words(
    texts: pa.Array, lower: bool = False, letters: bytes = NOT_WHITE_SPACE
) -> Words:
    """Split texts into maximal runs of the bytes flagged in ``letters``. ``lower`` lowercases ASCII only."""
    data, offsets = flatten_bytes(texts)
    in_word = np.frombuffer(data.translate(letters), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(
        data.lower() if lower else data, starts, ends, np.searchsorted(starts, offsets)
    )


def single_spaced_words(texts: pa.Array) -> Words:
    """Split on whitespace and rebuild the buffer with exactly one space after each word."""
    words = split_words(texts)
    word_bytes = np.frombuffer(
        words.data.translate(None, string.whitespace.encode()), np.uint8
    )
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    spaced = np.insert(word_bytes, np.cumsum(words.ends - words.starts), ord(" "))
    return Words(spaced.tobytes(), offsets[:-1], offsets[1:] - 1, words.bounds)


def split_bytes(texts: pa.Array) -> Words:
    """Treat each byte as a word, for jobs that support both byte and word granularity."""
    data, offsets = flatten_bytes(texts)
    positions = np.arange(len(data) + 1, dtype=np.int32)
    return Words(data, positions[:-1], positions[1:], offsets)


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing position-dependent hashes of its 8-byte blocks."""
    view = sliding_uint64_view(words.data)
    lengths = words.ends - words.starts
    hashes = mix(
        (view[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ mix(lengths)
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_word_idx] - 1) >> 3
    word_idx = np.repeat(long_word_idx, extra_blocks)
    offsets = concat_ranges(1, extra_blocks) * 8
    blocks = (
        view[words.starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix(blocks ^ mix(-offsets)))
    return hashes


def normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of valid UTF-8 texts and the offsets of each text.

    Each text is padded with a space on both sides, and runs of ASCII whitespace and punctuation collapse to one space.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    translation_table = bytes(
        byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
    )
    spaced = np.frombuffer(data.translate(translation_table), np.uint8).copy()
    # Mark the start of each text with a zero byte so that offsets can be recovered after decoding.
    spaced[offsets[:-1]] = 0
    keep_mask = spaced != ord(" ")
    keep_mask[1:] |= spaced[:-1] > ord(" ")
    code_points = np.frombuffer(
        spaced[keep_mask].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return np.maximum(code_points, ord(" ")), np.append(
        np.flatnonzero(code_points == 0), len(code_points)
    )
