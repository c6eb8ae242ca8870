"""Tokenize text with a byte-level BPE vocabulary loaded from a file of token ranks."""

import base64
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tablesmith.llm.arrays import lengths_to_offsets
from tablesmith.llm.texts import iter_text_chunks, flatten_bytes

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long whitespace runs overflow the stack of tiktoken's regex engine, so they are matched here and encoded unsplit.
# Unlike the split pattern, Python treats the separators U+001C to U+001F as whitespace.
_LONG_WHITESPACE = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{4096,})(?![\S\x1c-\x1f])"
)
_NO_SPLIT_PATTERN = r"[\s\S]+"
_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_LENGTH = 32
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from byte strings to token ids. The next unused id is the end-of-document token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a ``.tiktoken`` file on the submitting machine; the vocabulary is shipped to executors with the job."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def encoder(
        self, dtype: np.dtype
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts into a flat array of token ids and per-text offsets.

        Tokens never span a word boundary, so each distinct word is encoded once and the result is reused.
        """
        encode_ordinary = self.encoding().encode_ordinary
        get_unsplit_encoding = cache(lambda: self.encoding(_NO_SPLIT_PATTERN))

        def encode_short(word: str) -> bytes:
            return array(dtype.char, encode_ordinary(word)).tobytes()

        def encode_long(word: str) -> bytes:
            ids = array(dtype.char)
            for i, part in enumerate(_LONG_WHITESPACE.split(word)):
                ids.extend(
                    get_unsplit_encoding().encode_ordinary(part)
                    if i % 2
                    else encode_ordinary(part)
                )
            return ids.tobytes()

        encode_cached = lru_cache(_MAX_CACHED_WORDS)(encode_short)

        def encode_chunk(texts: pa.Array) -> tuple[bytes, np.ndarray]:
            words, text_offsets = _split_before_spaces(texts)
            dict_encoded = words.dictionary_encode()
            distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ids = [
                (
                    encode_cached(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else encode_long(word)
                )
                for word in distinct
            ]
            tokens, word_offsets = flatten_bytes(
                pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
            )
            return tokens, np.diff(word_offsets[text_offsets]) // dtype.itemsize

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            chunks = [
                chunk["text"]
                for chunk in iter_text_chunks(
                    [pa.record_batch({"text": texts})], _BYTES_PER_BATCH
                )
            ]
            tokens, lengths = zip(*map(encode_chunk, chunks or [texts]))
            return np.frombuffer(b"".join(tokens), dtype.char), lengths_to_offsets(
                np.concatenate(lengths)
            )

        return encode


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, where ``SPLIT_PATTERN`` also splits."""
    data, text_offsets = flatten_bytes(texts)
    raw = np.frombuffer(data, np.uint8)
    is_visible = (raw > ord(" ")) & (raw <= ord("~"))
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-2] = (raw[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    # The byte after a text's last byte belongs to the next text and must not trigger a split.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)
