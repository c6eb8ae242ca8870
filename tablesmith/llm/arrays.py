"""NumPy helpers for the work inside one task. Many sequences lie end to end in one array, cut at ``bounds``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier with well-spread bits: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit hashes, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN_RATIO_64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width`` consecutive unsigned values, in about log2(width) steps. The high bits are the good ones."""
    if len(values) < width:
        return values[:0]
    kind = values.dtype.type
    modulus = 1 << 8 * values.itemsize
    hashes, covered = values, 1
    for bit in f"{width:b}"[1:]:
        hashes, following = (
            hashes[:-covered] * kind(pow(_GOLDEN_RATIO_64, covered, modulus)),
            hashes[covered:],
        )
        hashes += following
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * kind(_GOLDEN_RATIO_64 % modulus) + values[covered:]
            covered += 1
    return hashes * kind(_GOLDEN_RATIO_64 % modulus)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def get_ngram_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """The positions at which ``width`` consecutive elements lie within one sequence."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the stretches over which none of the columns changes."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each sequence of integers; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[bounds])


def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` occur in the sorted array ``known``, as positions in ``wanted`` and in ``known``."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.searchsorted(known[:-1], wanted)
    found = np.flatnonzero(known[places] == wanted)
    return found, places[found]


def sliding_uint64_view(data: bytes, order: str = "<") -> np.ndarray:
    """For each position of ``data``, the next eight bytes as one number; past the end they are zero."""
    return np.ndarray(len(data) + 1, f"{order}u8", data + bytes(8), strides=(1,))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite half-open spans that overlap or touch, and return the starts and ends of what results, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def iter_batch_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Take the sequences in turns of at most ``size`` elements; a longer sequence has a turn to itself."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1, first + 1
        )
        yield slice(first, last)
        first = last


def coalesce_arrays(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Join arrays along their last axis into pools of about ``size``, so that each pool is worth sorting."""
    pool, held = [], 0
    for part in parts:
        pool.append(part)
        held += part.shape[-1]
        if held >= size:
            joined = np.concatenate(pool, axis=-1)
            pool = []
            held = 0
            yield joined
    if held:
        yield np.concatenate(pool, axis=-1)


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The sequences as an Arrow column of lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
