"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Suffixes starting at covered positions are ranked first. For any two positions, a small common offset maps both to
covered positions. Two suffixes that share their first ``PERIOD`` bytes can therefore be ordered by comparing two of
those ranks, regardless of their common prefix length. The remaining suffixes are then sorted one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from tablesmith.llm.arrays import sliding_uint64_view, find_group_offsets

PERIOD = 32
# Every remainder modulo PERIOD is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_COVERED = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
_COVERED_AHEAD = np.array([_COVERED[start : start + PERIOD] for start in range(PERIOD)])
# For each pair of remainders, the smallest offset that maps both to covered positions.
_COVER_OFFSETS = (_COVERED_AHEAD[:, None] & _COVERED_AHEAD).argmax(axis=2)
_COVER_INDEX = np.cumsum(_COVERED[:PERIOD]) - 1


def _argsort_within_groups(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return indices that sort by group, then key. Two vectorised sorts are several times faster than ``lexsort``."""
    key_order = np.argsort(keys, stable=keys.itemsize == 1)
    return key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(keys))).astype(np.uint32)
    ]


class _SuffixOrder:
    """Partially sorted suffixes. ``first`` marks group starts, and ``tied`` holds the indices of unresolved ties."""

    def __init__(self, positions: np.ndarray, prefixes: np.ndarray):
        """Sort suffixes by their first ``PERIOD`` bytes. ``prefixes`` holds the 8-byte prefix at each position."""
        sort_keys = prefixes[positions].astype(np.uint64)
        order = np.argsort(sort_keys)
        self.positions = positions[order]
        self.first = np.ones(len(positions) + 1, bool)
        self.first[1:-1] = np.diff(sort_keys[order]) != 0
        self.tied = np.flatnonzero(~(self.first[:-1] & self.first[1:]))
        for depth in range(8, PERIOD, 8):
            self.refine(
                prefixes[
                    np.minimum(self.positions[self.tied] + depth, len(prefixes) - 1)
                ].astype(np.uint64)
            )

    def refine(self, keys: np.ndarray) -> None:
        """Split groups using one tie-breaking key per tied suffix. Only groups whose keys differ are sorted."""
        is_group_start = self.first[self.tied]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(group_ids) + 1, bool)
        needs_split[group_ids[1:][(keys[1:] != keys[:-1]) > is_group_start[1:]]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        order = to_sort[_argsort_within_groups(group_ids[to_sort], keys[to_sort])]
        target_indices = self.tied[to_sort]
        self.positions[target_indices] = self.positions[self.tied[order]]
        self.first[target_indices[1:]] |= np.diff(keys[order]) != 0
        self.tied = self.tied[~(self.first[self.tied] & self.first[self.tied + 1])]


class _SampleRanks:
    """Ranks of the suffixes at covered positions, computed by prefix doubling until no ties remain."""

    def __init__(self, prefixes: np.ndarray):
        self._length = len(prefixes) - 1
        sample = (
            np.arange(0, self._length, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ordering = _SuffixOrder(sample[sample < self._length], prefixes)
        self._ranks = np.zeros(len(ordering.positions), np.int32)
        depth = PERIOD
        while True:
            self._ranks[self._slots(ordering.positions)] = np.cumsum(
                ordering.first[:-1]
            )
            if not len(ordering.tied):
                return
            ordering.refine(self.at(ordering.positions[ordering.tied] + depth))
            depth *= 2

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks at covered positions. Positions past the end rank lowest, so shorter suffixes sort first."""
        ranks = self._ranks.take(self._slots(positions), mode="clip")
        return np.where(positions < self._length, ranks, self._length - positions)

    @staticmethod
    def _slots(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions & (PERIOD - 1)]
        )


def suffix_buckets(
    data: bytes, positions: np.ndarray, bucket_size: int = 1 << 15
) -> Iterator[np.ndarray]:
    """Yield the suffix array for ``positions`` in ``data`` as consecutive buckets of about ``bucket_size`` suffixes."""
    prefixes = sliding_uint64_view(data, ">")
    ranks = _SampleRanks(prefixes)
    sort_keys = prefixes[positions].astype(np.uint64)
    splitters = np.unique(np.sort(sort_keys)[::bucket_size])
    for low, high in zip(splitters, [*(splitters[1:] - 1), np.iinfo(np.uint64).max]):
        bucket = _SuffixOrder(
            positions[(low <= sort_keys) & (sort_keys <= high)], prefixes
        )
        # The ranks to compare depend on the pair, so break ties by partitioning around a pivot, in all groups at once.
        while len(bucket.tied):
            tied_positions = bucket.positions[bucket.tied]
            group_offsets = np.append(
                np.flatnonzero(bucket.first[bucket.tied]), len(tied_positions)
            )
            pivots = np.repeat(
                tied_positions[(group_offsets[:-1] + group_offsets[1:]) // 2],
                np.diff(group_offsets),
            )
            shifts = _COVER_OFFSETS[
                tied_positions & (PERIOD - 1), pivots & (PERIOD - 1)
            ]
            bucket.refine(
                np.sign(
                    ranks.at(tied_positions + shifts) - ranks.at(pivots + shifts)
                ).astype(np.int8)
            )
        yield bucket.positions


def find_prefix_groups(data: bytes, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return where each distinct ``length``-byte prefix starts in sorted ``suffixes``, which must be at least that long."""
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[
        suffixes
    ]
    return find_group_offsets(prefixes)[:-1]
