"""Blockwise suffix sorting with a difference cover, based on Kärkkäinen (2007).

The sample suffixes, which start at the cover's residues, are ranked first. For any two positions,
there is a shift smaller than one period that moves both into the sample. Two suffixes that match
over their first period can therefore be compared with a single rank lookup, regardless of their
common prefix length. This allows the suffix array to be built one bucket at a time without holding
all of its sort keys in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillgrid.llm.tasks import find_run_bounds

PERIOD = 64
# Every residue modulo the period is the difference of two of these.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 1 << 15


def _build_shift_table() -> np.ndarray:
    """Build a table of the smallest shift that moves each pair of residues into the cover."""
    residues = np.arange(PERIOD)
    in_cover = np.isin((residues[:, None] + residues) % PERIOD, COVER)
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


_SHIFTS = _build_shift_table()
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def substrings(data: bytes, length: int) -> np.ndarray:
    """Return a sliding-window view of all ``length``-byte substrings of ``data``."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))


class SuffixSorter:
    """Sorts suffixes of ``data``. A suffix sorts before any longer suffix that it is a prefix of."""

    def __init__(self, data: bytes) -> None:
        self._heads = substrings(data + bytes(3 * PERIOD), PERIOD)
        self._ranks = self._rank_sample(len(data))
        self._random = np.random.default_rng(0)

    def buckets(
        self, positions: np.ndarray, max_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct ``positions`` in order, up to ``max_size`` at a time."""
        if len(positions) <= max_size:
            yield self._sort(positions)
            return
        num_splitters = min(2 * len(positions) // max_size, max_size)
        splitters = self._sort(
            self._random.choice(positions, num_splitters, replace=False)
        )
        chunks = np.array_split(positions, -(-len(positions) // max_size))
        bucket_ids = np.concatenate(
            [self._bucket_of(chunk, splitters) for chunk in chunks]
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_splitters)), kind="stable"
        )
        for start, stop in zip(*find_run_bounds(bucket_ids[order])):
            yield from self.buckets(positions[order[start:stop]], max_size)

    def _rank_sample(self, data_length: int) -> np.ndarray:
        """Rank the sample suffixes by their first period, then by prefix doubling until unique."""
        positions = (
            np.arange(0, data_length + PERIOD, PERIOD)[:, None] + COVER
        ).ravel()
        sort_keys = np.unique(self._heads[positions], return_inverse=True)[1]
        # Positions further past the end correspond to shorter suffixes, so they must sort first.
        sort_keys = np.where(
            positions < data_length, sort_keys, data_length - 1 - positions
        )
        step = len(COVER)
        while True:
            unique_keys, ranks = np.unique(sort_keys, return_inverse=True)
            if len(unique_keys) == len(ranks):
                return ranks
            sort_keys = ranks * (len(ranks) + 1)
            sort_keys[:-step] += ranks[step:] + 1
            step *= 2

    def _ranks_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of where ``left`` sorts before ``right``, assuming equal first periods."""
        shifts = _SHIFTS[left % PERIOD, right % PERIOD]

        def get_ranks(positions: np.ndarray) -> np.ndarray:
            periods, residues = np.divmod(positions, PERIOD)
            return self._ranks[periods * len(COVER) + _COVER_INDEX[residues]]

        return get_ranks(left + shifts) < get_ranks(right + shifts)

    def _bucket_of(self, positions: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket index: the number of sorted ``splitters`` that precede it."""
        bounds = self._heads[splitters]
        prefixes = self._heads[positions]
        low = np.searchsorted(bounds, prefixes)
        tied_indices = np.flatnonzero(
            bounds[np.minimum(low, len(bounds) - 1)] == prefixes
        )
        high = np.searchsorted(bounds, prefixes[tied_indices], "right")
        while len(tied_indices):
            middle = (low[tied_indices] + high) // 2
            is_after = self._ranks_before(splitters[middle], positions[tied_indices])
            low[tied_indices[is_after]] = middle[is_after] + 1
            high = np.where(is_after, high, middle)
            is_unresolved = low[tied_indices] < high
            tied_indices = tied_indices[is_unresolved]
            high = high[is_unresolved]
        return low

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first period, then break ties with a vectorized quicksort on sample ranks."""
        prefixes = self._heads[positions]
        order = np.argsort(prefixes)
        result = positions[order]
        starts, stops = find_run_bounds(prefixes[order])
        run_lengths = stops - starts
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        # Track the unsorted suffixes and the output index at which each one's run starts.
        pending = result[is_tied]
        run_offsets = np.repeat(starts, run_lengths)[is_tied]
        while len(pending):
            starts, stops = find_run_bounds(run_offsets)
            run_lengths = stops - starts
            pivots = np.repeat(
                pending[self._random.integers(starts, stops)], run_lengths
            )
            is_before_pivot = self._ranks_before(pending, pivots)
            pivot_indices = run_offsets + np.repeat(
                np.add.reduceat(is_before_pivot, starts, dtype=np.int64), run_lengths
            )
            is_non_pivot = pending != pivots
            result[pivot_indices[~is_non_pivot]] = pending[~is_non_pivot]
            run_offsets = np.where(is_before_pivot, run_offsets, pivot_indices + 1)[
                is_non_pivot
            ]
            order = np.argsort(run_offsets, kind="stable")
            pending = pending[is_non_pivot][order]
            run_offsets = run_offsets[order]
        return result
