"""Bin-packing planner that groups piece lengths into sequences, using only a histogram of the lengths.

Planning time and plan size depend on the sequence capacity, not on the number of pieces, because each combination
of lengths is reused as many times as the remaining pieces allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A sequence layout as ``(length, count)`` runs, and the number of sequences that use it."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int


class _PiecePool:
    """Unassigned pieces, with a subset-sum index over combinations of up to three of them."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        # _ways[k, total] counts the k-piece subsets that sum to total, among at most three pieces of each length.
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the number of pieces of one length by ``delta`` and update the subset-sum index."""
        n_indexed = min(self.counts[length], _MAX_COMPLEMENT_PIECES)
        self.counts[length] += delta
        index_delta = min(self.counts[length], _MAX_COMPLEMENT_PIECES) - n_indexed
        for _ in range(index_delta):
            for k in range(_MAX_COMPLEMENT_PIECES, 0, -1):
                self._ways[k, length:] += self._ways[k - 1, :-length]
        for _ in range(-index_delta):
            for k in range(1, _MAX_COMPLEMENT_PIECES + 1):
                self._ways[k, length:] -= self._ways[k - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: max_length + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove and return the fewest pieces that fill ``gap`` exactly, or None if three or fewer can't."""
        return next(
            (
                self._take(gap, k)
                for k in range(_MAX_COMPLEMENT_PIECES + 1)
                if self._ways[k, gap]
            ),
            None,
        )

    def _take(self, total: int, k: int) -> list[int]:
        """Remove and return ``k`` pieces that sum to ``total``, which must be in the index.

        Prefers pieces of similar length, to save short ones for the end.
        """
        if k == 0:
            return []
        lengths = np.arange(-(-total // k), total + 1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._ways[k - 1, total - lengths] > 0)
        ].tolist():
            self.change(length, -1)
            if self._ways[k - 1, total - length]:
                return [length, *self._take(total - length, k - 1)]
            self.change(length, 1)
        raise AssertionError("the index of sums is out of step with the stock")


def _find_exact_fit_patterns(
    pool: _PiecePool, capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return the patterns that fill a sequence exactly, built longest piece first, and the leftover piece counts."""
    patterns, residuals = [], {}
    while first_length := pool.longest(capacity):
        selected, gap, complement = Counter(), capacity, None
        while complement is None and (length := pool.longest(gap)):
            # Take pieces in bulk, since a gap larger than three of the longest pieces can't have a complement.
            n = max(
                1, min(int(pool.counts[length]), gap // length - _MAX_COMPLEMENT_PIECES)
            )
            pool.change(length, -n)
            selected[length] += n
            gap -= n * length
            complement = pool.take_complement(gap)
        selected.update(complement or [])
        for length, n in selected.items():
            pool.change(length, n)
        if complement is None:
            residuals[first_length] = int(pool.counts[first_length])
            pool.change(first_length, -residuals[first_length])
            continue
        n_sequences = min(
            int(pool.counts[length]) // n for length, n in selected.items()
        )
        for length, n in selected.items():
            pool.change(length, -n * n_sequences)
        patterns.append(PackingPattern(tuple(selected.items()), n_sequences))
    return patterns, residuals


def _pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, into the fullest sequence with room. Identical sequences are updated in bulk."""
    bins_by_gap = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, runs, n_sequences = bins_by_gap.pop(
                bisect_left(bins_by_gap, (length,))
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                bins_by_gap,
                (
                    gap - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(bins_by_gap, (gap, runs, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    return [
        PackingPattern(runs, n_sequences)
        for _, runs, n_sequences in bins_by_gap
        if runs
    ]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use exactly the given number of pieces of each length."""
    exact_patterns, residuals = _find_exact_fit_patterns(
        _PiecePool(counts, capacity), capacity
    )
    return exact_patterns + _pack_best_fit_decreasing(residuals, capacity)
