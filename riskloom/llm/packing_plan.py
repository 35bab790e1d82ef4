"""Plan the bin packing of pieces into sequences from the histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with the same remaining capacity (gap).
The plan therefore handles them in runs, and its size and cost depend on the capacity, not on the corpus.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Run(NamedTuple):
    """Equal-length pieces, ranked from ``first_rank`` and assigned in order to consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


def plan_runs(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack ``counts[length]`` pieces of each length, large ones by matching and the rest by best fit."""
    plan = _Plan(counts, capacity)
    plan.match_large([length for length in sorted(counts) if 3 * length > capacity])
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.runs


class _Plan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.runs: list[Run] = []
        self._capacity = capacity
        self._counts = counts
        self._left = Counter(counts)
        self._by_gap: list[_SequenceGroup] = []
        self._n_sequences = 0

    def match_large(self, sorted_lengths: list[int]) -> None:
        """Repeatedly pair the largest piece with the largest one that fits in the same sequence.

        ``sorted_lengths`` must be ascending. No sequence can hold three pieces above a third of the
        capacity, and this greedy matching maximises the number of pairs.
        """
        while sorted_lengths:
            length = sorted_lengths.pop()
            if 2 * length <= self._capacity and self._left[length] > 1:
                self._shelve(self._put(self._open(self._left[length] // 2), length, 2))
            while self._left[length] and (
                n_candidates := bisect_right(sorted_lengths, self._capacity - length)
            ):
                match_length = sorted_lengths[n_candidates - 1]
                group = self._open(min(self._left[length], self._left[match_length]))
                self._shelve(self._put(self._put(group, length, 1), match_length, 1))
                if not self._left[match_length]:
                    del sorted_lengths[n_candidates - 1]
            if self._left[length]:
                self._shelve(self._put(self._open(self._left[length]), length, 1))

    def best_fit(self, length: int) -> None:
        """Assign each remaining piece to the smallest gap it fits, or else to a new sequence.

        Adding a piece only shrinks a gap, so it stays the best fit until no more pieces fit in it.
        """
        while remaining := self._left[length]:
            index = bisect_left(self._by_gap, (length,))
            gap = (
                self._by_gap[index].gap if index < len(self._by_gap) else self._capacity
            )
            per_sequence = min(gap // length, remaining)
            group = (
                self._take(index, remaining // per_sequence)
                if gap < self._capacity
                else self._open(remaining // per_sequence)
            )
            self._shelve(self._put(group, length, per_sequence))

    def _open(self, count: int) -> _SequenceGroup:
        self._n_sequences += count
        return _SequenceGroup(self._capacity, self._n_sequences - count, count)

    def _take(self, index: int, max_count: int) -> _SequenceGroup:
        gap, first, count = self._by_gap.pop(index)
        if count > max_count:
            self._shelve(_SequenceGroup(gap, first + max_count, count - max_count))
        return _SequenceGroup(gap, first, min(count, max_count))

    def _put(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        first_rank = self._counts[length] - self._left[length]
        n_pieces = group.count * per_sequence
        self.runs.append(
            Run(
                length,
                first_rank,
                n_pieces,
                group.first,
                per_sequence,
                self._capacity - group.gap,
            )
        )
        self._left[length] -= n_pieces
        return group._replace(gap=group.gap - per_sequence * length)

    def _shelve(self, group: _SequenceGroup) -> None:
        if group.gap:
            insort(self._by_gap, group)
