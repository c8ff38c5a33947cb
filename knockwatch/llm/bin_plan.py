"""Plan a bin packing from a histogram of item lengths rather than from individual items.

A bin holds at most two items larger than a third of its capacity, so packing them is a matching
problem: pair the longest remaining item with the longest one that fits. Smaller items are then
packed with best-fit decreasing. Bins with identical contents are tracked as one range, so the
plan's size and cost depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for the items of one `length` with indices in [`first_item`, `end_item`).

    Consecutive bins from `first_bin` each receive `per_bin` items, starting at `first_offset`.
    """

    length: int
    first_item: int
    end_item: int
    per_bin: int
    first_bin: int
    first_offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    gap: int
    first_bin: int
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign items to bins, given the item count for each length from 1 to `capacity`."""
    planner = _BinPlanner(counts, capacity)
    planner.match_large(sorted(length for length in counts if 3 * length > capacity))
    for length in sorted(counts, reverse=True):
        planner.best_fit(length)
    return planner.placements


class _BinPlanner:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts = counts
        self._left = dict(counts)
        self._capacity = capacity
        self._runs: list[_BinRange] = []
        self._bins = 0

    def match_large(self, lengths: list[int]) -> None:
        """Open a bin for each matched pair or unpaired item. `lengths` must be sorted ascending."""
        while lengths := [length for length in lengths if self._left[length]]:
            longest = lengths[-1]
            num_fitting = bisect_right(
                lengths, self._capacity - longest, hi=len(lengths) - 1
            )
            if 2 * longest <= self._capacity and self._left[longest] > 1:
                item_lengths, num_bins = [longest, longest], self._left[longest] // 2
            else:
                item_lengths = (
                    [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
                )
                num_bins = min(self._left[length] for length in item_lengths)
            bin_range = self._open(num_bins)
            for length in item_lengths:
                bin_range = self._fill(bin_range, length, 1)
            insort(self._runs, bin_range)

    def best_fit(self, length: int) -> None:
        """Pack the remaining items of `length`. A bin stays the best fit while it has room."""
        while remaining := self._left[length]:
            best_index = bisect_left(
                self._runs, length, key=lambda bin_range: bin_range.gap
            )
            if best_index < len(self._runs):
                bin_range = self._runs.pop(best_index)
            else:
                bin_range = self._open(max(1, remaining // (self._capacity // length)))
            per_bin = min(bin_range.gap // length, remaining)
            used_bins = min(bin_range.bins, remaining // per_bin)
            insort(
                self._runs,
                self._fill(bin_range._replace(bins=used_bins), length, per_bin),
            )
            if used_bins < bin_range.bins:
                insort(
                    self._runs,
                    _BinRange(
                        bin_range.gap,
                        bin_range.first_bin + used_bins,
                        bin_range.bins - used_bins,
                    ),
                )

    def _open(self, num_bins: int) -> _BinRange:
        self._bins += num_bins
        return _BinRange(self._capacity, self._bins - num_bins, num_bins)

    def _fill(self, bin_range: _BinRange, length: int, per_bin: int) -> _BinRange:
        first_item = self._counts[length] - self._left[length]
        num_items = bin_range.bins * per_bin
        offset = self._capacity - bin_range.gap
        self.placements.append(
            Placement(
                length,
                first_item,
                first_item + num_items,
                per_bin,
                bin_range.first_bin,
                offset,
            )
        )
        self._left[length] -= num_items
        return bin_range._replace(gap=bin_range.gap - length * per_bin)
