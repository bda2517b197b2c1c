"""Suffix sorting using a merge sort with logarithmic-time comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over the lengths then
finds the longest common extension (LCE) of two suffixes, and the next byte determines their order. The result is
verified against the raw bytes, so a hash collision costs time but never affects correctness.
"""

import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow.compute as pc

from tablesync.llm.arrays import as_mask, lengths_to_offsets, concat_ranges, substrings

PRIME = 2**31 - 1

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial hashes, modulo `PRIME`, of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int):
        self.powers = np.ones(len(data), np.int64)
        n_computed = 1
        while n_computed < len(data):
            next_powers = self.powers[n_computed : 2 * n_computed]
            next_powers[:] = (
                self.powers[: len(next_powers)] * pow(base, n_computed, PRIME) % PRIME
            )
            n_computed *= 2
        self.prefixes = lengths_to_offsets(self.powers * data % PRIME) % PRIME

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the LCE of each pair of suffixes in bytes, capped at `limit`."""
        lce = limit.copy()
        mismatched = np.flatnonzero(~self._agreement(left, right)(limit))
        hashes_match = self._agreement(left[mismatched], right[mismatched])
        low = np.zeros_like(mismatched)
        high = limit[mismatched]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) // 2
            is_match = hashes_match(middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lce[mismatched] = low
        return lce

    def _agreement(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a predicate that checks if each pair's prefix hashes match at given lengths, scaled to the same power."""
        left_prefix = self.prefixes[left]
        right_prefix = self.prefixes[right]
        left_power = self.powers[left]
        right_power = self.powers[right]

        def hashes_match(lengths: np.ndarray) -> np.ndarray:
            left_hash = (self.prefixes[left + lengths] - left_prefix) * right_power
            right_hash = (self.prefixes[right + lengths] - right_prefix) * left_power
            return (left_hash - right_hash) % PRIME == 0

        return hashes_match


def random_bases() -> Iterator[int]:
    rng = random.Random(0)
    while True:
        yield rng.randrange(256, PRIME)


class SuffixSorter:
    """Builds suffix arrays over selected positions of a byte array."""

    def __init__(self, data: np.ndarray, bases: Iterator[int] | None = None):
        self.data = data
        self.bases = bases or random_bases()
        self.hashes = PrefixHashes(data, next(self.bases))

    def sort(
        self, starts: np.ndarray, lengths: np.ndarray, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes at `starts` by their first `lengths` bytes, within the groups defined by `group_offsets`.

        Return the sort order and the offsets of the runs of equal suffixes in it. If a hash collision makes the
        order fail verification against the raw bytes, retry with another base.
        """
        is_run_start = np.zeros(len(starts) + 1, bool)
        is_run_start[group_offsets] = True
        while True:
            order = merge_sort(self._comparison(starts, lengths), group_offsets)
            suffixes = substrings(self.data, starts[order], lengths[order])
            if np.all(
                as_mask(pc.less_equal(suffixes[:-1], suffixes[1:])) | is_run_start[1:-1]
            ):
                is_run_start[1:-1] |= as_mask(pc.not_equal(suffixes[:-1], suffixes[1:]))
                return order, np.flatnonzero(is_run_start)
            self.hashes = PrefixHashes(self.data, next(self.bases))

    def _comparison(self, starts: np.ndarray, lengths: np.ndarray) -> Comparator:
        def is_less(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_starts = starts[left]
            right_starts = starts[right]
            limit = np.minimum(lengths[left], lengths[right])
            lce = self.hashes.common_extensions(left_starts, right_starts, limit)
            compare_offset = np.minimum(lce, limit - 1)
            byte_is_less = (
                self.data[left_starts + compare_offset]
                < self.data[right_starts + compare_offset]
            )
            return np.where(lce < limit, byte_is_less, limit < lengths[right])

        return is_less


def merge_sort(is_less: Comparator, group_offsets: np.ndarray) -> np.ndarray:
    """Sort each group with a bottom-up merge sort. Merges of the same width are vectorised across all groups."""
    order = np.arange(group_offsets[-1])
    group_starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    width = 1
    while (unfinished := sizes > width).any():
        group_starts = group_starts[unfinished]
        sizes = sizes[unfinished]
        merge_counts = (sizes + width - 1) // (2 * width)
        left = np.repeat(group_starts, merge_counts) + 2 * width * concat_ranges(
            0, merge_counts
        )
        right = left + width
        end = np.minimum(right + width, np.repeat(group_starts + sizes, merge_counts))
        # Skip merging runs that are already in order, so equal suffixes cost one comparison each.
        out_of_order = np.flatnonzero(is_less(order[right], order[right - 1]))
        _merge(
            is_less, order, left[out_of_order], right[out_of_order], end[out_of_order]
        )
        width *= 2
    return order


def _merge(
    is_less: Comparator,
    order: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    end: np.ndarray,
) -> None:
    """Merge adjacent runs in place, using binary search to rank each item of the right run in the left run."""
    counts = end - right
    right_items = order[concat_ranges(right, counts)]
    left_items = order[concat_ranges(left, right - left)]
    low = np.repeat(left, counts)
    high = np.repeat(right, counts)
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        sorts_before = is_less(right_items[active], order[middle])
        high[active[sorts_before]], low[active[~sorts_before]] = (
            middle[sorts_before],
            middle[~sorts_before] + 1,
        )
    slots = concat_ranges(left, end - left)
    order[slots] = -1
    # A hash collision can produce inconsistent ranks. Forcing them to be monotonic still gives a valid permutation.
    order[np.maximum.accumulate(low) + concat_ranges(0, counts)] = right_items
    order[slots[order[slots] < 0]] = left_items
