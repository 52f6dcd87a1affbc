"""Suffix sorting by mergesort, using prefix hashes to compare two suffixes in logarithmic time."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridtide.llm.arrays import parent_indices

HASH_BASE = 0x9E3779B97F4A7C15

_BYTES_PER_BATCH = 1 << 20


class ExactLce:
    """Longest common extension (LCE) queries by direct byte comparison."""

    def __init__(self, data: np.ndarray):
        self.data = data

    def common(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length in bytes for each pair of suffixes, capped at its limit."""
        width = int(limits.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        lengths = np.empty(len(limits), np.int64)
        for batch in np.array_split(
            np.arange(len(limits)), 1 + len(limits) * width // _BYTES_PER_BATCH
        ):
            mismatches = windows[left[batch]] != windows[right[batch]]
            mismatches[:, -1] = True
            lengths[batch] = mismatches.argmax(axis=1)
        return np.minimum(lengths, limits)


class HashedLce:
    """Longest common extension (LCE) queries by binary search on polynomial prefix hashes modulo 2 ** 64."""

    def __init__(self, data: np.ndarray, base: int):
        self.data = data
        self._powers = np.full(len(data) + 1, base, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[:-1], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def common(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Like ``ExactLce.common``, but may overestimate a length on a hash collision."""
        lengths = limits.copy()
        mismatched = np.flatnonzero(~self._alike(left, right, limits))
        left = left[mismatched]
        right = right[mismatched]
        high = limits[mismatched]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_match = self._alike(left, right, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lengths[mismatched] = low
        return lengths

    def _alike(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        prefixes, powers = self._prefixes, self._powers
        left_hash = prefixes[left + lengths] - prefixes[left]
        right_hash = prefixes[right + lengths] - prefixes[right]
        return left_hash * powers[right] == right_hash * powers[left]


LceStrategy = ExactLce | HashedLce


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[start:start + length]`` within each group delimited by ``group_offsets``.

    Returns the sort order and the LCP array: each suffix's longest common prefix with its predecessor
    (-1 for the first in a group). Both are verified against the bytes; if a hash collision corrupted
    the order, the sort falls back to exact comparison.
    """
    exact_lce = ExactLce(data)
    non_first = np.setdiff1d(np.arange(len(starts)), group_offsets)
    for lce in (HashedLce(data, base), exact_lce):
        order = _mergesort(lce, starts, lengths, group_offsets)
        in_order, lcp = _compare_suffixes(
            exact_lce, starts, lengths, order[non_first - 1], order[non_first]
        )
        if in_order.all():
            break
    lcp_array = np.full(len(starts), -1)
    lcp_array[non_first] = lcp
    return order, lcp_array


def _compare_suffixes(
    lce: LceStrategy,
    starts: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each left suffix sorts at or before the right one, and their common prefix length."""
    lcp = lce.common(
        starts[left], starts[right], np.minimum(lengths[left], lengths[right])
    )
    next_left_byte, next_right_byte = lce.data.take(
        starts[[left, right]] + lcp, mode="clip"
    )
    return (lcp == lengths[left]) | (lcp < lengths[right]) & (
        next_left_byte <= next_right_byte
    ), lcp


def _mergesort(
    lce: LceStrategy, starts: np.ndarray, lengths: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Sort all groups at once by bottom-up mergesort, binary-searching the left run for each right-run suffix."""
    order = np.arange(len(starts))
    index_in_group = order - group_offsets[parent_indices(group_offsets)]
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        in_right_run = index_in_group & width > 0
        right_indices = np.flatnonzero(in_right_run)
        left_run_starts = right_indices - index_in_group[right_indices] % (2 * width)
        right_suffixes = order[right_indices]
        n_before = np.zeros(len(right_indices), np.int64)
        for step in (*(width >> shift for shift in range(1, level + 1)), 1):
            n_before += (
                step
                * _compare_suffixes(
                    lce,
                    starts,
                    lengths,
                    order[left_run_starts + n_before + step - 1],
                    right_suffixes,
                )[0]
            )
        # Hash collisions can make comparisons inconsistent; strictly increasing targets keep the result a permutation.
        target_indices = (
            np.maximum.accumulate(left_run_starts + n_before)
            + index_in_group[right_indices] % width
        )
        is_occupied = np.zeros(len(order), bool)
        is_occupied[target_indices] = True
        order[~is_occupied] = order[~in_right_run]
        order[target_indices] = right_suffixes
    return order
