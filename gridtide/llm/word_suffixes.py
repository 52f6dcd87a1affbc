"""Suffix array construction and vectorized multi-pattern search over a sequence of word IDs."""

import numpy as np

from gridtide.llm.arrays import run_start_mask


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling.

    The last token must be a unique sentinel. Each pass sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    positions = np.arange(size)
    suffixes = np.arange(size)
    keys = tokens.astype(np.int64)
    prefix_length = 1
    while len(positions):
        sort_order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = sorted_ranks = np.maximum.accumulate(positions * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = sorted_ranks[tied] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def search_suffix_array(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
    window_sizes: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Binary-search ``suffix_array`` for every ``patterns[i:i + lengths[i]]``, extending matches one token at a time.

    For each i, return the length of the longest prefix that occurs in ``tokens``, the suffix array
    range matching that prefix, and the range matching the first ``window_sizes[i]`` tokens.
    """
    match_lengths = np.zeros(len(patterns), np.int64)
    match_ranges, window_ranges = np.zeros((2, 2, len(patterns)), np.int64)
    active = np.arange(len(patterns))
    low = np.zeros(len(active), np.int64)
    high = np.full(len(active), len(suffix_array))
    depth = 0
    while len(active):
        targets = patterns[active + depth]
        low = _lower_bound(tokens[depth:], suffix_array, targets, low, high)
        high = _lower_bound(tokens[depth:], suffix_array, targets + 1, low, high)
        depth += 1
        has_match = low < high
        active = active[has_match]
        low = low[has_match]
        high = high[has_match]
        match_lengths[active], match_ranges[:, active] = depth, (low, high)
        window_matches = active[window_sizes[active] == depth]
        window_ranges[:, window_matches] = match_ranges[:, window_matches]
        has_more_tokens = lengths[active] > depth
        active = active[has_more_tokens]
        low = low[has_more_tokens]
        high = high[has_more_tokens]
    return match_lengths, match_ranges, window_ranges


def _lower_bound(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) >> 1
        is_less = tokens[suffix_array[mid]] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
        active = active[low[active] < high[active]]
    return low
