"""MinHash sketches of word shingles, with Bayesian pruning and exact verification of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from gridtide.llm.arrays import (
    binary_array,
    offsets_from_lengths,
    value_counts,
    list_array,
    parent_indices,
    ranges,
    splitmix64,
    struct_array,
)
from gridtide.llm.texts import Texts, TokenizedTexts

SKETCH_SCHEMA = "struct<fingerprint:binary,n_shingles:long,signature:binary>"

_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and locality-sensitive hashing (LSH) parameters.

    With the defaults, a pair exactly at the threshold has a 3 in a million probability of sharing no
    band and a lower probability of being pruned; both drop sharply above the threshold. Each task
    compares two blocks of about ``block_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_hashes: int = 5
    hashes_per_test: int = 32
    tolerance: float = 1e-6
    block_shingles: int = 1 << 19
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.bands <= 63:
            raise ValueError("bands must be between 1 and 63")

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_hashes

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """The minimum matches needed for a posterior of at least ``tolerance``, keyed by number of hashes compared."""
        test_sizes = [
            *range(self.hashes_per_test, self.n_hashes, self.hashes_per_test),
            self.n_hashes,
        ]
        return {
            n: sum(
                prob < self.tolerance
                for prob in similarity_posteriors(n, self.threshold)
            )
            for n in test_sizes
        }


def similarity_posteriors(n_compared: int, threshold: float) -> list[float]:
    """Return P(similarity >= threshold | m of ``n_compared`` MinHash values match) for each m, under a uniform prior.

    The posterior is Beta(m + 1, n - m + 1), whose upper tail is a binomial sum over n + 1 trials.
    It has no mass at exactly 1, so the threshold is capped at 0.99.
    """
    trials, threshold = n_compared + 1, min(threshold, 0.99)
    terms = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return list(accumulate(terms))


def sketch(settings: JaccardSettings, texts: Texts) -> pa.StructArray:
    """Compute each text's 128-bit word fingerprint, shingle count and signature of 16-bit MinHash values."""
    words = TokenizedTexts(texts)
    word_hashes = words.hashes()
    signatures, n_shingles = _compute_signatures(
        word_hashes, words.bounds, settings, np.uint32
    )
    fingerprints = [
        xxhash.xxh3_128_digest(hashes)
        for hashes in np.split(word_hashes, words.bounds[1:-1])
    ]
    return struct_array(
        fingerprint=pa.array(fingerprints),
        n_shingles=n_shingles,
        signature=binary_array(
            signatures.astype(np.uint16), np.arange(len(texts) + 1) * settings.n_hashes
        ),
    )


def wide_signature(settings: JaccardSettings, texts: Texts) -> pa.ListArray:
    """Compute each text's 64-bit MinHash values, for which collisions are rare even across billions of texts."""
    words = TokenizedTexts(texts)
    signatures, _ = _compute_signatures(
        words.hashes(), words.bounds, settings, np.uint64
    )
    return list_array(
        signatures.view(np.int64).ravel(), np.arange(len(texts) + 1) * settings.n_hashes
    )


def find_candidate_pairs(
    signatures: np.ndarray,
    band_masks: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    settings: JaccardSettings,
) -> np.ndarray:
    """Return pairs of a ``left`` row and a later ``right`` row whose first matching band is set in ``band_masks``.

    ``band_masks`` holds one bitmask per row. Assigning each pair to its first matching band emits it exactly once.
    """
    band_keys = np.zeros((len(signatures), settings.bands), np.uint64)
    for hash_idx in range(settings.band_hashes):
        band_keys = splitmix64(
            band_keys + signatures[:, hash_idx :: settings.band_hashes]
        )
    candidates = [np.empty((2, 0), np.int32)]
    for batch in np.array_split(
        left, 1 + len(left) * len(right) * settings.bands // _CELLS_PER_BATCH
    ):
        matches = band_keys[batch, None] == band_keys[None, right]
        first_band = matches.argmax(axis=2, keepdims=True)
        is_assigned = np.take_along_axis(matches, first_band, axis=2) & (
            band_masks[batch, None, None] >> first_band & 1 == 1
        )
        rows, columns = np.nonzero(is_assigned[..., 0] & (batch[:, None] < right))
        candidates.append(np.array([batch[rows], right[columns]], np.int32))
    return np.concatenate(candidates, axis=1)


def prune_candidate_pairs(
    pairs: np.ndarray, signatures: np.ndarray, settings: JaccardSettings
) -> np.ndarray:
    """Compare signatures incrementally, dropping each pair as soon as its posterior falls below the tolerance."""
    retained_pairs = []
    for batch in np.array_split(
        pairs, 1 + pairs.shape[1] * settings.hashes_per_test // _CELLS_PER_BATCH, axis=1
    ):
        matches = np.zeros(batch.shape[1], np.int64)
        start = 0
        for n_compared, min_matches in settings.fewest_matches.items():
            hashes = signatures[:, start:n_compared]
            matches += (hashes[batch[0]] == hashes[batch[1]]).sum(
                axis=1, dtype=np.uint16
            )
            batch = batch[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = n_compared
        retained_pairs.append(batch)
    return np.concatenate(retained_pairs, axis=1)


def exact_jaccard(pairs: np.ndarray, texts: Texts, shingle_words: int) -> np.ndarray:
    """Compute each pair's Jaccard similarity from the shingles rather than their hashes; texts must contain words."""
    words = TokenizedTexts(texts)
    word_ids = words.values().dictionary_encode().indices.to_numpy() + 1
    windows, starts, offsets = _build_shingles(word_ids, words.bounds, shingle_words)
    shingles = binary_array(windows[starts], np.arange(len(starts) + 1) * shingle_words)
    packed_ids, _ = value_counts(
        parent_indices(offsets) << 32 | shingles.dictionary_encode().indices.to_numpy()
    )
    text_ids = packed_ids >> 32
    shingle_ids = packed_ids & 0xFFFFFFFF
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    # Encode each text as a bitset, with one bit per shingle that occurs in at least two texts.
    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    bit = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        text_ids * bitsets.shape[1] + (bit >> 6),
        np.uint64(1) << (bit & 63).astype(np.uint64),
    )
    batches = np.array_split(
        pairs, 1 + pairs.shape[1] * bitsets.shape[1] // _CELLS_PER_BATCH, axis=1
    )
    n_common = np.concatenate(
        [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
            for a, b in batches
        ]
    )
    return n_common / (set_sizes[pairs].sum(axis=0) - n_common)


def majority_shingles(texts: Texts, shingle_words: int) -> pa.Array:
    """Return the shingle strings that occur in more than half of the texts."""
    shingles, _, shingle_ids = _build_shingle_sets(texts, shingle_words)
    return shingles.filter(2 * np.bincount(shingle_ids) > len(texts))


def jaccard_distances_to(
    centroid: pa.Array, texts: Texts, shingle_words: int
) -> np.ndarray:
    """Compute each text's Jaccard distance to the shingle strings in ``centroid``; texts must contain words."""
    shingles, text_ids, shingle_ids = _build_shingle_sets(texts, shingle_words)
    in_centroid = pc.is_in(shingles, value_set=centroid).to_numpy(zero_copy_only=False)
    n_common = np.bincount(text_ids, in_centroid[shingle_ids])
    return 1 - n_common / (np.bincount(text_ids) + len(centroid) - n_common)


def _build_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct space-joined shingles, and deduplicated (text, shingle) index pairs as two arrays."""
    words = TokenizedTexts(texts)
    windows, starts, offsets = _build_shingles(
        np.arange(1, len(words) + 1), words.bounds, shingle_words
    )
    word_values = pa.concat_arrays([pa.array([b""]), words.values()])
    encoded = pc.binary_join_element_wise(
        *map(word_values.take, windows[starts].T), b" "
    ).dictionary_encode()
    packed_ids, _ = value_counts(
        parent_indices(offsets) << 32 | encoded.indices.to_numpy()
    )
    return encoded.dictionary, packed_ids >> 32, packed_ids & 0xFFFFFFFF


def _compute_signatures(
    word_hashes: np.ndarray,
    word_offsets: np.ndarray,
    settings: JaccardSettings,
    dtype: type,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's MinHash signature (the minimum shingle hash per permutation) and shingle count."""
    windows, starts, offsets = _build_shingles(
        word_hashes, word_offsets, settings.shingle_words
    )
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column
    hashes = splitmix64(hashes[starts]).astype(dtype)

    rng = np.random.default_rng(settings.seed)
    signatures = np.zeros((len(offsets) - 1, settings.n_hashes), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    permuted = np.empty_like(hashes)
    for hash_idx in range(settings.n_hashes):
        multiplier, increment = rng.integers(np.iinfo(dtype).max, size=2, dtype=dtype)
        np.multiply(hashes, multiplier | 1, out=permuted)
        permuted += increment
        signatures[nonempty_rows, hash_idx] = np.minimum.reduceat(
            permuted, offsets[nonempty_rows]
        )
    return signatures, np.diff(offsets)


def _build_shingles(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``size``-word sliding windows over zero-padded texts, the shingle start indices and per-text offsets."""
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    padded = np.insert(words, np.repeat(offsets[1:], size), 0)
    starts = ranges(offsets[:-1] + size * np.arange(len(n_shingles)), n_shingles)
    return sliding_window_view(padded, size), starts, offsets_from_lengths(n_shingles)
