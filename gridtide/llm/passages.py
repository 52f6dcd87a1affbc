"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np

from gridtide.llm.arrays import (
    offsets_from_lengths,
    parent_indices,
    run_start_mask,
    splitmix64,
)
from gridtide.llm.texts import Texts, TokenizedTexts

# Bytes are counted by class; unlisted bytes, such as control characters, fall into one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" \t",
    b"\r\n",
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES)
            if value in members
        ),
        len(_BYTE_CLASSES),
    )
    for value in range(256)
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 32

N_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 4


def extract_passage_features(
    texts: Texts, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``N_FEATURES`` per passage, and the row offsets of each text.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words; a text with
    no words is a single passage. Features are the square roots of these fractions: bytes per class,
    words per length bin and per hash bucket, words equal to the previous word, words seen earlier in
    the passage, trigrams seen earlier in the text, and passage length relative to ``passage_words``.
    """
    words = TokenizedTexts(texts)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    passage_offsets = offsets_from_lengths(n_passages)
    text_ids = parent_indices(passage_offsets)
    passage_idx = np.arange(passage_offsets[-1]) - passage_offsets[text_ids]
    word_starts = (
        words.bounds[text_ids] + passage_idx * n_words[text_ids] // n_passages[text_ids]
    )
    byte_starts = texts.bounds[text_ids]
    byte_starts[passage_idx > 0] = words.starts[word_starts[passage_idx > 0]]
    word_offsets = np.append(word_starts, len(words))
    byte_offsets = np.append(byte_starts, len(texts.data))

    hashes = words.hashes()
    positions = np.arange(len(words)) - np.repeat(words.bounds[:-1], n_words)
    lag1_hashes, lag2_hashes = (
        np.roll(hashes, lag) * (positions >= lag) for lag in (1, 2)
    )
    trigram_hashes = splitmix64(splitmix64(lag2_hashes) + lag1_hashes) + hashes
    repeat_masks = (
        hashes == lag1_hashes,
        _duplicate_mask(hashes, word_offsets),
        _duplicate_mask(trigram_hashes, words.bounds),
    )
    fractions = [
        _category_fractions(
            texts.translated(_BYTE_CLASS_LOOKUP), len(_BYTE_CLASSES) + 1, byte_offsets
        ),
        _category_fractions(
            np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
            word_offsets,
        ),
        _category_fractions(
            (hashes % _WORD_BUCKETS).astype(np.uint8), _WORD_BUCKETS, word_offsets
        ),
        *(_category_fractions(mask, 2, word_offsets)[:, 1] for mask in repeat_masks),
        np.diff(word_offsets) / passage_words,
    ]
    return np.sqrt(np.column_stack(fractions).astype(np.float32)), passage_offsets


def _category_fractions(
    categories: np.ndarray, n_categories: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of each list's values that fall into each category."""
    sizes = np.diff(offsets)
    bins = np.repeat(np.arange(len(sizes)) * n_categories, sizes)
    bins += categories
    return (
        np.bincount(bins, minlength=len(sizes) * n_categories).reshape(-1, n_categories)
        / np.maximum(sizes, 1)[:, None]
    )


def _duplicate_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that already occurred earlier in the same list."""
    # Pack the position into the low bits so a single sort groups equal hashes in their original order.
    position_bits = len(hashes).bit_length()
    keys = np.sort(hashes << position_bits | np.arange(len(hashes), dtype=np.uint64))
    positions = (keys & (1 << position_bits) - 1).astype(np.int64)
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[positions] = ~run_start_mask(
        keys >> position_bits, parent_indices(offsets)[positions]
    )
    return is_duplicate
