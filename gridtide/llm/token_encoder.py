"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of previously seen words."""

import itertools
import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridtide.llm.arrays import (
    binary_array,
    offsets_from_lengths,
    ranges,
    iter_batch_ranges,
)
from gridtide.llm.texts import Texts

# Limit the input per call, since the library holds about 100 bytes per token until the call returns.
_BYTES_PER_CALL = 1 << 18
_PIECES_PER_CALL = 512


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges a non-whitespace character with the whitespace after it. For such
    tokenizers, texts are split into pieces at those boundaries, and the ids of up to ``cache_bytes``
    of pieces are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = 24 << 20):
        self._definition = tokenizer_json
        self._cache_bytes = cache_bytes
        self._cuts_at_spaces = _cuts_at_spaces(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int32)
        self._uses = np.empty(0, np.int32)

    def __reduce__(self):
        return TokenEncoder, (self._definition, self._cache_bytes)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def vocabulary_size(self) -> int:
        """The highest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts and return the concatenated token ids and per-text offsets."""
        if not self._cuts_at_spaces:
            return self._encode_whole(texts)
        splits = _find_split_offsets(texts)
        pieces = binary_array(texts.data, splits).dictionary_encode()
        slots = self._slots_of(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        starts = offsets_from_lengths(self._lengths)[slots][indices]
        lengths = self._lengths[slots][indices]
        return (
            self._ids[ranges(starts, lengths)],
            offsets_from_lengths(lengths)[np.searchsorted(splits, texts.bounds)],
        )

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = binary_array(texts.data, texts.bounds).cast(pa.string())
        encodings = itertools.chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[start:stop].to_pylist(), add_special_tokens=False
            )
            for start, stop in iter_batch_ranges(texts.bounds, _BYTES_PER_CALL)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), offsets_from_lengths(
            [len(text_ids) for text_ids in ids]
        )

    def _slots_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct piece, encoding and inserting cache misses."""
        while self._pieces.nbytes > self._cache_bytes:
            self._forget_rarer_half()
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(piece_indices >= 0)
        self._uses[hit_slots] += 1
        slots = np.full(len(pieces), -1)
        slots[piece_indices[hit_slots]] = hit_slots
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        self._learn(pieces.take(miss_indices))
        return slots

    def _learn(self, pieces: pa.Array) -> None:
        ids, lengths = [self._ids], [self._lengths]
        strings = pieces.cast(pa.string())
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = strings[start : start + _PIECES_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(encoding.word_ids, minlength=len(batch)).astype(np.int32)
            )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        self._uses = np.pad(self._uses, (0, len(pieces)))

    def _forget_rarer_half(self) -> None:
        retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._ids = self._ids[
            ranges(
                offsets_from_lengths(self._lengths)[retained], self._lengths[retained]
            )
        ]
        self._pieces, self._lengths, self._uses = (
            self._pieces.take(retained),
            self._lengths[retained],
            self._uses[retained],
        )


def _cuts_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"]
            or any(character.isspace() for character in token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_split_offsets(texts: Texts) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or line feeds after a known non-whitespace character."""
    data = np.pad(texts.data, (2, 0))
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    # Printable ASCII, or a two-byte character at or above U+00C0.
    after_non_whitespace = (prev > 0x20) & (prev < 0x7F) | (prev2 >= 0xC3) & (
        prev2 <= 0xDF
    )
    split_mask = np.append(
        ((current == 0x20) | (current == 0x0A)) & after_non_whitespace, True
    )
    split_mask[texts.bounds] = True
    return np.flatnonzero(split_mask)
