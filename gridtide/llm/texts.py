"""Text batches stored as byte arrays, with vectorized word tokenization and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from gridtide.llm.arrays import (
    binary_array,
    offsets_from_lengths,
    from_binary,
    splitmix64,
    iter_batch_ranges,
)

# Intermediate arrays use tens of times as much memory as the input text.
CHUNK_BYTES = 1 << 20

# Spark regex matching a word delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables marking which of the 256 byte values are part of a word. Both include all non-ASCII bytes.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value >= 0x80 or bytes([value]).isalnum() for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Texts:
    """A batch of whole texts, stored as concatenated UTF-8 ``data`` with offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def split(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator["Texts"]:
        """Yield chunks of at most ``chunk_bytes``. A larger text gets its own chunk."""
        data, offsets = self.data, self.bounds
        for start, stop in iter_batch_ranges(offsets, chunk_bytes):
            yield Texts(
                data[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-byte lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)


def iter_text_chunks(
    column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """Iterate over a binary column in chunks of at most ``chunk_bytes``. A larger text gets its own chunk."""
    return Texts(*from_binary(column)).split(chunk_bytes)


def iter_batch_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Chunk a record batch by its ``text`` column, yielding each slice of rows with its texts."""
    row_offset = 0
    for texts in iter_text_chunks(batch["text"], chunk_bytes):
        yield batch.slice(row_offset, len(texts)), texts
        row_offset += len(texts)


class TokenizedTexts:
    """A batch of texts tokenized into words, with A-Z lowercased.

    Word i starts at ``starts[i]`` and is ``lengths[i]`` bytes long; ``bounds`` holds each text's word offsets.
    """

    def __init__(self, texts: Texts, word_byte_table: bytes = NON_SPACE):
        self._inside = is_word_byte = texts.translated(word_byte_table).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self._lower = texts.data.tobytes().lower() + bytes(8)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self._lower, np.uint8, len(self._inside))[
            self._inside
        ]
        return binary_array(word_bytes, offsets_from_lengths(self.lengths))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = splitmix64(
            splitmix64(self.leading_bytes()) + self.lengths.astype(np.uint64)
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ self._load(self.starts[pending] + offset, np.minimum(remaining, 8))
            )
            pending = pending[remaining > 8]
        for i, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[i] = xxhash.xxh3_64_intdigest(self._lower[start : start + length])
        return hashes

    def leading_bytes(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return self._load(self.starts, np.minimum(self.lengths, 8))

    def _load(self, starts: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self._lower) - 7, "<u8", self._lower, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[byte_counts]
