"""File format for token ids, bit-packed at the minimum width for the vocabulary.

All numbers are little-endian. A file contains these sections, in order:

=============== ====================== ==========================================================
blocks          bytes                  ``block_ids`` ids each (last may be shorter), LSB first
block offsets   int64 x (blocks + 1)   byte offset of each block, then the end of the last one
document starts int64 x (documents+1)  token offset of each document, then the total token count
document ids    int64 x documents
null mask       bool x documents       true where the document's id is null
footer          32 bytes               magic, bits, block_ids (uint32), documents, ids (uint64)
=============== ====================== ==========================================================
"""

import struct

import numpy as np
import pyarrow as pa

from gridtide.llm.arrays import offsets_from_lengths

_MAGIC = b"BITPACK1"
_FOOTER = struct.Struct("<8sIIQQ")


def bits_per_token(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack ids at width ``bits`` (up to 32). Groups of eight take ``bits`` bytes; the last is zero-padded."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.ravel()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode the output of ``pack`` into ids, including any padding."""
    n_groups = len(packed) // bits
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, first_byte, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()


class TokenFileWriter:
    """Streams documents into a token file, buffering only the index and a partial block of ids."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int):
        if block_ids <= 0 or block_ids % 8:
            raise ValueError("block_ids must be a positive multiple of 8")
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.uint32)
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]
        self.n_documents = self.n_ids = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document offsets."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_documents += len(doc_ids)
        self.n_ids += len(token_ids)
        pending = np.concatenate([self._pending, token_ids])
        n_to_flush = len(pending) - len(pending) % self._block_ids
        self._stream.write(pack(pending[:n_to_flush], self._bits))
        self._pending = pending[n_to_flush:].copy()

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        self._stream.write(pack(self._pending, self._bits))
        token_offsets = np.append(
            np.arange(0, self.n_ids, self._block_ids), self.n_ids + -self.n_ids % 8
        )
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            token_offsets // 8 * self._bits,
            offsets_from_lengths(np.concatenate(self._lengths)),
            doc_ids.fill_null(0),
        ):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        self._stream.write(np.asarray(doc_ids.is_null()).tobytes())
        self._stream.write(
            _FOOTER.pack(
                _MAGIC, self._bits, self._block_ids, self.n_documents, self.n_ids
            )
        )


class TokenFile:
    """Random-access token file reader. ``doc_ids`` holds the document ids and ``bounds`` their token offsets."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, index_end) if index_end >= 0 else b""
        if not footer.startswith(_MAGIC):
            raise ValueError("not a complete token file")
        _, self.bits, self._block_ids, n_documents, self.n_ids = _FOOTER.unpack(footer)
        n_offsets = -(-self.n_ids // self._block_ids) + 1
        n_entries = n_offsets + 2 * n_documents + 1
        index_bytes = 8 * n_entries + n_documents
        index = source.read_at(index_bytes, index_end - index_bytes)
        entries = np.frombuffer(index, "<i8", n_entries)
        self._block_offsets, self.bounds, doc_ids = np.split(
            entries, [n_offsets, n_offsets + n_documents + 1]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool)[8 * n_entries :]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"[{start}, {stop}) is not within the file's {self.n_ids} ids"
            )
        first_block, n_skipped = divmod(start, self._block_ids)
        begin, end = self._block_offsets[[first_block, -(-stop // self._block_ids)]]
        return unpack(self._source.read_at(end - begin, begin), self.bits)[
            n_skipped : n_skipped + stop - start
        ]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position ``index`` in the file."""
        return self.ids(self.bounds[index], self.bounds[index + 1])
