"""Serialize WARC records and iterate over an archive, decoding record content lazily.

A compressed archive has one gzip member per record. Members written here store their length in the
``sl`` extra field, so a reader can parse the headers and skip the rest without decompressing it.
"""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\A|\r\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n"
)

# A gzip header with only FEXTRA set, ending just before the two lengths in its "sl" subfield.
_SKIPPABLE_HEADER = _GZIP_MAGIC + b"\x08\x04" + bytes(5) + b"\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")

_HEADER_STEP_BYTES = 512
_READ_BYTES = 8192
_MAX_HEADER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains invalid WARC records."""


def serialize_record(
    headers: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record for appending to an archive. Headers whose value is None are omitted."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )
    if not compress:
        return record
    body = zlib.compress(record, level=4, wbits=-zlib.MAX_WBITS) + _UINT32_PAIR.pack(
        zlib.crc32(record), len(record)
    )
    member_bytes = len(_SKIPPABLE_HEADER) + _UINT32_PAIR.size + len(body)
    return _SKIPPABLE_HEADER + _UINT32_PAIR.pack(member_bytes, len(record)) + body


class WarcRecord:
    """A lazily decoded WARC record. Only ``headers`` (with lowercase names) is parsed up front."""

    def __init__(self, source: BinaryIO, offset: int, archive_bytes: int):
        self._source, self.offset = source, offset
        source.seek(offset)
        self._unread = source.read(_HEADER_STEP_BYTES)
        self._inflater = (
            zlib.decompressobj(zlib.MAX_WBITS | 16)
            if self._unread.startswith(_GZIP_MAGIC)
            else None
        )
        self._member_bytes = _parse_skip_length(self._unread)

        buffer = b""
        while _BLANK_LINE not in buffer:
            chunk = self._decode(_HEADER_STEP_BYTES)
            if not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError(
                    f"the record at byte {offset} has no complete header"
                )
            buffer += chunk
        header, _, self._block_start = buffer.partition(_BLANK_LINE)
        self.headers = _fields(header)
        if (
            not header.startswith(b"WARC/")
            or not self.headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"there is no WARC record at byte {offset}")
        self._block_bytes = int(self.headers["content-length"])
        self._record_bytes = len(header) + self._block_bytes + 2 * len(_BLANK_LINE)
        if (self._member_bytes or not self._inflater) and self.end() > archive_bytes:
            raise CorruptArchiveError(f"the record at byte {offset} is cut off")

    def content(self) -> tuple[int | None, dict[str, str] | None, bytes]:
        """Decode the block into HTTP status, headers and payload. The first two are None for non-HTTP blocks.

        Chunked transfer encoding is decoded. Content encoding is preserved, as payload digests assume.
        """
        parts = [self._block_start]
        remaining_bytes = self._block_bytes - len(self._block_start)
        while remaining_bytes > 0:
            parts.append(self._decode(remaining_bytes))
            if not parts[-1]:
                raise CorruptArchiveError(
                    f"the record at byte {self.offset} is cut off"
                )
            remaining_bytes -= len(parts[-1])
        if self._inflater:
            self._finish_member()
        block = b"".join(parts)[: self._block_bytes]
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, None, block
        header, _, payload = block.partition(_BLANK_LINE)
        status = b"".join(header.split(None, 2)[1:2])
        fields = _fields(header)
        if fields.get("transfer-encoding", "").lower().endswith("chunked"):
            payload = _decode_chunked_body(payload)
        return (
            int(status) if len(status) == 3 and status.isdigit() else None,
            fields,
            payload,
        )

    def end(self) -> int:
        """Return the next record's offset, decompressing only if the gzip member has no stored length."""
        if not self._inflater:
            return self.offset + self._record_bytes
        if not self._member_bytes:
            self._finish_member()
        return self.offset + self._member_bytes

    def _finish_member(self) -> None:
        """Decompress the rest of the gzip member, which also verifies its checksum."""
        decoded_bytes = 0
        while not self._inflater.eof:
            decoded_bytes += len(self._decode(1 << 20))
            if decoded_bytes > self._record_bytes:
                raise CorruptArchiveError(
                    f"the gzip member at byte {self.offset} holds more than one record"
                )
        self._member_bytes = (
            self._source.tell() - len(self._inflater.unused_data) - self.offset
        )

    def _decode(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` more decoded bytes, or empty bytes at the end of the stream."""
        if not self._inflater:
            data, self._unread = self._unread or self._source.read(max_bytes), b""
            return data
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._unread or self._source.read(_READ_BYTES)
            try:
                data = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the gzip member at byte {self.offset} is corrupt"
                ) from error
            if not (compressed or data):
                raise CorruptArchiveError(
                    f"the gzip member at byte {self.offset} is cut off"
                )
            self._unread = self._inflater.unconsumed_tail
        return data


def iter_records(source: BinaryIO, size: int) -> Iterator[WarcRecord]:
    """Yield the records in an archive of ``size`` bytes. Content can only be read until the iterator advances."""
    offset = 0
    while offset < size:
        record = WarcRecord(source, offset, size)
        yield record
        offset = record.end()


def _parse_skip_length(member: bytes) -> int | None:
    has_skip_field = (
        member[:4] == _SKIPPABLE_HEADER[:4] and member[12:16] == _SKIPPABLE_HEADER[12:]
    )
    return int.from_bytes(member[16:20], "little") if has_skip_field else None


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Other input is returned unchanged, since some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    return body


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines and merging repeated fields."""
    fields = {}
    for line in (
        header.decode(errors="replace")
        .replace("\r\n\t", " ")
        .replace("\r\n ", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
