"""Write web pages to WARC files, deduplicating identical payloads."""

import base64
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide import __version__
from gridtide.cluster import scratch_tables, ship_package
from gridtide.llm import storage
from gridtide.llm.runtime import skew_safe_left_join, to_utf8_bytes
from gridtide.llm.warc_records import serialize_record

# Extension headers: the page id, the full payload length, and the id of the page a revisit refers to.
PAGE_ID, PAYLOAD_LENGTH, REFERS_TO_PAGE = PAGE_HEADERS = (
    "Page-ID",
    "Payload-Length",
    "Refers-To-Page-ID",
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ROWS_PER_BATCH = 256
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to archives in an empty or new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id``
    is written as a ``response``, and its duplicates as ``revisit`` records that refer to it and omit
    the payload. A task starts a new archive, with a ``warcinfo`` record, after ``file_bytes`` bytes.

    A null ``html`` becomes an empty payload. The header for a null ``url`` or ``page_id`` is omitted,
    and whitespace and control characters in URLs are percent-encoded. Rows that tie for the smallest
    id are all responses, and revisits never refer to a page with a null id. Other columns are
    ignored; empty input produces no archives.
    """
    spark = pages.sparkSession
    ship_package(spark)
    output_dir = storage.prepare_output_dir(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for first_row in rows:
            staging_file, stream = storage.open_staging_file(output_dir)
            with stream:
                bytes_written = stream.write(
                    serialize_record(*_build_warcinfo_record(date), compress)
                )
                for row in itertools.chain([first_row], rows):
                    bytes_written += stream.write(
                        serialize_record(*_build_page_record(date, **row), compress)
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"draft": [staging_file]})

    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
        # Deduplicate on SHA-256, since SHA-1, the conventional WARC payload digest, has known collisions.
        F.unhex(F.sha2(to_utf8_bytes("html"), 256)).alias("content"),
    )
    with scratch_tables(spark) as materialize:
        duplicates_df = materialize(
            pages.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_pages"))
            .filter("n_pages > 1")
        )
        pages = skew_safe_left_join(
            pages,
            duplicates_df,
            "content",
            "n_pages",
            spread_by=F.struct("page_id", "url"),
        )
        staged_df = pages.select("page_id", "url", "payload", "first_id").mapInArrow(
            write_archives, "draft string"
        )
        storage.publish(
            spark,
            output_dir,
            (row.draft for row in staged_df.collect()),
            ".warc.gz" if compress else ".warc",
        )


def _build_warcinfo_record(date: str) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return (
        headers,
        f"software: gridtide/{__version__}\r\nformat: WARC File Format 1.1\r\n".encode(),
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None,
) -> tuple[dict, bytes]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = first_id is not None and first_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
        PAYLOAD_LENGTH: len(payload),
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not is_revisit:
        return headers, http_header.encode() + payload
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(first_id, digest),
        "WARC-Truncated": "length",
        REFERS_TO_PAGE: first_id,
    }
    return headers, http_header.encode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Return a record id, deterministic unless ``page_id`` is None, so revisits can derive their response's id."""
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}')).urn}>"
