"""Tests for writing WARC archives and reading them with predicate pushdown. All pages are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, IsNotNull, Not

from gridtide.llm.warc_records import CorruptArchiveError, serialize_record
from gridtide.llm.warc_sink import PAGE_HEADERS, write_warc
from gridtide.llm.warc_source import WarcReader, read_warc
from tests.llm.corpus import (
    create_df,
    to_sorted_tuples,
    prose,
    with_placeholder_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = [
    (7, "http://example.test/a", "<p>same</p>"),
    (3, "http://example.test/b", "<p>same</p>"),
    (3, "http://example.test/b", "<p>same</p>"),
    (None, "http://example.test/c", "<p>same</p>"),
    (None, None, "no id"),
    (4, "http://example.test/x y\r\nWARC-Type: forged", EMBEDDED_WARC_HEADER),
    (5, None, None),
    (6, "http://other.test/", ""),
    (8, "http://other.test/long", prose(40_000, 8)),
    *(
        (page_id, f"http://other.test/{page_id}", f"page {max(page_id % 12, 5)}")
        for page_id in range(24, 84)
    ),
]


def make_warc_record(record_type: str, block: bytes, compress: bool = True) -> bytes:
    return serialize_record({"WARC-Type": record_type}, block, compress)


def read_without_spark(path: Path, *filters, **options: str) -> list[dict]:
    """Read records by calling ``WarcReader`` directly, as a Spark task would."""
    reader = WarcReader({"path": str(path), **options})
    assert reader.pushFilters(list(filters)) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.fixture(scope="module")
def archive_dir(frugal_spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("archives")
    pages_df = with_placeholder_columns(
        create_df(frugal_spark, ROWS, PAGES_SCHEMA), "payload", "content", "first_id"
    )
    write_warc(pages_df, str(output_dir), file_bytes=3000)
    return output_dir


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, archive_dir):
    records = read_warc(
        spark, str(archive_dir), "record_type != 'warcinfo'", PAGE_HEADERS
    ).collect()
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        first_id = min(
            (
                other_id
                for other_id, _, other_html in ROWS
                if other_id and (other_html or "") == (html or "")
            ),
            default=page_id,
        )
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", str(first_id), b"")
        )
        expected.append(
            (page_id and str(page_id), str(len(payload)), digest, *record_fields)
        )
    columns = (
        "page_id",
        "payload_length",
        "payload_digest",
        "record_type",
        "refers_to_page_id",
        "payload",
    )
    assert to_sorted_tuples(
        [[row[name] for name in columns] for row in records]
    ) == to_sorted_tuples(expected)

    responses = {row.record_id: row for row in records if row.record_type == "response"}
    assert all(
        responses[row.refers_to].page_id == row.refers_to_page_id
        for row in records
        if row.refers_to
    )
    assert {row.http_status for row in records} == {200}
    assert "http://example.test/x%20y%0D%0AWARC-Type:%20forged" in {
        row.target_uri for row in records
    }


def test_archives_are_valid_gzip_and_start_with_warcinfo(archive_dir):
    archives = list(archive_dir.glob("*.warc.gz"))
    assert len(archives) > 3
    assert all(
        gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for path in archives
    )


def test_small_payloads_are_not_deduplicated_and_empty_input_writes_no_records(
    spark, tmp_path
):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_warc(
        create_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "plain"),
        min_revisit_bytes=4,
        compress=False,
    )
    record_types = {
        dict(row["headers"]).get("page-id"): row["record_type"]
        for row in read_without_spark(tmp_path / "plain")
    }
    assert record_types == {
        None: "warcinfo",
        "1": "response",
        "2": "response",
        "3": "response",
        "4": "revisit",
    }
    write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "empty"))
    assert read_warc(spark, str(tmp_path / "empty")).count() == 0


def test_pushed_predicates_match_spark_filters_and_do_not_leak_across_queries(
    spark, archive_dir
):
    unfiltered_df = read_warc(
        spark, str(archive_dir), headers=PAGE_HEADERS, payloads=False
    )
    total = unfiltered_df.count()
    for condition in (
        "record_type IN ('response', 'revisit') AND target_uri LIKE 'http://other%' AND content_length >= 80",
        "NOT target_uri LIKE '%/b' AND page_id != '7'",
        "target_uri IS NULL AND NOT page_id <=> '5'",
    ):
        pushdown_df = read_warc(
            spark, str(archive_dir), condition, PAGE_HEADERS, payloads=False
        )
        assert (
            "Filter ("
            not in pushdown_df._jdf.queryExecution().executedPlan().toString()
        )
        assert (
            to_sorted_tuples(pushdown_df, "file", "offset")
            == to_sorted_tuples(unfiltered_df.filter(condition), "file", "offset")
            != []
        )
    assert unfiltered_df.count() == total
    assert read_warc(spark, str(archive_dir), F.length("payload") > 1000).count() == 1


def test_only_header_predicates_are_pushed_down():
    content_filters = [EqualTo(("http_status",), 200), Not(IsNotNull(("payload",)))]
    assert (
        WarcReader({"path": "unused"}).pushFilters(
            [IsNotNull(("record_type",)), *content_filters]
        )
        == content_filters
    )


def test_skipped_payloads_are_not_decompressed(tmp_path):
    # Deliberately corrupt the first record so that fully decompressing it fails.
    corrupt_record = bytearray(make_warc_record("resource", prose(5000, 0).encode()))
    corrupt_record[-300:-8] = bytes(292)
    (tmp_path / "a.warc.gz").write_bytes(
        bytes(corrupt_record) + make_warc_record("response", b"wanted")
    )
    assert [
        row["payload"]
        for row in read_without_spark(tmp_path, EqualTo(("record_type",), "response"))
    ] == [b"wanted"]
    assert [
        row["record_type"] for row in read_without_spark(tmp_path, payloads="false")
    ] == ["resource", "response"]
    with pytest.raises(CorruptArchiveError):
        read_without_spark(tmp_path)


def test_reads_third_party_archives(tmp_path):
    long_record = make_warc_record("resource", prose(9000, 0).encode(), compress=False)
    folded_header_record = b"WARC/1.0\r\nwarc-type: metadata\r\nNote: one\r\n two\r\nNote: 3\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(long_record) + gzip.compress(folded_header_record)
    )
    (tmp_path / "b.warc").write_bytes(long_record + folded_header_record)
    assert [row["payload"] for row in read_without_spark(tmp_path)] == [
        prose(9000, 0).encode(),
        b"hi",
    ] * 2
    notes = [
        dict(row["headers"])["note"]
        for row in read_without_spark(tmp_path, EqualTo(("record_type",), "metadata"))
    ]
    assert notes == ["one two, 3"] * 2


@pytest.mark.parametrize(
    "encoding, body, payload",
    [
        (
            "Chunked",
            b"3\r\n<p>\r\nA;note=1\r\n\r\n0\r\n\r\nabc\r\n0\r\nExpires: 0\r\n\r\n",
            b"<p>\r\n0\r\n\r\nabc",
        ),
        ("chunked", b"0\r\n\r\n", b""),
        ("chunked", b"<p>joined by the crawler</p>", b"<p>joined by the crawler</p>"),
        ("chunked", b"ff\r\ncut off", b"ff\r\ncut off"),
        ("identity", b"1\r\na\r\n0\r\n\r\n", b"1\r\na\r\n0\r\n\r\n"),
    ],
)
def test_decodes_chunked_transfer_encoding(tmp_path, encoding, body, payload):
    message = (
        f"HTTP/1.1 200 OK\r\nTransfer-Encoding: {encoding}\r\n\r\n".encode() + body
    )
    (tmp_path / "a.warc.gz").write_bytes(
        serialize_record({"Content-Type": "application/http"}, message)
    )
    assert [row["payload"] for row in read_without_spark(tmp_path)] == [payload]


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_record_raises_unless_skip_damaged_is_set(tmp_path, compress):
    first_record = make_warc_record("response", b"whole", compress)
    second_record = make_warc_record("response", prose(150, 0).encode(), compress)
    for length in range(1, len(second_record), 7):
        (tmp_path / "a.warc").write_bytes(first_record + second_record[:length])
        for payloads in ("true", "false"):
            with pytest.raises(CorruptArchiveError, match="a.warc"):
                read_without_spark(tmp_path, payloads=payloads)
            assert (
                len(read_without_spark(tmp_path, payloads=payloads, skipDamaged="true"))
                == 1
            )


def test_corrupt_archive_fails_spark_scan_unless_skip_damaged_is_set(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_warc_record("response", b"whole") + b"not a record\r\n\r\n"
    )
    assert read_warc(spark, str(tmp_path / "a.warc.gz"), skip_damaged=True).count() == 1
    with pytest.raises(PythonException, match="no WARC record"):
        read_warc(spark, str(tmp_path)).count()


def test_packs_files_into_partitions_and_ignores_hidden_files(tmp_path):
    (tmp_path / "deep").mkdir()
    sizes = {
        "a.warc": 60,
        "b.warc": 40,
        "c.warc": 500,
        "deep/d.warc.gz": 1,
        ".e.warc": 1,
        "f.txt": 1,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": str(tmp_path), "partitionBytes": "100"}
    ).partitions()
    names = [[Path(path).name for path in partition.paths] for partition in partitions]
    assert names == [["a.warc", "b.warc"], ["c.warc"], ["d.warc.gz"]]
