"""Tests for document validation and parsing. The corrupt payloads are synthetic."""

import json
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from gridtide.sources.clearing import clearing_entries, parse_clearing_documents
from gridtide.sources.documents import get_rejected_documents
from gridtide.sources.landed import read_landed
from gridtide.sources.series import select_latest_chunks, parse_chunks, series_readings
from gridtide.sources.weather import parse_weather_documents, weather_entries
from tests.support import (
    HOUR,
    at,
    chunk_json,
    create_df,
    to_sorted_tuples,
    weather_json,
)

NOON = at("2025-04-01 12:00")
MINUTE = timedelta(minutes=1)

REQUEST_PARAMS = {
    "series_chunks": ("Z", 4169, 0),
    "price_documents": ("Z",),
    "generation_documents": ("Z",),
    "clearing_documents": ("M",),
    "weather_documents": ("M", "archive"),
}


def make_raw_documents_df(spark, table, payloads):
    return create_df(
        spark,
        table,
        [
            (n, *REQUEST_PARAMS[table], NOON, 200, payload)
            for n, payload in enumerate(payloads)
        ],
    )


def assert_rejection_reasons(spark, table, parse, expected):
    reasons = to_sorted_tuples(
        parse(make_raw_documents_df(spark, table, expected)).select(
            "fetch_id", "reason"
        )
    )
    assert {
        payload: reason for payload, (_, reason) in zip(expected, reasons, strict=True)
    } == expected


def test_non_200_response_is_rejected_regardless_of_payload(spark):
    rows = [
        (n, "Z", 4169, 0, NOON, status, chunk_json(NOON, [1]))
        for n, status in enumerate([None, 204, 500, 200])
    ]
    parsed_df = parse_chunks(create_df(spark, "series_chunks", rows))
    assert to_sorted_tuples(
        get_rejected_documents(parsed_df), "fetch_id", "reason"
    ) == [(0, "http"), (1, "http"), (2, "http")]
    assert to_sorted_tuples(
        series_readings(parsed_df), "fetch_id", "ts", "reading"
    ) == [(3, NOON, 1.0)]


def test_chunks_are_validated_strictly(spark):
    valid_payloads = [
        "{}",
        '{"series":[]}',
        '\n{ "series": [[1, null], [2, -1e2]], "note": {"series": 1} }\n',
    ]
    malformed_payloads = [
        '{"series":[[1,2]]',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "7",
        "{'series':[]}",
        '{"a":NaN}',
    ]
    invalid_series = [
        "7",
        "{}",
        "[7]",
        "[null]",
        "[[1]]",
        "[[1,2,3]]",
        "[[1.5,2]]",
        "[[null,2]]",
        '[[1,"2"]]',
        "[[1,true]]",
    ]
    malformed_payloads += [
        '{"series":[[1,2]]}],"x":[{}',
        '{}],"documents":[{},{}',
        '{},{"payload_seal":0}]}',
    ]
    expected = {
        **dict.fromkeys(valid_payloads),
        **dict.fromkeys([None, "", " \t\n"], "empty"),
        **dict.fromkeys(malformed_payloads, "malformed"),
        **{
            f'{{"series":{series}}}': "invalid"
            for series in [*invalid_series, "[[100000000000000000000,2]]"]
        },
    }
    assert_rejection_reasons(spark, "series_chunks", parse_chunks, expected)


def test_invalid_clearing_entries_are_skipped_without_rejecting_document(spark):
    iso_timestamp = "2025-04-01T15:00:00+03:00"
    invalid_entries = [
        None,
        7,
        [],
        {"date": iso_timestamp},
        {"date": iso_timestamp, "ptf": "1"},
        {"date": 5, "ptf": 1},
        {"date": iso_timestamp[:19] + "Z", "ptf": 1},
    ]
    payload = json.dumps(
        {
            "body": {
                "ptfSmfList": [
                    *invalid_entries,
                    {"date": iso_timestamp, "ptf": 2310.5},
                    {"date": iso_timestamp, "ptf": 1e30},
                ]
            }
        }
    )
    parsed_df = parse_clearing_documents(
        make_raw_documents_df(spark, "clearing_documents", [payload, '{"body":[]}'])
    )
    assert get_rejected_documents(parsed_df).isEmpty()
    assert to_sorted_tuples(clearing_entries(parsed_df), "ts", "price") == [
        (NOON, 2310.5),
        (NOON, 1e30),
    ]


def test_weather_arrays_must_be_present_and_equal_length(spark):
    valid_payload = weather_json(NOON, [(1.5, 2, 3, 4), (None, 6, 7, 8)])
    replacements = [
        ("[2, 6]", "[2]"),
        ("[2, 6]", "[2, 6, 0]"),
        ("[2, 6]", '[2, "6"]'),
        ("cloudcover", "clouds"),
        ("T13", "T25"),
    ]
    expected = {
        valid_payload: None,
        "{}": "invalid",
        **{
            valid_payload.replace(*replacement): "invalid"
            for replacement in replacements
        },
    }
    assert_rejection_reasons(
        spark, "weather_documents", parse_weather_documents, expected
    )

    entries_df = weather_entries(
        parse_weather_documents(
            make_raw_documents_df(spark, "weather_documents", expected)
        )
    )
    assert to_sorted_tuples(entries_df, "ts", "temperature_2m", "cloudcover") == [
        (NOON - 3 * HOUR, 1.5, 2),
        (NOON - 2 * HOUR, None, 6),
    ]


def test_raw_response_files_are_read_as_document_table(spark, tmp_path):
    partition_dir = (
        tmp_path / "series_chunks" / "zone_code=007" / "filter_code=4169" / "chunk_ms=5"
    )
    partition_dir.mkdir(parents=True)
    for file_name, price, modified_at in (
        ("b.json", 1, NOON),
        ("a.json", 2, NOON + HOUR),
    ):
        (partition_dir / file_name).write_text(
            chunk_json(NOON, [price]).replace(" ", "\n")
        )
        os.utime(
            partition_dir / file_name,
            (modified_at.timestamp(), modified_at.timestamp()),
        )
    chunks_df = read_landed(spark, tmp_path, "series_chunks")
    assert chunks_df.dtypes == create_df(spark, "series_chunks", []).dtypes
    assert to_sorted_tuples(
        series_readings(parse_chunks(chunks_df)),
        "zone_code",
        "filter_code",
        "fetched_at",
        "reading",
    ) == [
        ("007", 4169, NOON, 1.0),
        ("007", 4169, NOON + HOUR, 2.0),
    ]


def test_reads_csv_table_with_mixed_utc_offsets(spark, tmp_path):
    header = "row_id,zone_code,ts,price_eur_mwh,fetched_at"
    lines = [
        header,
        "1,Z,2025-04-01 14:00:00+02:00,,2025-04-01T12:00:00Z",
        "2,Z,2025-04-01 12:00:00,-1.5,2025-04-01 12:00",
    ]
    (tmp_path / "zone_prices.csv").write_text("\r\n".join(lines))
    assert to_sorted_tuples(read_landed(spark, tmp_path, "zone_prices")) == [
        (1, "Z", NOON, None, NOON),
        (2, "Z", NOON, -1.5, NOON),
    ]


def test_missing_table_raises_unless_missing_ok(spark, tmp_path):
    assert read_landed(spark, tmp_path, "stored_price_lines", missing_ok=True).isEmpty()
    with pytest.raises(FileNotFoundError, match="zone_prices"):
        read_landed(spark, tmp_path, "zone_prices")


def test_select_latest_chunks_includes_unparseable_chunks(spark):
    chunk_keys = [
        ("A", 4169, 1),
        ("A", 4169, 2),
        ("A", 4169, 3),
        ("A", 4169, 3),
        ("A", 410, 9),
        ("B", 4169, 1),
    ]
    chunks_df = create_df(
        spark,
        "series_chunks",
        [(n, *chunk_key, NOON, None, None) for n, chunk_key in enumerate(chunk_keys)],
    )
    assert to_sorted_tuples(
        select_latest_chunks(chunks_df, ["price"], 2), "fetch_id"
    ) == [(1,), (2,), (3,), (5,)]
