"""Test that output tables stay consistent across failures, retries and incremental updates."""

import math
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridtide import files
from gridtide.sinks.dated import DatePartitionedTable
from gridtide.sinks.exports import CsvExporter
from gridtide.sinks.mending import mark_affected_days
from gridtide.sinks.tables import RetentionPolicy, Table
from tests.support import (
    assert_same_rows,
    at,
    read_csv_rows,
    read_parquet_files,
    folders_read,
    create_df,
    to_sorted_tuples,
)

SCHEMA = "day date, amount bigint"
SERIES_SCHEMA = f"key string, {SCHEMA}"
JANUARY = date(2025, 1, 9)
FEBRUARY = date(2025, 2, 9)
MARCH = date(2025, 3, 9)


def add_up(rows):
    return rows.groupBy("key", "day").agg(F.sum("amount").alias("amount"))


def make_dated_table(spark, path, retention=None) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, path, SERIES_SCHEMA, "key", F.col("day"), retention
    )


def make_csv_export(spark, base_dir) -> CsvExporter:
    return CsvExporter(spark, base_dir / "export", base_dir / "staging")


def test_table_starts_empty_and_replace_overwrites_all_rows(spark, tmp_path):
    table = Table(spark, tmp_path / "not" / "there", SCHEMA)
    assert (
        table.read().dtypes == [("day", "date"), ("amount", "bigint")]
        and table.read().isEmpty()
    )
    table.replace(create_df(spark, SCHEMA, [(JANUARY, 1)]))
    assert to_sorted_tuples(table.replace(create_df(spark, SCHEMA, [(MARCH, 2)]))) == [
        (MARCH, 2)
    ]
    assert to_sorted_tuples(Table(spark, table.path).read()) == [(MARCH, 2)]


def test_repeated_replace_returns_latest_version(spark, tmp_path):
    for row_count in range(10):
        assert (
            Table(spark, tmp_path / "a name")
            .replace(spark.range(0, row_count, 1, 1))
            .count()
            == row_count
        )


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.replace(create_df(spark, SCHEMA, [(JANUARY, 1)]))
    (original_dir,) = table.folders()
    amount = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(0, 8, 1, 4).select(
                F.lit(MARCH).alias("day"), amount.alias("amount")
            )
        )
    assert to_sorted_tuples(table.read()) == [(JANUARY, 1)]

    table.replace(create_df(spark, SCHEMA, [(MARCH, 2)]))
    assert original_dir in table.superseded_folders() and Path(original_dir).exists()
    assert not set(table.folders()) & set(table.superseded_folders())


def test_single_row_upsert_reads_and_rewrites_one_partition(
    small_parts_spark, tmp_path
):
    spark = small_parts_spark
    table = make_dated_table(small_parts_spark, tmp_path)
    month_rows = [
        (f"Z{zone}", date(2025, 1, day), 1)
        for zone in range(400)
        for day in range(1, 20)
    ]
    table.upsert(create_df(spark, SERIES_SCHEMA, month_rows), add_up)
    dirs_before = set(table.folders())
    with folders_read() as scanned_dirs:
        table.upsert(create_df(spark, SERIES_SCHEMA, [("Z7", JANUARY, 10)]), add_up)
    new_dirs = set(table.folders()) - dirs_before
    assert (
        len(scanned_dirs) == len(new_dirs) == 1
        and len(read_parquet_files(scanned_dirs))
        == len(read_parquet_files(new_dirs))
        <= 300
    )
    assert set(table.superseded_folders()) == scanned_dirs
    assert to_sorted_tuples(table.read()) == sorted(
        (*row[:2], 11 if row[:2] == ("Z7", JANUARY) else 1) for row in month_rows
    )


def test_out_of_order_upserts_split_full_partitions_without_overlap(
    small_parts_spark, tmp_path
):
    spark = small_parts_spark
    table = make_dated_table(small_parts_spark, tmp_path)
    all_rows = []
    for days in [(-9, 40), (20, 21, 22), (-300, 21, 400), (39, 41)]:
        batch_rows = [
            (f"Z{zone}", date(1970, 1, 1) + timedelta(day), 1)
            for zone in range(200)
            for day in days
        ]
        table.upsert(create_df(spark, SERIES_SCHEMA, batch_rows), add_up)
        all_rows += batch_rows
    assert_same_rows(table.read(), add_up(create_df(spark, SERIES_SCHEMA, all_rows)))
    assert all(
        len(read_parquet_files([directory])) <= 300 for directory in table.folders()
    )
    assert table.day_span() == (-300, 400)


def test_replace_days_overwrites_only_given_date_range(spark, tmp_path):
    table = make_dated_table(spark, tmp_path)
    table.replace(
        create_df(
            spark,
            SERIES_SCHEMA,
            [
                ("A", JANUARY, 1),
                ("A", FEBRUARY, 2),
                ("B", FEBRUARY, 3),
                ("A", MARCH, 4),
            ],
        )
    )
    table.replace_days(
        create_df(spark, SERIES_SCHEMA, [("C", FEBRUARY, 5)]),
        FEBRUARY,
        FEBRUARY,
        F.col("day") == FEBRUARY,
    )
    assert to_sorted_tuples(table.read()) == [
        ("A", JANUARY, 1),
        ("A", MARCH, 4),
        ("C", FEBRUARY, 5),
    ]
    assert to_sorted_tuples(table.replace(create_df(spark, SERIES_SCHEMA, []))) == []


def test_batch_writes_are_idempotent_and_detect_lost_checkpoint(spark, tmp_path):
    sums = make_dated_table(spark, tmp_path / "sums")
    log = Table(spark, tmp_path / "log", SERIES_SCHEMA)
    batch_df = create_df(spark, SERIES_SCHEMA, [("A", JANUARY, 1)])
    for batch_id in (0, 0, 1, 1):
        sums.upsert(batch_df, add_up, batch_id)
        log.append(batch_df, batch_id)
    assert to_sorted_tuples(sums.read()) == [("A", JANUARY, 2)]
    assert to_sorted_tuples(log.read()) == [("A", JANUARY, 1)] * 2
    with pytest.raises(ValueError, match="batch 1"):
        sums.upsert(batch_df, add_up, 0)


def test_retention_limits_directory_count_and_preserves_previous_run_files(
    spark, tmp_path
):
    batch_df = create_df(spark, SERIES_SCHEMA, [("A", JANUARY, 1)])
    retention = RetentionPolicy(states=1)
    make_dated_table(spark, tmp_path / "sums").upsert(batch_df, add_up)
    previous_run_paths = list(tmp_path.rglob("*"))
    sums = make_dated_table(spark, tmp_path / "sums", retention)
    log = Table(spark, tmp_path / "log", SERIES_SCHEMA, retention)
    for batch_id in range(9):
        sums.upsert(batch_df, add_up, batch_id)
        log.append(batch_df, batch_id)
    assert (
        to_sorted_tuples(sums.read()) == [("A", JANUARY, 10)]
        and log.read().count() == 9
    )
    assert len(log.folders()) == 2 and all(path.exists() for path in previous_run_paths)
    path_counts = {
        pattern: len(list(tmp_path.glob(pattern)))
        for pattern in ("sums/data/*", "log/data/*", "*/commits/*.json")
    }
    assert path_counts == {"sums/data/*": 3, "log/data/*": 2, "*/commits/*.json": 5}


def test_stale_and_needed_flags_match_lookback_window(spark):
    rows = [
        ("Z", date(2025, month, 1), count, month == 4)
        for month, count in enumerate([9, 1, 2, 4, 2, 1, 9], start=1)
    ]
    coverage_df = create_df(
        spark, "key string, day date, row_count bigint, changed boolean", rows
    )
    flags = to_sorted_tuples(
        mark_affected_days(coverage_df, "key", 3), "day", "stale", "needed"
    )
    assert [day.month for day, stale, _ in flags if stale] == [4, 5, 6]
    assert [day.month for day, _, needed in flags if needed] == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("notes", [[], ["notes.txt"], [".keep"]])
@pytest.mark.parametrize("renames_done", [0, 1])
def test_export_never_mixes_runs_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch, notes, renames_done
):
    exporter = make_csv_export(spark, tmp_path)
    rename = files.rename
    allowed_renames = iter(range(renames_done))

    def read_exported_ids() -> list[int]:
        return sorted(int(row["id"]) for row in read_csv_rows(exporter.path))

    def rename_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        rename(*args)

    exporter.replace(spark.range(0, 4, 1, 2))
    for name in notes:
        (tmp_path / "export" / name).write_text("mine")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", rename_or_fail)
        exporter.replace(spark.range(10, 14, 1, 2))
    assert set(read_exported_ids()) <= {0, 1, 2, 3}

    for _ in range(2):
        exporter.replace(spark.range(10, 14, 1, 2))
        assert read_exported_ids() == [10, 11, 12, 13]
    assert all((tmp_path / "export" / name).read_text() == "mine" for name in notes)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        " a ",
        '"',
        'x, "y"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#",
        "Çelavık 电",
        "null",
        "name",
    ]
    prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        1e-300,
        -0.0,
        123456789.125,
    ] * 2
    rows = [
        (name, at("2025-10-26 00:59:59.000123"), price)
        for name, price in zip(names, prices, strict=True)
    ]
    original_df = create_df(spark, "name string, ts timestamp, price double", rows)
    exported_df = make_csv_export(spark, tmp_path).replace(original_df)
    assert_same_rows(exported_df, original_df)
    assert repr(to_sorted_tuples(exported_df)) == repr(to_sorted_tuples(original_df))
