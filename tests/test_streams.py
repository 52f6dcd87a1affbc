"""Test that streaming output is independent of row order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridtide import files
from gridtide.plans.landing.sql import DOCUMENT_QUARANTINE
from gridtide.sinks.tables import Table
from gridtide.streaming import sql
from gridtide.streaming.features import apply_readings, stream_feature_refresh
from gridtide.streaming.intraday import stream_intraday_spread
from gridtide.streaming.runner import StreamConfig
from gridtide.streaming.series import stream_series_ingest
from gridtide.streaming.zone_summaries import (
    stream_daily_zone_summary,
    stream_hourly_zone_mean,
)
from gridtide.workspace import Workspace
from tests.support import (
    HOUR,
    assert_same_rows,
    at,
    read_parquet_files,
    folders_read,
    create_df,
    write_landed_file,
    to_sorted_tuples,
    run_sql,
)

LATE_ROWS_SQL = "SELECT * FROM zone_prices WHERE fetched_at > ts + INTERVAL 48 HOUR"
UNREADABLE_CHUNKS_SQL = f"SELECT fetch_id, reason FROM ({DOCUMENT_QUARANTINE}) WHERE source_table = 'series_chunks'"

# Maps each stream to its input tables and the reference SQL for its result and side outputs.
STREAM_CASES = {
    stream_series_ingest: (
        ["series_chunks"],
        sql.STREAM_SERIES_INGEST,
        {"unreadable_chunks": UNREADABLE_CHUNKS_SQL},
    ),
    stream_hourly_zone_mean: (["zone_prices"], sql.STREAM_HOURLY_ZONE_MEAN, {}),
    stream_daily_zone_summary: (
        ["zone_prices"],
        sql.STREAM_DAILY_ZONE_SUMMARY,
        {"late_zone_prices": LATE_ROWS_SQL},
    ),
    stream_feature_refresh: (["zone_prices"], sql.STREAM_FEATURE_REFRESH, {}),
    stream_intraday_spread: (
        ["day_ahead_prices", "intraday_contracts"],
        sql.STREAM_INTRADAY_SPREAD,
        {},
    ),
}


@pytest.mark.parametrize("stream", STREAM_CASES)
def test_output_matches_sql_after_shuffled_batches_and_restart(
    small_parts_spark, awkward_dir, tmp_path, monkeypatch, stream
):
    spark = small_parts_spark
    tables, expected_sql, side_tables = STREAM_CASES[stream]
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"

    def write_batch(batch_index: int) -> None:
        for table in tables:
            rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
            write_landed_file(
                landing_dir,
                table,
                rows.take(
                    random.Random(1).sample(range(len(rows)), len(rows))[batch_index::3]
                ),
            )

    write_batch(0)
    stream(spark, landing_dir, output_dir)
    write_batch(1)
    write_batch(2)

    # Worst-case failure: one table has committed the batch, but the stream has not checkpointed it yet.
    create_text = files.create_text

    def fail_after_commit(*args):
        create_text(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", fail_after_commit)
        stream(spark, landing_dir, output_dir, StreamConfig(files_per_batch=1))

    resumed_df = stream(
        spark, landing_dir, output_dir, StreamConfig(files_per_batch=1, kept_states=0)
    )
    assert_same_rows(resumed_df, run_sql(awkward_dir, expected_sql))
    for name, statement in side_tables.items():
        expected = run_sql(awkward_dir, statement)
        assert_same_rows(
            Table(spark, output_dir / name).read().select(*expected.column_names),
            expected,
        )


def test_late_row_recomputes_only_affected_days_across_gap(small_parts_spark, tmp_path):
    spark = small_parts_spark
    # January and February are full, March is empty, April and May have 100 hours each, June and July 300.
    hours_by_month = {1: 744, 2: 672, 4: 100, 5: 100, 6: 300, 7: 300}
    hours = [
        at(f"2025-{month:02d}-01") + n * HOUR
        for month, num_hours in hours_by_month.items()
        for n in range(num_hours)
    ]
    rows = [
        (zone, ts, float(n % 37), ts)
        for zone in ("A", "B")
        for n, ts in enumerate(hours)
    ]
    write_landed_file(
        tmp_path, "zone_prices", [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    stream_feature_refresh(spark, tmp_path, tmp_path / "output")
    table = Table(spark, tmp_path / "output" / "zone_features")
    dirs_before = set(table.folders())

    write_landed_file(
        tmp_path,
        "zone_prices",
        [(-1, "A", at("2025-03-31 23:00"), 500.0, at("2025-08-01"))],
    )
    features_df = stream_feature_refresh(spark, tmp_path, tmp_path / "output")
    assert_same_rows(features_df, run_sql(tmp_path, sql.STREAM_FEATURE_REFRESH))
    assert (
        len(read_parquet_files(set(table.folders()) - dirs_before))
        <= 3 * 300
        < features_df.count()
    )


def test_correction_in_long_history_reads_only_nearby_partitions(
    small_parts_spark, tmp_path
):
    spark = small_parts_spark
    workspace = Workspace(small_parts_spark, tmp_path, tmp_path / "output")
    rows = [
        (n, "A", at("2025-01-01") + n * HOUR, float(n % 37), at("2026-01-01"))
        for n in range(8000)
    ]
    correction = [(-1, "A", at("2025-06-15 12:00"), 500.0, at("2026-01-02"))]
    apply_readings(workspace, create_df(spark, "zone_prices", rows), 0)
    with folders_read() as scanned_dirs:
        apply_readings(workspace, create_df(spark, "zone_prices", correction), 1)
    assert (
        sum(len(read_parquet_files([directory])) for directory in scanned_dirs) < 2000
    )

    write_landed_file(tmp_path, "zone_prices", rows + correction)
    assert_same_rows(
        workspace.table("zone_features").read(),
        run_sql(tmp_path, sql.STREAM_FEATURE_REFRESH),
    )


def test_polling_stream_processes_new_files_while_running(spark, tmp_path):
    noon = at("2025-04-01 12:00")
    write_landed_file(tmp_path, "zone_prices", [(1, "Z", noon, 10.0, noon)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_hourly_zone_mean,
            spark,
            tmp_path,
            tmp_path / "output",
            StreamConfig(poll_seconds=1),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_landed_file(tmp_path, "zone_prices", [(2, "Z", noon, 20.0, noon)])
            # Wait twice: a trigger that started before the file arrived may unblock the first call.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result()) == [("Z", noon, 2, 15.0)]
