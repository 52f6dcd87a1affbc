"""Tests for document quarantine, quarterly loads and price correction upserts."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridtide.plans.landing import realtime, sql
from gridtide.plans.landing.corrections import upsert_prices
from gridtide.plans.landing.feeds import stored_price_local_times
from gridtide.plans.landing.quarantine import FEEDS, document_quarantine
from gridtide.sinks.dated import DatePartitionedTable
from gridtide.workspace import Workspace
from tests.support import (
    HOUR,
    assert_same_rows,
    at,
    create_df,
    write_landed_file,
    to_sorted_tuples,
    run_sql,
    measure_shuffle,
)

# The last hour of Q1 and the first hours of Q2 and Q3, with quarter boundaries in local time.
WINTER = at("2025-03-31 20:00")
SPRING = at("2025-03-31 21:00")
SUMMER = at("2025-06-30 21:00")
QUARTERS = [date(2025, 1, 1), date(2025, 4, 1), date(2025, 7, 1)]


def write_consumption_input(input_dir, amount: str) -> None:
    write_landed_file(
        input_dir,
        "realtime_consumption",
        [(n, "M", ts, "", amount, ts) for n, ts in enumerate([WINTER, SPRING, SUMMER])],
    )


def test_quarantine_preserves_payloads_and_reports_counts_per_feed(
    spark, awkward_dir, tmp_path
):
    quarantined_keys = to_sorted_tuples(
        document_quarantine(spark, awkward_dir, tmp_path), "source_table", "fetch_id"
    )
    workspace = Workspace(spark, awkward_dir, tmp_path)
    payloads = {
        feed: dict(to_sorted_tuples(workspace.read(feed), "fetch_id", "payload"))
        for feed in FEEDS
    }
    assert to_sorted_tuples(
        workspace.table("quarantine").read(), "source_table", "fetch_id", "payload"
    ) == [
        (feed, fetch_id, payloads[feed][fetch_id])
        for feed, fetch_id in quarantined_keys
    ]
    assert to_sorted_tuples(workspace.table("reports/document_counts").read()) == [
        (feed, len(payloads[feed]), sum(table == feed for table, _ in quarantined_keys))
        for feed in sorted(FEEDS)
    ]


def test_every_stored_line_is_parsed_or_reported_as_skipped(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, awkward_dir, tmp_path)
    parsed_ids = to_sorted_tuples(
        stored_price_local_times(spark, awkward_dir, tmp_path), "line_id"
    )
    skipped_ids = to_sorted_tuples(
        workspace.table("reports/skipped_price_lines").read(), "line_id"
    )
    assert skipped_ids and sorted(parsed_ids + skipped_ids) == to_sorted_tuples(
        workspace.read("stored_price_lines"), "line_id"
    )


def test_reload_overwrites_only_requested_quarter(spark, tmp_path):
    write_consumption_input(tmp_path / "old", "1")
    write_consumption_input(tmp_path / "new", "2")
    realtime.realtime_consumption_load(spark, tmp_path / "old", tmp_path / "output")
    summary_df = realtime.realtime_consumption_load(
        spark, tmp_path / "new", tmp_path / "output", quarter=date(2025, 5, 17)
    )
    assert to_sorted_tuples(summary_df, "quarter_start", "hours", "total_mwh") == list(
        zip(QUARTERS, [1, 1, 1], [1.0, 2.0, 1.0])
    )


def test_failed_quarter_is_reported_without_blocking_others(
    spark, tmp_path, monkeypatch
):
    write_consumption_input(tmp_path / "old", "1")
    write_consumption_input(tmp_path / "new", "2")
    realtime.realtime_consumption_load(spark, tmp_path / "old", tmp_path / "output")

    original_clean = realtime.clean_consumption
    failing_col = F.when(F.col("ts") == SPRING, F.raise_error("bad block")).otherwise(
        F.col("consumption_mwh")
    )
    monkeypatch.setattr(
        realtime,
        "clean_consumption",
        lambda df: original_clean(df).withColumn("consumption_mwh", failing_col),
    )
    summary_df = realtime.realtime_consumption_load(
        spark, tmp_path / "new", tmp_path / "output"
    )

    assert to_sorted_tuples(summary_df, "quarter_start", "total_mwh") == list(
        zip(QUARTERS, [2.0, 1.0, 2.0])
    )
    report = Workspace(spark, tmp_path, tmp_path / "output").table(
        "reports/failed_realtime_consumption_quarters"
    )
    assert to_sorted_tuples(report.read()) == [(QUARTERS[1],)]


@pytest.mark.parametrize(
    "table, job, texts, amount",
    [
        (
            "realtime_consumption",
            realtime.realtime_consumption_load,
            2,
            "consumption_mwh",
        ),
        ("realtime_generation", realtime.realtime_generation_load, 5, "total"),
    ],
)
def test_truncated_file_is_reported_and_its_quarter_is_not_overwritten(
    spark, tmp_path, table, job, texts, amount
):
    def write_hourly_files(dir_name, value, timestamps):
        for ts in timestamps:
            write_landed_file(
                tmp_path / dir_name,
                table,
                [(int(ts.timestamp()), "M", ts, *[value] * texts, ts)],
            )

    write_hourly_files("old", "1", [WINTER, SPRING, SPRING + HOUR, SUMMER])
    job(spark, tmp_path / "old", tmp_path / "output")
    write_hourly_files("new files", "2", [SPRING])
    (corrupt_file,) = (tmp_path / "new files").glob("*/*.parquet")
    corrupt_file.write_bytes(
        corrupt_file.read_bytes()[: corrupt_file.stat().st_size // 2]
    )
    write_hourly_files("new files", "2", [WINTER, SPRING + HOUR, SUMMER])
    job(spark, tmp_path / "new files", tmp_path / "output")

    workspace = Workspace(spark, tmp_path, tmp_path / "output")
    assert [
        value
        for _, value in to_sorted_tuples(workspace.table(table).read(), "ts", amount)
    ] == [2, 1, 1, 2]
    assert to_sorted_tuples(
        workspace.table(f"reports/failed_{table}_quarters").read()
    ) == [(QUARTERS[1],)]
    assert to_sorted_tuples(
        workspace.table(f"reports/unreadable_{table}_files").read()
    ) == [(corrupt_file.as_uri(),)]


def test_upsert_is_independent_of_batching_order_replays_and_interruptions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    workspace = Workspace(spark, awkward_dir, tmp_path)
    rows = to_sorted_tuples(workspace.read("zone_prices"))
    random.Random(5).shuffle(rows)
    batch1_df, batch2_df, batch3_df = (
        create_df(spark, "zone_prices", rows[n::3]) for n in range(3)
    )
    current_prices = upsert_prices(workspace, batch3_df)
    rows_before_failure = to_sorted_tuples(current_prices.read())

    original_replace_cells = DatePartitionedTable.replace_cells

    def fail_on_current_prices(table, *args):
        if table.path == current_prices.path:
            raise InterruptedError
        return original_replace_cells(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "replace_cells", fail_on_current_prices)
        upsert_prices(workspace, batch1_df)
    assert to_sorted_tuples(current_prices.read()) == rows_before_failure

    for batch_df in (batch1_df, batch2_df, batch3_df):
        upsert_prices(workspace, batch_df)
    assert_same_rows(
        current_prices.read(), run_sql(awkward_dir, sql.PRICE_CORRECTION_UPSERT)
    )


def test_upsert_shuffles_batch_once_per_target_table(spark, tmp_path):
    write_landed_file(
        tmp_path,
        "zone_prices",
        [(n, "Z", WINTER + n * HOUR, float(n), SUMMER) for n in range(2000)],
    )
    workspace = Workspace(spark, tmp_path, tmp_path / "out")
    assert (
        0
        < measure_shuffle(
            spark, lambda: upsert_prices(workspace, workspace.read("zone_prices"))
        ).rows
        < 2.5 * 2000
    )
    assert workspace.table("current_prices").read().count() == 2000


def test_upsert_deduplicates_hot_key_before_shuffle(small_parts_spark, tmp_path):
    duplicate_rows = [(n % 3, "Z", WINTER, float(n % 3), SUMMER) for n in range(6000)]
    write_landed_file(
        tmp_path, "zone_prices", [*duplicate_rows, (3, "Z", SPRING, 9.0, SUMMER)]
    )
    workspace = Workspace(small_parts_spark, tmp_path, tmp_path / "out")
    assert (
        0
        < measure_shuffle(
            small_parts_spark,
            lambda: upsert_prices(workspace, workspace.read("zone_prices")),
        ).rows
        < 100
    )
    assert to_sorted_tuples(workspace.table("current_prices").read()) == [
        ("Z", WINTER, 2.0, 0.0, True, 3, SUMMER),
        ("Z", SPRING, 9.0, 9.0, False, 1, SUMMER),
    ]
