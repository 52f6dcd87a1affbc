"""Streaming hourly and daily price aggregates. The tables store sums so batches can be merged incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import run_concurrently
from gridtide.functions.clock import HOUR_SECONDS, calendar_columns
from gridtide.functions.market import is_negative
from gridtide.functions.numbers import finite_or_null
from gridtide.plans.zones.hourly import READING, filter_priced_readings
from gridtide.sinks.dated import DatePartitionedTable
from gridtide.sources.landed import SCHEMAS
from gridtide.streaming.runner import StreamConfig, read_stream, run_stream
from gridtide.workspace import Workspace

# A reading is late if it arrives more than this many hours after its delivery time.
LATE_AFTER_HOURS = 48

HOURLY_SCHEMA = "zone_code string, ts timestamp, readings bigint, avg_price double, price_sum double"
DAILY_SCHEMA = (
    "zone_code string, date date, readings bigint, negative_readings bigint, late_rows bigint, avg_price double, "
    "min_price double, max_price double, price_sum double"
)


def update_hourly_means(
    table: DatePartitionedTable, readings: DataFrame, batch_id: int
) -> None:
    """Merge a batch of readings into a table of hourly means."""
    updates = (
        filter_priced_readings(readings)
        .withColumnRenamed(READING, "price_sum")
        .withColumn("readings", F.lit(1))
    )
    table.upsert(updates, _aggregate_hourly, batch_id)


def apply_hourly(workspace: Workspace, readings: DataFrame, batch_id: int) -> None:
    """Merge a batch into ``hourly_zone_means``."""
    update_hourly_means(_hourly_table(workspace), readings, batch_id)


def apply_daily(workspace: Workspace, readings: DataFrame, batch_id: int) -> None:
    """Merge a batch into ``daily_zone_summary`` and append its late rows to ``late_zone_prices``.

    Lateness depends only on a row's ``ts`` and ``fetched_at``, so it is independent of batch boundaries.
    """
    is_late = (
        F.unix_micros("fetched_at") - F.unix_micros("ts")
        > LATE_AFTER_HOURS * HOUR_SECONDS * 1_000_000
    )
    price = F.when(~is_late, finite_or_null(READING))
    updates = readings.select(
        "zone_code",
        *calendar_columns("date"),
        price.isNotNull().cast("long").alias("readings"),
        is_negative(price).eqNullSafe(True).cast("long").alias("negative_readings"),
        is_late.cast("long").alias("late_rows"),
        *(price.alias(name) for name in ("min_price", "max_price", "price_sum")),
    )
    run_concurrently(
        workspace.spark,
        lambda: _daily_table(workspace).upsert(updates, _aggregate_daily, batch_id),
        lambda: workspace.table("late_zone_prices", SCHEMAS["zone_prices"]).append(
            readings.filter(is_late), batch_id
        ),
    )


def stream_hourly_zone_mean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Update each zone's hourly mean price as readings arrive, including all late-arriving data."""
    workspace = Workspace(spark, input_dir, output_dir)
    run_stream(
        workspace,
        "hourly_zone_means",
        read_stream(workspace, "zone_prices", pace),
        apply_hourly,
        pace,
    )
    return _hourly_table(workspace).read().drop("price_sum")


def stream_daily_zone_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Update each zone's daily price summary and quarantine readings that arrive more than two days late."""
    workspace = Workspace(spark, input_dir, output_dir)
    run_stream(
        workspace,
        "daily_zone_summary",
        read_stream(workspace, "zone_prices", pace),
        apply_daily,
        pace,
    )
    return _daily_table(workspace).read().drop("price_sum")


def _hourly_table(workspace: Workspace) -> DatePartitionedTable:
    return workspace.dated_table("hourly_zone_means", HOURLY_SCHEMA, "zone_code")


def _daily_table(workspace: Workspace) -> DatePartitionedTable:
    return workspace.dated_table(
        "daily_zone_summary", DAILY_SCHEMA, "zone_code", F.col("date")
    )


def _aggregate_hourly(hours: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("readings", "price_sum")]
    return _with_avg_price(hours.groupBy("zone_code", "ts").agg(*sums))


def _aggregate_daily(rows: DataFrame) -> DataFrame:
    by_zone_date = rows.groupBy("zone_code", "date")
    sums = [
        F.sum(name).alias(name)
        for name in ("readings", "negative_readings", "late_rows", "price_sum")
    ]
    return _with_avg_price(
        by_zone_date.agg(
            *sums,
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def _with_avg_price(aggregates: DataFrame) -> DataFrame:
    return aggregates.withColumn("avg_price", F.try_divide("price_sum", "readings"))
