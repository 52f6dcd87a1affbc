"""Zone price summaries and dashboard export. ``now`` defaults to the latest fetch time, not the system clock."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.aggregates import peak_offpeak_means, price_statistics
from gridtide.functions.clock import (
    BERLIN,
    calendar_columns,
    date_of,
    hours_in_day,
    is_peak,
)
from gridtide.functions.market import GasPlant, is_spike
from gridtide.functions.numbers import is_finite
from gridtide.operators.joins import join_group_aggregates
from gridtide.operators.quantiles import QUARTILES, RANK_ERROR, approx_quantiles
from gridtide.operators.selection import get_fetch_time_range, between
from gridtide.plans.zones.hourly import READING, read_hourly_prices
from gridtide.sources.landed import read_landed
from gridtide.workspace import Workspace


def summarize_local_days(hourly: DataFrame, zone: str = BERLIN) -> DataFrame:
    """Compute price statistics per zone and local date; ``day_hours`` is 23 or 25 on DST transition days."""
    return (
        hourly.withColumn("local_date", date_of("ts", zone))
        .groupBy("zone_code", "local_date")
        .agg(
            F.count("*").alias("hours"),
            hours_in_day("local_date", zone).alias("day_hours"),
            *price_statistics(
                "price", "avg_price", "min_price", "max_price", "negative_hours"
            ),
            *peak_offpeak_means("price", is_peak("ts", zone)),
        )
    )


def monthly_margins(hourly: DataFrame, plant: GasPlant = GasPlant()) -> DataFrame:
    """Compute the mean price, negative and spike hour counts, and plant margins per zone, year and month."""
    spread = plant.spark_spread("price")
    return hourly.groupBy("zone_code", *calendar_columns("year", "month")).agg(
        *price_statistics("price", "hours", "avg_price", "negative_hours"),
        F.count_if(is_spike("price")).alias("spike_hours"),
        F.avg(spread).alias("avg_spark_spread"),
        F.count_if(spread > 0).alias("profitable_hours"),
    )


def local_day_summary(
    spark: SparkSession, input_dir: str, zone: str = BERLIN
) -> DataFrame:
    """Summarize prices by the local trading day instead of the UTC day."""
    return summarize_local_days(read_hourly_prices(spark, input_dir), zone)


def zone_monthly_margins(
    spark: SparkSession, input_dir: str, plant: GasPlant = GasPlant()
) -> DataFrame:
    """Report per zone and month how often a gas plant would be profitable, and how often prices go negative or spike."""
    return monthly_margins(read_hourly_prices(spark, input_dir), plant)


def zone_last_24_hours(
    spark: SparkSession, input_dir: str, now: datetime | None = None
) -> DataFrame:
    """Summarize each zone's readings from 24 hours before ``now`` onwards, including prices for future hours."""
    readings = read_landed(spark, input_dir, "zone_prices")
    recent_df = between(
        readings, (now or get_fetch_time_range(readings)[1]) - timedelta(hours=24)
    ).filter(is_finite(READING))
    statistics = price_statistics(
        READING, "readings", "avg_price", "min_price", "max_price"
    )
    return recent_df.groupBy("zone_code").agg(*statistics)


def zone_price_quartiles_approx(
    spark: SparkSession, input_dir: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Summarize each zone's raw readings in one pass, with approximate quartiles (0.1% rank error by default)."""
    priced_df = read_landed(spark, input_dir, "zone_prices").filter(is_finite(READING))
    return priced_df.groupBy("zone_code").agg(
        *price_statistics(READING, "readings", "avg_price", "min_price"),
        *approx_quantiles(READING, QUARTILES, rank_error),
        *price_statistics(READING, "max_price"),
    )


def trailing_90_day_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    days: int = 90,
    now: datetime | None = None,
) -> DataFrame:
    """Export the last ``days`` days of readings as CSV, sorted by time and zone, and read them back."""
    workspace = Workspace(spark, input_dir, output_dir)
    readings = workspace.read("zone_prices")
    end = (
        (now or get_fetch_time_range(readings)[1])
        .astimezone(timezone.utc)
        .replace(minute=0, second=0, microsecond=0)
    )
    recent_df = between(readings, end - timedelta(days=days), end)
    enriched_df = join_group_aggregates(
        recent_df, workspace.read("bidding_zones"), ["zone_code"], "row_id", "left"
    )
    # Including row_id in the sort key spreads a heavily duplicated timestamp across tasks, avoiding skew.
    export_df = enriched_df.select(
        "row_id", "zone_code", "zone_name", "ts", READING
    ).orderBy("ts", "zone_code", "row_id")
    return workspace.export("trailing_prices").replace(export_df)
