"""Hourly zone prices and features over time-based windows, whose duration is unaffected by gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.clock import hour_start
from gridtide.functions.numbers import round_float_noise, is_finite, percent_change
from gridtide.operators.frames import hours_earlier, last_hours
from gridtide.operators.grids import build_hour_spine
from gridtide.operators.ordered import with_time_window_columns
from gridtide.operators.price_features import HOURS_PER_DAY, LAGS, HOURS_PER_WEEK
from gridtide.sources.landed import read_landed

READING = "price_eur_mwh"


def filter_priced_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a finite price, with ``ts`` truncated to the UTC hour."""
    return readings.filter(is_finite(READING)).select(
        "zone_code", hour_start("ts").alias("ts"), READING
    )


def hourly_prices(readings: DataFrame) -> DataFrame:
    """Compute ``price`` per zone and UTC hour as the mean of the finite readings, including duplicates."""
    return (
        filter_priced_readings(readings)
        .groupBy("zone_code", "ts")
        .agg(round_float_noise(F.avg(READING)).alias("price"))
    )


def read_hourly_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the landed zone prices and aggregate them by hour."""
    return hourly_prices(read_landed(spark, input_dir, "zone_prices"))


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Return the reading count and mean price for every hour of each zone's history; empty hours have a null price."""
    return (
        filter_priced_readings(readings)
        .unionByName(
            build_hour_spine(readings, ["zone_code"]), allowMissingColumns=True
        )
        .groupBy("zone_code", "ts")
        .agg(F.count(READING).alias("readings"), F.avg(READING).alias(READING))
    )


def with_rolling_by_time(hourly: DataFrame) -> DataFrame:
    """Add rolling counts and means over 24- and 168-hour windows, and the 24-hour standard deviation."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        day_frame = last_hours(window, HOURS_PER_DAY)
        week_frame = last_hours(window, HOURS_PER_WEEK)
        return {
            "hours_24h": day_frame.count("price"),
            "hours_7d": week_frame.count("price"),
            "price_ma24h": day_frame.mean("price"),
            "price_ma7d": week_frame.mean("price"),
            "price_std24h": day_frame.deviation("price"),
        }

    return with_time_window_columns(
        hourly, ["zone_code"], HOURS_PER_WEEK, build_rolling_columns
    )


def with_lags_by_time(hourly: DataFrame) -> DataFrame:
    """Add exact 24-, 48- and 168-hour price lags and the hourly return, with nulls where the earlier hour is missing."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lag_columns = {
            f"price_lag{hours}": hours_earlier("price", window, hours) for hours in LAGS
        }
        return {
            **lag_columns,
            "price_return_pct": percent_change(
                "price", hours_earlier("price", window, 1)
            ),
        }

    return with_time_window_columns(hourly, ["zone_code"], max(LAGS), build_lag_columns)


def zone_hourly_resample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample 15-, 30- and 60-minute prices to a continuous hourly grid per zone."""
    return resample_hourly(read_landed(spark, input_dir, "zone_prices"))


def rolling_features_by_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute time-based 24-hour and 7-day rolling means and 24-hour volatility per zone and hour."""
    return with_rolling_by_time(read_hourly_prices(spark, input_dir))


def lag_features_by_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute price lags of exactly one day, two days and one week per zone and hour."""
    return with_lags_by_time(read_hourly_prices(spark, input_dir))
