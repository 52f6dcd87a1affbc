"""Hourly price, wind, solar and consumption table used by the fundamentals study and the price forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.clock import calendar_columns
from gridtide.functions.market import is_negative
from gridtide.operators.selection import ENTRY_ARRIVAL_ORDER
from gridtide.sources.landed import read_landed
from gridtide.sources.series import (
    FILTER_CODES,
    select_latest_chunks,
    parse_chunks,
    series_readings,
)

STUDY_WEEKS = 52


def join_fundamentals(chunks: DataFrame, weeks: int = STUDY_WEEKS) -> DataFrame:
    """Pivot the latest ``weeks`` chunks of each series into columns, keeping timestamps that have all four series.

    A single aggregation deduplicates (keeping the first arrival) and pivots; joins would need a shuffle per series.
    """
    readings = series_readings(
        parse_chunks(select_latest_chunks(chunks, list(FILTER_CODES), weeks))
    )
    reading_by_arrival = F.struct(*ENTRY_ARRIVAL_ORDER, "reading")
    first_values = [
        F.min(F.when(F.col("filter_code") == code, reading_by_arrival))[
            "reading"
        ].alias(series)
        for series, code in FILTER_CODES.items()
    ]
    return (
        readings.groupBy("zone_code", "ts")
        .agg(*first_values)
        .dropna(subset=list(FILTER_CODES))
        .select(
            "*",
            F.expr("wind + solar - consumption").alias("net_surplus"),
            *calendar_columns("hour", "month"),
            is_negative("price").alias("negative_price"),
        )
    )


def fundamentals_hourly(
    spark: SparkSession, input_dir: str, weeks: int = STUDY_WEEKS
) -> DataFrame:
    """Join the last ``weeks`` weeks of price, wind, solar and consumption by hour and derive the net surplus."""
    return join_fundamentals(read_landed(spark, input_dir, "series_chunks"), weeks)
