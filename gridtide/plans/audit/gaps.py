"""Detect missing hours in the feeds. Gaps shift row-based lags, and joins drop hours missing from either side."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint
from gridtide.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    date_of,
    day_start,
    hour_start,
)
from gridtide.functions.numbers import is_finite
from gridtide.operators.joins import join_group_aggregates
from gridtide.operators.ordered import with_row_window_columns
from gridtide.plans.intraday.spreads import select_valid_quotes
from gridtide.plans.landing.realtime import clean_consumption, clean_generation
from gridtide.plans.landing.weather import archive_hours, parse_archive
from gridtide.sources.landed import read_landed
from gridtide.sources.series import FILTER_CODES, parse_chunks, series_readings

_AREA = ["feed", "area_code"]


def find_gaps(coverage: DataFrame) -> DataFrame:
    """Find intervals of missing hours between each area's first hour and its feed's latest hour in any area.

    ``coverage`` holds the ``feed``, ``area_code`` and timestamp ``ts`` of every valid value. A gap is
    flagged ``is_open`` if the area has no later data. Individual missing hours are never materialized.
    """
    intervals = checkpoint(_find_covered_intervals(coverage))
    feed_ends = checkpoint(
        intervals.groupBy("feed").agg(_next_hour(F.max("last_ts")).alias("ts"))
    )
    # Add a sentinel row per area just past the end of its feed so open gaps need no special handling.
    sentinels = join_group_aggregates(
        intervals.select(*_AREA).distinct(), feed_ends, ["feed"], "area_code"
    )
    boundaries = intervals.withColumn("is_open", F.lit(False))
    boundaries = boundaries.unionByName(
        sentinels.withColumn("is_open", F.lit(True)), allowMissingColumns=True
    )
    gaps = with_row_window_columns(
        boundaries,
        _AREA,
        1,
        lambda w: {"gap_start": _next_hour(F.lag("last_ts").over(w))},
    )
    missing_hours = F.floor(
        (F.unix_seconds("ts") - F.unix_seconds("gap_start")) / HOUR_SECONDS
    )
    return gaps.filter(missing_hours > 0).select(
        *_AREA,
        "gap_start",
        F.col("ts").alias("gap_end"),
        missing_hours.alias("missing_hours"),
        "is_open",
    )


def read_covered_instants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``feed``, ``area_code`` and ``ts`` of every value that is valid input for the studies and models."""

    def read_table(table: str) -> DataFrame:
        return read_landed(spark, input_dir, table)

    market_feeds = {
        "day_ahead_prices": read_table("day_ahead_prices").filter(is_finite("price")),
        "intraday_contracts": select_valid_quotes(read_table("intraday_contracts")),
        "realtime_generation": clean_generation(
            read_table("realtime_generation")
        ).dropna(subset=["re_share"]),
        "realtime_consumption": clean_consumption(
            read_table("realtime_consumption")
        ).dropna(subset=["consumption_mwh"]),
        "weather_archive": archive_hours(
            parse_archive(read_table("weather_documents"))
        ).dropna(),
    }
    chunks = read_table("series_chunks").filter(
        F.col("filter_code").isin(list(FILTER_CODES.values()))
    )
    feeds = [
        read_table("zone_prices")
        .filter(is_finite("price_eur_mwh"))
        .select(F.lit("zone_prices"), "zone_code", "ts"),
        series_readings(parse_chunks(chunks)).select(
            F.concat(F.lit("series_"), "filter_code"), "zone_code", "ts"
        ),
        *(
            df.select(F.lit(feed), "market_code", "ts")
            for feed, df in market_feeds.items()
        ),
    ]
    return reduce(DataFrame.union, feeds).toDF(*_AREA, "ts")


def feed_gap_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report every interval of missing hours in the study and model inputs, including feeds that have stopped."""
    return find_gaps(read_covered_instants(spark, input_dir))


def _find_covered_intervals(coverage: DataFrame) -> DataFrame:
    """Find intervals of consecutive hours with data within each UTC day, from ``ts`` to ``last_ts`` inclusive."""
    offsets = range(0, DAY_SECONDS, HOUR_SECONDS)
    seconds_since_midnight = F.pmod(F.unix_seconds(hour_start("ts")), DAY_SECONDS)
    # One flag per hour reduces each day to one row map-side; collecting the hours would sort all rows first.
    daily_flags = (
        coverage.select(
            *_AREA, date_of("ts").alias("date"), seconds_since_midnight.alias("offset")
        )
        .groupBy(*_AREA, "date")
        .agg(
            *(
                F.bool_or(F.col("offset") == offset).alias(f"has_{offset}")
                for offset in offsets
            )
        )
    )

    def has_data(offset: int) -> Column:
        return F.col(f"has_{offset}") if offset in offsets else F.lit(False)

    def find_boundary_offsets(step: int) -> Column:
        return F.array_compact(
            F.array(
                *(
                    F.when(has_data(offset) & ~has_data(offset + step), offset)
                    for offset in offsets
                )
            )
        )

    def to_timestamp(offset_col: str) -> Column:
        return F.timestamp_seconds(
            F.unix_seconds(day_start("date")) + F.col(offset_col)
        )

    starts = find_boundary_offsets(-HOUR_SECONDS)
    ends = find_boundary_offsets(HOUR_SECONDS)
    intervals = daily_flags.select(
        *_AREA, "date", F.inline(F.arrays_zip(starts, ends)).alias("first", "last")
    )
    return intervals.select(
        *_AREA, to_timestamp("first").alias("ts"), to_timestamp("last").alias("last_ts")
    )


def _next_hour(ts: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts) + HOUR_SECONDS)
