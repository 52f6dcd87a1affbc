"""Hourly historical weather and next-day forecasts per market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.clock import MARKET_TIME, calendar_columns, date_of
from gridtide.operators.selection import ENTRY_ARRIVAL_ORDER, first_per_key
from gridtide.plans.ingest import ingest
from gridtide.sources.documents import get_latest_valid_documents
from gridtide.sources.landed import read_landed
from gridtide.sources.weather import (
    WEATHER_VARIABLES,
    parse_weather_documents,
    weather_entries,
)
from gridtide.workspace import Workspace


def parse_archive(documents: DataFrame) -> DataFrame:
    """Select and parse the historical weather documents."""
    return parse_weather_documents(documents.filter(F.col("request_kind") == "archive"))


def archive_hours(parsed: DataFrame) -> DataFrame:
    """Deduplicate by market and hour, keeping the first entry received even if it has null readings."""
    return _deduplicate_hours(weather_entries(parsed))


def next_day_hours(documents: DataFrame) -> DataFrame:
    """Return each market's latest valid hourly forecast, filtered to the local day after it was fetched."""
    return _select_next_day_hours(
        get_latest_valid_documents(_parse_forecasts(documents), ["market_code"])
    )


def historical_next_day_hours(documents: DataFrame) -> DataFrame:
    """Return ``next_day_hours`` as of the end of each local day on which a market's forecast was fetched."""
    forecasts = _parse_forecasts(documents).withColumn(
        "fetch_date", date_of("fetched_at", MARKET_TIME)
    )
    return _select_next_day_hours(
        get_latest_valid_documents(forecasts, ["market_code", "fetch_date"])
    )


def weather_archive_hours(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse archived weather JSON into one row per market and hour, and report unreadable documents."""
    workspace = Workspace(spark, input_dir, output_dir)
    return ingest(
        workspace,
        "weather_documents",
        parse_archive(workspace.read("weather_documents")),
        archive_hours,
    )


def weather_next_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the next-day hours from each market's latest valid weather forecast."""
    return next_day_hours(read_landed(spark, input_dir, "weather_documents"))


def _parse_forecasts(documents: DataFrame) -> DataFrame:
    return parse_weather_documents(
        documents.filter(F.col("request_kind") == "forecast")
    )


def _select_next_day_hours(forecasts: DataFrame) -> DataFrame:
    next_day = F.date_add(date_of("fetched_at", MARKET_TIME), 1)
    return _deduplicate_hours(
        weather_entries(forecasts).filter(date_of("ts", MARKET_TIME) == next_day)
    )


def _deduplicate_hours(entries: DataFrame) -> DataFrame:
    hourly = first_per_key(
        entries, ["market_code", "ts"], ENTRY_ARRIVAL_ORDER, WEATHER_VARIABLES
    )
    return hourly.select(
        "market_code",
        "ts",
        *calendar_columns("hour", "month", zone=MARKET_TIME),
        *WEATHER_VARIABLES
    )
