"""Sanity checks for individual feeds: the latest price chunk, stored CSV lines and contract names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint
from gridtide.functions.aggregates import price_statistics, time_range
from gridtide.functions.clock import (
    BERLIN,
    MARKET_TIME,
    format_timestamp,
    hour_of,
    hour_start,
)
from gridtide.functions.market import is_negative
from gridtide.sources.documents import get_latest_valid_documents
from gridtide.sources.intraday import delivery_start
from gridtide.sources.landed import read_landed
from gridtide.sources.series import (
    select_latest_chunks,
    pair_columns,
    parse_chunks,
    series_readings,
)
from gridtide.sources.stored_prices import TIME_PATTERN, parse_lines, stored_prices
from gridtide.workspace import Workspace


def latest_price_chunk(chunks: DataFrame) -> DataFrame:
    """Return the last valid fetch of each zone's latest price chunk, without falling back to older chunks."""
    return get_latest_valid_documents(
        parse_chunks(select_latest_chunks(chunks, ["price"], 1)),
        ["zone_code", "filter_code", "chunk_ms"],
    )


def with_local_times(prices: DataFrame, zone: str = BERLIN) -> DataFrame:
    """Add ``hour_ts`` (``ts`` truncated to the UTC hour), plus ``local_time`` and ``local_hour`` in ``zone``."""
    return prices.withColumns(
        {
            "hour_ts": hour_start("ts"),
            "local_time": format_timestamp("ts", TIME_PATTERN, zone),
            "local_hour": hour_of("ts", zone),
        }
    )


def decode_contracts(contracts: DataFrame) -> DataFrame:
    """Deduplicate rows and parse each contract name into a delivery ``ts``, local ``hour`` and ``is_valid`` flag."""
    input_cols = ["row_id", "market_code", "contract_name", "weighted_avg_price"]
    return (
        contracts.select(*input_cols)
        .distinct()
        .withColumn("ts", delivery_start("contract_name"))
        .select(
            *input_cols,
            F.col("ts").isNotNull().alias("is_valid"),
            "ts",
            hour_of("ts", MARKET_TIME).alias("hour")
        )
    )


def latest_chunk_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each zone's latest week of prices: hour count, price and time ranges, and negative-price hours."""
    latest = latest_price_chunk(read_landed(spark, input_dir, "series_chunks"))
    return (
        latest.withColumn("entry", F.explode_outer("entries"))
        .select("zone_code", "chunk_ms", *pair_columns("entry"))
        .withColumn("ts", F.when(F.col("reading").isNotNull(), F.col("ts")))
        .groupBy("zone_code", "chunk_ms")
        .agg(
            *price_statistics(
                "reading", "hours", "negative_hours", "min_price", "max_price"
            ),
            *time_range()
        )
    )


def latest_chunk_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each zone's latest week of prices, with negative prices flagged for charting."""
    readings = series_readings(
        latest_price_chunk(read_landed(spark, input_dir, "series_chunks"))
    )
    price = F.col("reading")
    return readings.select(
        "zone_code",
        "ts",
        price.alias("price_eur_mwh"),
        is_negative(price).alias("negative_price"),
    )


def stored_price_local_times(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    zone: str = BERLIN,
) -> DataFrame:
    """Parse stored CSV price lines, add local times (Berlin by default) and report skipped invalid lines."""
    workspace = Workspace(spark, input_dir, output_dir)
    lines = checkpoint(parse_lines(workspace.read("stored_price_lines")))
    workspace.report_problems(
        "skipped_price_lines", lines.filter("NOT is_valid").drop("fields", "is_valid")
    )
    return with_local_times(stored_prices(lines), zone).select(
        "line_id",
        "zone_code",
        "ts",
        "hour_ts",
        "local_time",
        "local_hour",
        "price_eur_mwh",
    )


def intraday_contract_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode intraday contract names into delivery hours and flag invalid names."""
    return decode_contracts(read_landed(spark, input_dir, "intraday_contracts"))
