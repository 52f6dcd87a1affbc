"""Hourly reconciliation of the three zone price feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint, run_concurrently
from gridtide.functions.aggregates import mean_where
from gridtide.functions.clock import calendar_columns, hour_start
from gridtide.plans.dashboard.market_prices import zone_price_rows
from gridtide.plans.dashboard.price_history import (
    PRICE,
    read_price_chunks,
    read_stored_prices,
    unite_prices,
)
from gridtide.plans.ingest import ingest
from gridtide.plans.landing.corrections import current_prices, filter_valid_prices
from gridtide.sources.market_xml import document_points, parse_price_documents
from gridtide.sources.series import series_readings
from gridtide.workspace import Workspace

FEEDS = ("history", "document", "reading")

# Feeds round to cents differently, so price differences up to this many EUR/MWh are not mismatches.
TOLERANCE = 0.01


def compare_hourly_prices(
    history: DataFrame, documents: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute each feed's mean price per zone and UTC hour.

    ``gap`` is the highest mean minus the lowest, or null if fewer than two feeds have a price.
    """
    feeds = zip(FEEDS, (history, documents, readings))
    prices = (
        df.select("zone_code", "ts", PRICE, F.lit(feed).alias("feed"))
        for feed, df in feeds
    )
    price_cols = [f"{feed}_price" for feed in FEEDS]
    is_comparable = F.size(F.array_compact(F.array(*price_cols))) > 1
    return (
        reduce(DataFrame.union, prices)
        .groupBy("zone_code", hour_start("ts").alias("ts"))
        .agg(
            *(
                mean_where(F.col("feed") == feed, PRICE).alias(name)
                for feed, name in zip(FEEDS, price_cols)
            )
        )
        .withColumn(
            "gap",
            F.when(
                is_comparable,
                F.bround(F.greatest(*price_cols) - F.least(*price_cols), 6),
            ),
        )
    )


def summarize_daily_mismatches(
    hours: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count per-feed, compared and mismatched hours by zone and UTC date, and find the largest mismatch."""
    is_mismatch = F.col("gap") > tolerance
    return hours.groupBy("zone_code", *calendar_columns("date")).agg(
        *(F.count(f"{feed}_price").alias(f"{feed}_hours") for feed in FEEDS),
        F.count("gap").alias("compared_hours"),
        F.count_if(is_mismatch).alias("mismatched_hours"),
        F.max("gap").alias("max_gap"),
        F.min_by("ts", F.when(is_mismatch, F.struct(-F.col("gap"), "ts"))).alias(
            "worst_ts"
        ),
    )


def price_feed_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Reconcile the price history, price XML and corrected readings, and write the mismatched hours."""
    workspace = Workspace(spark, input_dir, output_dir)
    documents = parse_price_documents(workspace.read("price_documents"))
    fetched_prices, points = run_concurrently(
        spark,
        lambda: ingest(
            workspace,
            "series_chunks",
            read_price_chunks(spark, input_dir),
            series_readings,
        ),
        lambda: ingest(workspace, "price_documents", documents, document_points),
    )
    document_prices = checkpoint(
        zone_price_rows(points).select("zone_code", "ts", PRICE, "currency")
    )
    is_eur = F.col("currency") == "EUR"
    history = unite_prices(read_stored_prices(spark, input_dir), fetched_prices)
    readings = current_prices(filter_valid_prices(workspace.read("zone_prices")))
    hours = checkpoint(
        compare_hourly_prices(history, document_prices.filter(is_eur), readings)
    )
    run_concurrently(
        spark,
        lambda: workspace.table("mismatched_price_hours").replace(
            hours.filter(F.col("gap") > tolerance)
        ),
        lambda: workspace.report_problems(
            "prices_in_other_currencies", document_prices.filter(~is_eur)
        ),
    )
    return summarize_daily_mismatches(hours, tolerance)
