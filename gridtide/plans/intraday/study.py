"""End-to-end job for the day-ahead and intraday market study."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtide.cluster import checkpoint, run_concurrently
from gridtide.operators.selection import between
from gridtide.plans.intraday import day_ahead
from gridtide.plans.intraday.spreads import (
    join_auction_and_intraday,
    spread_profile,
    summarize_spreads,
)
from gridtide.sources.intraday import delivery_start
from gridtide.workspace import Workspace


def count_invalid_contract_names(contracts: DataFrame) -> DataFrame:
    """Count rows per market and contract name for names that do not parse to a delivery hour."""
    return (
        contracts.filter(delivery_start("contract_name").isNull())
        .groupBy("market_code", "contract_name")
        .count()
    )


def intraday_market_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write the hourly spreads, price profiles, histograms and the bid guide; return each market's spread summary.

    ``start`` and ``end`` restrict the study to a time range, such as one year.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    contracts = workspace.read("intraday_contracts")
    prices = checkpoint(
        day_ahead.auction_prices(
            between(workspace.read("day_ahead_prices"), start, end)
        )
    )
    spreads, _ = run_concurrently(
        spark,
        lambda: workspace.table("intraday_spread_hours").replace(
            join_auction_and_intraday(prices, contracts)
        ),
        lambda: workspace.report_problems(
            "undecodable_contract_names", count_invalid_contract_names(contracts)
        ),
    )
    workspace.publish(
        hourly_bid_guide=lambda: day_ahead.build_bid_guide(prices),
        day_ahead_histogram=lambda: day_ahead.market_histogram(prices, "price"),
        intraday_spread_histogram=lambda: day_ahead.market_histogram(spreads, "spread"),
        intraday_spread_profile=lambda: spread_profile(spreads),
        day_ahead_hourly_profile=lambda: day_ahead.hourly_profile(prices),
        day_ahead_monthly_profile=lambda: day_ahead.monthly_profile(prices),
        seasonal_hour_profile=lambda: day_ahead.seasonal_profile(prices),
    )
    return summarize_spreads(spreads)
