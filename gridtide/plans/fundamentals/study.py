"""End-to-end job for the market fundamentals study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.aggregates import correlation, price_statistics
from gridtide.plans.fundamentals import reports
from gridtide.plans.fundamentals.backtest import (
    ValleyStrategy,
    score_trades,
    compute_valley_trades,
    with_cumulative_pnl,
)
from gridtide.plans.fundamentals.hourly import STUDY_WEEKS, join_fundamentals
from gridtide.workspace import Workspace


def summarize_key_metrics(hourly: DataFrame, backtest_summary: DataFrame) -> DataFrame:
    """Summarize negative-price hours, price correlation with each fundamental, and backtest PnL per zone."""
    price_metrics = hourly.groupBy("zone_code").agg(
        *price_statistics("price", "hours", "negative_hours", "negative_pct"),
        correlation("wind", "price").alias("wind_corr"),
        correlation("solar", "price").alias("solar_corr"),
        correlation("consumption", "price").alias("consumption_corr"),
        correlation("net_surplus", "price").alias("surplus_corr"),
    )
    trade_metrics = backtest_summary.select(
        "zone_code", F.col("days").alias("trade_days"), "total_pnl"
    )
    return price_metrics.join(trade_metrics, "zone_code", "left").fillna(
        {"trade_days": 0, "total_pnl": 0.0}
    )


def fundamentals_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weeks: int = STUDY_WEEKS,
    strategy: ValleyStrategy = ValleyStrategy(),
) -> DataFrame:
    """Write the hourly fundamentals table, its reports and the backtest results; return key metrics per zone."""
    workspace = Workspace(spark, input_dir, output_dir)
    hourly = workspace.table("fundamentals_hourly").replace(
        join_fundamentals(workspace.read("series_chunks"), weeks)
    )
    trades = compute_valley_trades(hourly, strategy)
    published = workspace.publish(
        solar_valley_backtest=lambda: with_cumulative_pnl(trades),
        solar_valley_summary=lambda: score_trades(trades),
        monthly_negative_prices=lambda: reports.negative_prices_by_month(hourly),
        hourly_price_profile=lambda: reports.prices_by_hour(hourly),
        fundamentals_correlation=lambda: reports.variable_correlations(hourly),
        lowest_price_hours=lambda: reports.cheapest_hours(hourly),
        month_hour_heatmap=lambda: reports.prices_by_month_and_hour(hourly),
    )
    return summarize_key_metrics(hourly, published["solar_valley_summary"])
