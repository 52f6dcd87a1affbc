"""A backtest of buying one MWh in the midday solar valley and selling it in the evening peak."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.aggregates import percent_where, sum_where
from gridtide.functions.clock import calendar_columns, hour_start
from gridtide.functions.numbers import round_float_noise
from gridtide.operators.ordered import with_running_totals
from gridtide.plans.fundamentals.hourly import fundamentals_hourly


@dataclass(frozen=True)
class ValleyStrategy:
    """Strategy parameters: buy and sell hours (UTC), and per-trade commission and minimum spread (EUR/MWh)."""

    buy_hour: int = 11
    sell_hour: int = 17
    commission: float = 0.5
    min_spread: float = 10.0


def compute_valley_trades(
    hourly: DataFrame, strategy: ValleyStrategy = ValleyStrategy()
) -> DataFrame:
    """Compute PnL for dates with both prices, flagged ``executed`` if the absolute spread exceeds ``min_spread``."""

    def price_at_hour(hour: int) -> Column:
        return F.max(F.when(F.col("hour") == hour, F.col("price")))

    pnl = F.col("daily_pnl")
    return (
        hourly.filter(
            F.col("hour").isin(strategy.buy_hour, strategy.sell_hour)
            & (F.col("ts") == hour_start("ts"))
        )
        .groupBy("zone_code", *calendar_columns("date"))
        .agg(
            price_at_hour(strategy.buy_hour).alias("buy_price"),
            price_at_hour(strategy.sell_hour).alias("sell_price"),
        )
        .dropna(subset=["buy_price", "sell_price"])
        .withColumn(
            "daily_pnl", round_float_noise(F.col("sell_price") - F.col("buy_price"))
        )
        .withColumns(
            {
                "real_pnl": pnl - 2 * strategy.commission,
                "executed": F.abs(pnl) > strategy.min_spread,
            }
        )
    )


def with_cumulative_pnl(trades: DataFrame) -> DataFrame:
    """Add ``cum_pnl``, the running total of gross PnL per zone, including trades that were not executed."""
    return with_running_totals(
        trades, ["zone_code"], {"cum_pnl": "daily_pnl"}, ts="date"
    ).select(
        "zone_code",
        "date",
        "buy_price",
        "sell_price",
        "daily_pnl",
        "cum_pnl",
        "real_pnl",
        "executed",
    )


def score_trades(trades: DataFrame) -> DataFrame:
    """Aggregate each zone's wins, losses and gross PnL over all dates, plus net PnL over executed trades."""
    pnl = F.col("daily_pnl")
    return trades.groupBy("zone_code").agg(
        F.count("*").alias("days"),
        F.count_if(pnl > 0).alias("winning_days"),
        F.count_if(pnl < 0).alias("losing_days"),
        percent_where(pnl > 0).alias("win_pct"),
        F.sum(pnl).alias("total_pnl"),
        F.max(pnl).alias("best_pnl"),
        F.min(pnl).alias("worst_pnl"),
        F.count_if("executed").alias("trades"),
        sum_where(F.col("executed"), "real_pnl").alias("realistic_pnl"),
    )


def solar_valley_backtest(
    spark: SparkSession, input_dir: str, strategy: ValleyStrategy = ValleyStrategy()
) -> DataFrame:
    """Backtest daily gross, net and cumulative PnL, by default buying at 11:00 and selling at 17:00 UTC."""
    return with_cumulative_pnl(
        compute_valley_trades(fundamentals_hourly(spark, input_dir), strategy)
    )


def solar_valley_summary(
    spark: SparkSession, input_dir: str, strategy: ValleyStrategy = ValleyStrategy()
) -> DataFrame:
    """Summarize the solar valley strategy's performance per zone, before and after costs."""
    return score_trades(
        compute_valley_trades(fundamentals_hourly(spark, input_dir), strategy)
    )
