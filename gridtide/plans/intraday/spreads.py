"""Spreads between intraday and day-ahead prices for the same delivery hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions import evaluate_once
from gridtide.functions.aggregates import percent_where
from gridtide.functions.market import sign_label
from gridtide.functions.numbers import is_finite
from gridtide.operators.grids import HISTOGRAM_BINS
from gridtide.operators.joins import join_series
from gridtide.operators.selection import ROW_ARRIVAL_ORDER, first_per_key
from gridtide.plans.intraday.day_ahead import market_histogram, read_auction_prices
from gridtide.sources.intraday import delivery_start
from gridtide.sources.landed import read_landed


def select_valid_quotes(contracts: DataFrame) -> DataFrame:
    """Select rows with a finite ``price`` and a contract name that parses to a delivery hour ``ts``."""
    price = F.col("weighted_avg_price")
    ts = evaluate_once(delivery_start("contract_name")).alias("ts")
    quotes = contracts.filter(is_finite(price)).select(
        "market_code", ts, price.alias("price"), *ROW_ARRIVAL_ORDER
    )
    return quotes.filter(F.col("ts").isNotNull())


def join_auction_and_intraday(auction: DataFrame, contracts: DataFrame) -> DataFrame:
    """Inner-join day-ahead and intraday prices into one row per market and hour, with the spread and its direction."""
    join_keys = ["market_code", "ts"]
    day_ahead = auction.withColumnRenamed("price", "day_ahead_price")
    intraday = first_per_key(
        select_valid_quotes(contracts), join_keys, ROW_ARRIVAL_ORDER, ["price"]
    )
    joined = join_series(
        day_ahead, intraday.withColumnRenamed("price", "intraday_price"), join_keys
    )
    spread = F.col("intraday_price") - F.col("day_ahead_price")
    return joined.withColumns({"spread": spread, "direction": sign_label(spread)})


def spread_profile(spreads: DataFrame) -> DataFrame:
    """Compute the mean spread and counts of positive and negative spreads per market and hour of day."""
    spread = F.col("spread")
    return spreads.groupBy("market_code", "hour").agg(
        F.count("*").alias("hours"),
        F.avg(spread).alias("avg_spread"),
        F.count_if(spread > 0).alias("positive_hours"),
        F.count_if(spread < 0).alias("negative_hours"),
    )


def summarize_spreads(spreads: DataFrame) -> DataFrame:
    """Summarize mean prices, mean spread and the percentages of positive and negative spreads per market."""
    spread = F.col("spread")
    return spreads.groupBy("market_code").agg(
        F.count("*").alias("hours"),
        F.avg("day_ahead_price").alias("avg_day_ahead"),
        F.avg("intraday_price").alias("avg_intraday"),
        F.avg(spread).alias("avg_spread"),
        percent_where(spread > 0).alias("positive_pct"),
        percent_where(spread < 0).alias("negative_pct"),
    )


def intraday_spread_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join day-ahead and intraday prices by market and delivery hour, and add the spread and its sign."""
    return join_auction_and_intraday(
        read_auction_prices(spark, input_dir),
        read_landed(spark, input_dir, "intraday_contracts"),
    )


def intraday_spread_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each market's spread between intraday and day-ahead prices by hour of day."""
    return spread_profile(intraday_spread_hours(spark, input_dir))


def intraday_spread_histogram(
    spark: SparkSession, input_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return a histogram of intraday spreads per market, with 80 equal-width bins by default."""
    return market_histogram(intraday_spread_hours(spark, input_dir), "spread", bins)
