"""Day-ahead auction price profiles and the hourly bid guide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.aggregates import mean_where, price_statistics, time_range
from gridtide.functions.clock import MARKET_TIME, SEASONS, calendar_columns, month_name
from gridtide.functions.numbers import is_finite
from gridtide.operators.grids import HISTOGRAM_BINS, histogram
from gridtide.operators.quantiles import RANK_ERROR, describe_groups, approx_quantiles
from gridtide.operators.selection import ROW_ARRIVAL_ORDER, first_per_key
from gridtide.sources.landed import read_landed

# The lower quartile is the conservative bid: it would have cleared in 75% of past auctions.
BID_RANGE = {"q25": 0.25, "q75": 0.75}


def auction_prices(raw_prices: DataFrame) -> DataFrame:
    """Keep the first finite ``price`` received per market and hour, and add the local hour and month."""
    prices = first_per_key(
        raw_prices.filter(is_finite("price")),
        ["market_code", "ts"],
        ROW_ARRIVAL_ORDER,
        ["price"],
    )
    return prices.select(
        "market_code",
        "ts",
        *calendar_columns("hour", "month", zone=MARKET_TIME),
        "price",
    )


def read_auction_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read, filter and deduplicate the landed day-ahead auction prices."""
    return auction_prices(read_landed(spark, input_dir, "day_ahead_prices"))


def summarize_markets(prices: DataFrame) -> DataFrame:
    """Summarize each market's hour count, time range, min/max/mean price, and zero- and negative-price hours."""
    return prices.groupBy("market_code").agg(
        F.count("*").alias("hours"),
        *time_range(),
        *price_statistics("price", "min_price", "max_price", "avg_price"),
        F.count_if(F.col("price") == 0).alias("zero_hours"),
        *price_statistics("price", "negative_hours"),
    )


def hourly_profile(prices: DataFrame) -> DataFrame:
    """Compute the mean price per market and hour of day."""
    return prices.groupBy("market_code", "hour").agg(
        *price_statistics("price", "hours", "avg_price")
    )


def monthly_profile(prices: DataFrame, by_year: bool = False) -> DataFrame:
    """Compute the mean price per market and calendar month, also grouping by year if ``by_year`` is set."""
    year_cols = calendar_columns("year", zone=MARKET_TIME) if by_year else []
    return prices.groupBy("market_code", *year_cols, "month").agg(
        month_name("month").alias("month_name"),
        *price_statistics("price", "hours", "avg_price"),
    )


def seasonal_profile(prices: DataFrame) -> DataFrame:
    """Compute the mean price per market and hour of day, with one column per season."""
    means = [
        mean_where(F.col("month").isin(*months), "price").alias(season)
        for season, months in SEASONS.items()
    ]
    return prices.groupBy("market_code", "hour").agg(*means)


def build_bid_guide(prices: DataFrame) -> DataFrame:
    """Compute the price mean, standard deviation, min, max and exact Q1 and Q3 per market and hour of day."""
    keys = ["market_code", "hour"]
    stat_names = ["hours", "avg_price", "std_price", "min_price"]
    stats = describe_groups(
        prices,
        keys,
        "price",
        BID_RANGE,
        price_statistics("price", *stat_names, "max_price"),
    )
    return stats.select(*keys, *stat_names, *BID_RANGE, "max_price")


def market_histogram(
    hours: DataFrame, value_col: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build a histogram of ``value_col`` per market, counting the hours in each bin."""
    return histogram(hours, ["market_code"], value_col, bins).withColumnRenamed(
        "count", "hours"
    )


def day_ahead_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize day-ahead prices per market: hour count, range, mean, and zero- and negative-price hours."""
    return summarize_markets(read_auction_prices(spark, input_dir))


def day_ahead_hourly_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each market's mean day-ahead price by local hour of day."""
    return hourly_profile(read_auction_prices(spark, input_dir))


def day_ahead_monthly_profile(
    spark: SparkSession, input_dir: str, by_year: bool = False
) -> DataFrame:
    """Return each market's mean day-ahead price by calendar month."""
    return monthly_profile(read_auction_prices(spark, input_dir), by_year)


def seasonal_hour_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each market's mean day-ahead price by hour of day and season."""
    return seasonal_profile(read_auction_prices(spark, input_dir))


def hourly_bid_guide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return price statistics per market and hour of day; the lower quartile is the conservative bid."""
    return build_bid_guide(read_auction_prices(spark, input_dir))


def hourly_bid_guide_approx(
    spark: SparkSession, input_dir: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate Q1 (the conservative bid) and Q3 per hour of day across all markets (default rank error: 0.1%)."""
    by_hour = read_auction_prices(spark, input_dir).groupBy("hour")
    return by_hour.agg(
        *price_statistics("price", "hours", "avg_price"),
        *approx_quantiles("price", BID_RANGE, rank_error),
    )


def day_ahead_histogram(
    spark: SparkSession, input_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return a histogram of day-ahead prices per market, with 80 equal-width bins by default."""
    return market_histogram(read_auction_prices(spark, input_dir), "price", bins)
