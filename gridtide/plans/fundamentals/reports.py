"""Reports on low-price periods and their relationship to wind, solar and demand. Calendar fields are in UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.aggregates import mean_where, price_statistics
from gridtide.functions.clock import calendar_columns, month_name
from gridtide.functions.market import regime_label, regime_number
from gridtide.functions.numbers import round_float_noise
from gridtide.operators.correlation import correlation_matrix
from gridtide.operators.selection import top_n_per_group
from gridtide.plans.fundamentals.hourly import fundamentals_hourly

SERIES = ["price", "wind", "solar", "consumption"]
VARIABLES = [*SERIES, "net_surplus"]


def negative_prices_by_month(hourly: DataFrame, by_year: bool = False) -> DataFrame:
    """Aggregate negative-price hours and price statistics by zone and month, combining years unless ``by_year``."""
    year_columns = calendar_columns("year") if by_year else []
    return hourly.groupBy("zone_code", *year_columns, "month").agg(
        month_name("month").alias("month_name"),
        F.count("*").alias("total_hours"),
        *price_statistics(
            "price", "negative_hours", "negative_pct", "avg_price", "min_price"
        ),
    )


def prices_by_hour(hourly: DataFrame) -> DataFrame:
    """Compute the mean price and percentage of negative prices per zone and hour of day."""
    return hourly.groupBy("zone_code", "hour").agg(
        *price_statistics("price", "hours", "avg_price", "negative_pct")
    )


def variable_correlations(hourly: DataFrame) -> DataFrame:
    """Return each zone's 5x5 correlation matrix in long format, with one row per variable pair."""
    variable_names = F.lit(VARIABLES)
    return correlation_matrix(hourly, ["zone_code"], VARIABLES).select(
        "zone_code",
        F.get(variable_names, "index_a").alias("variable_a"),
        F.get(variable_names, "index_b").alias("variable_b"),
        F.col("count").alias("hours"),
        "r",
    )


def cheapest_hours(hourly: DataFrame, count: int = 10) -> DataFrame:
    """Return each zone's ``count`` lowest-priced hours, breaking ties by earliest timestamp."""
    cheapest = top_n_per_group(hourly, ["zone_code"], ["price", "ts"], count)
    return cheapest.select("zone_code", "place", "ts", "price", "wind", "solar")


def prices_by_month_and_hour(hourly: DataFrame) -> DataFrame:
    """Pivot mean prices into hour columns ``h00`` to ``h23``, with one row per zone and calendar month."""
    hour_columns = [
        mean_where(F.col("hour") == hour, "price").alias(f"h{hour:02d}")
        for hour in range(24)
    ]
    return hourly.groupBy("zone_code", "month").agg(
        month_name("month").alias("month_name"), *hour_columns
    )


def fundamentals_by_regime(hourly: DataFrame) -> DataFrame:
    """Compute mean hourly price, wind, solar and demand per zone and daily price regime."""
    daily_sums = [F.sum(series).alias(series) for series in SERIES]
    regime_means = [
        (F.sum(series) / F.sum("day_hours")).alias(f"avg_{series}") for series in SERIES
    ]
    return (
        hourly.groupBy("zone_code", *calendar_columns("date"))
        .agg(
            F.count("*").alias("day_hours"),
            round_float_noise(F.avg("price")).alias("day_price"),
            *daily_sums,
        )
        .withColumn("regime_no", regime_number("day_price"))
        .filter(F.col("regime_no").isNotNull())
        .groupBy("zone_code", "regime_no")
        .agg(
            regime_label("regime_no").alias("price_regime"),
            F.count("*").alias("days"),
            F.sum("day_hours").alias("hours"),
            *regime_means,
        )
    )


def monthly_negative_prices(
    spark: SparkSession, input_dir: str, by_year: bool = False
) -> DataFrame:
    """Report the frequency of negative prices by month."""
    return negative_prices_by_month(fundamentals_hourly(spark, input_dir), by_year)


def hourly_price_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the mean price and percentage of negative prices by hour of day."""
    return prices_by_hour(fundamentals_hourly(spark, input_dir))


def fundamentals_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations between price, wind, solar, consumption and net surplus."""
    return variable_correlations(fundamentals_hourly(spark, input_dir))


def lowest_price_hours(
    spark: SparkSession, input_dir: str, count: int = 10
) -> DataFrame:
    """List each zone's ``count`` lowest-priced hours with their wind and solar generation."""
    return cheapest_hours(fundamentals_hourly(spark, input_dir), count)


def month_hour_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the month-by-hour table of mean prices for the heatmap."""
    return prices_by_month_and_hour(fundamentals_hourly(spark, input_dir))


def price_regime_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare wind, solar and demand across the negative, low, medium, high and extreme daily price regimes."""
    return fundamentals_by_regime(fundamentals_hourly(spark, input_dir))
