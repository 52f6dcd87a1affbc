"""Align and compare the prices of coupled zones over the hours in which every zone has a price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.aggregates import price_statistics
from gridtide.operators.correlation import correlation_matrix
from gridtide.operators.couplings import (
    align_hours,
    get_members_with_prices,
    pivot_prices_by_rank,
)
from gridtide.operators.quantiles import QUARTILES, describe_groups
from gridtide.plans.zones.hourly import read_hourly_prices
from gridtide.sources.landed import read_landed


def read_aligned_prices(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the aligned hourly prices of the zones in ``bidding_zones``, and the member zones that have prices."""
    hourly_prices = read_hourly_prices(spark, input_dir)
    members = get_members_with_prices(
        read_landed(spark, input_dir, "bidding_zones"), hourly_prices
    )
    return align_hours(hourly_prices, members), members


def pivot_hourly_prices(aligned: DataFrame) -> DataFrame:
    """Pivot to one row per coupling and hour, with a ``zones`` count and one price column per zone rank."""
    return aligned.groupBy("coupling_code", "ts").agg(
        F.count("*").alias("zones"), *pivot_prices_by_rank()
    )


def zone_statistics(aligned: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize each zone's aligned prices: mean, standard deviation, range, exact quartiles and negative-price hours."""
    leading_stats = ["hours", "avg_price", "std_price", "min_price"]
    trailing_stats = ["max_price", "negative_hours", "negative_pct"]
    stats = describe_groups(
        aligned,
        ["zone_code"],
        "price",
        QUARTILES,
        price_statistics("price", *leading_stats, *trailing_stats),
    )
    return stats.join(zones, "zone_code").select(
        "zone_code",
        "zone_name",
        "coupling_code",
        *leading_stats,
        *QUARTILES,
        *trailing_stats,
    )


def zone_correlations(
    aligned: DataFrame, members: DataFrame, max_zones: int
) -> DataFrame:
    """Compute each coupling's price correlation matrix, for couplings of at most ``max_zones`` zones.

    Zones are pivoted into columns to avoid a self-join on the hourly rows; only the final matrix is unpivoted.
    """
    price_columns = {
        f"zone_{index}": F.max(F.when(F.col("zone_index") == index, F.col("price")))
        for index in range(max_zones)
    }
    pivoted = aligned.groupBy("coupling_code", "ts").agg(
        *(price.alias(name) for name, price in price_columns.items())
    )
    correlations = correlation_matrix(pivoted, ["coupling_code"], list(price_columns))
    codes = F.sort_array(F.collect_list(F.struct("zone_index", "zone_code")))[
        "zone_code"
    ]
    joined = correlations.join(
        members.groupBy("coupling_code").agg(codes.alias("codes")), "coupling_code"
    )
    zone_columns = (
        F.get("codes", f"index_{suffix}").alias(f"zone_{suffix}") for suffix in "ab"
    )
    in_coupling = F.greatest("index_a", "index_b") < F.size("codes")
    return joined.filter(in_coupling).select(
        "coupling_code", *zone_columns, F.col("count").alias("hours"), "r"
    )


def get_max_coupling_size(zones: DataFrame) -> int:
    """Return the number of zones in the largest coupling."""
    return zones.groupBy("coupling_code").count().agg(F.max("count")).first()[0] or 1


def zone_aligned_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align each coupling's zone prices by hour, keeping only hours in which every zone has a price."""
    aligned, _ = read_aligned_prices(spark, input_dir)
    return pivot_hourly_prices(aligned)


def zone_price_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each zone's price statistics over the aligned hours of its coupling."""
    aligned, _ = read_aligned_prices(spark, input_dir)
    return zone_statistics(aligned, read_landed(spark, input_dir, "bidding_zones"))


def zone_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise price correlations between coupled zones."""
    max_zones = get_max_coupling_size(read_landed(spark, input_dir, "bidding_zones"))
    return zone_correlations(*read_aligned_prices(spark, input_dir), max_zones)
