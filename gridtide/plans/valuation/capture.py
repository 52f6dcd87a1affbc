"""Capture prices: the generation-weighted average price per MWh for each source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.aggregates import sum_where
from gridtide.functions.clock import calendar_columns, hour_start
from gridtide.functions.generation import is_renewable, source_name
from gridtide.functions.market import is_negative
from gridtide.functions.numbers import percent
from gridtide.operators.joins import join_series
from gridtide.plans.dashboard.generation_mix import (
    read_generation_points,
    source_outputs,
)
from gridtide.plans.dashboard.price_history import HOUR, PRICE, read_price_history


def capture_prices(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute energy, revenue and capture price per zone, UTC month and source, over hours with output and a price.

    Hourly energy is the source's mean output within the hour, so missing intervals are not treated as zero.
    """
    group_keys = ["zone_code", hour_start("ts").alias("ts")]
    hourly_energy = generation.groupBy(*group_keys, "psr_type").agg(
        F.avg("mw").alias("energy")
    )
    joined = join_series(
        hourly_energy,
        prices.groupBy(*group_keys).agg(F.avg(PRICE).alias("price")),
        HOUR,
    )
    energy = F.sum("energy")
    revenue = F.sum(F.col("energy") * F.col("price"))
    return joined.groupBy(
        "zone_code", *calendar_columns("year", "month"), "psr_type"
    ).agg(
        source_name("psr_type").alias("source"),
        is_renewable("psr_type").alias("is_renewable"),
        F.count("*").alias("hours"),
        energy.alias("energy_mwh"),
        revenue.alias("revenue_eur"),
        F.avg("price").alias("avg_price"),
        F.try_divide(revenue, energy).alias("capture_price"),
        percent(sum_where(is_negative("price"), "energy"), energy).alias(
            "negative_energy_pct"
        ),
    )


def source_capture_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return capture price, mean price and share of energy generated at negative prices per zone, month and source."""
    generation = source_outputs(read_generation_points(spark, input_dir))
    return capture_prices(generation, read_price_history(spark, input_dir))
