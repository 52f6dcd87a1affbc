"""Dense grids: hour and date spines for time series, and histograms that include empty bins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint
from gridtide.functions.clock import HOUR_SECONDS
from gridtide.functions.numbers import round_float_noise
from gridtide.operators.joins import join_group_aggregates

HISTOGRAM_BINS = 80

_STEPS_PER_CHUNK = 1024


def build_hour_spine(df: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """Generate the start of every UTC hour from each key's earliest row to its latest."""
    spine = _build_spine(df, keys, F.floor(F.unix_seconds(ts) / HOUR_SECONDS))
    return spine.select(
        *keys, F.timestamp_seconds(F.col("step") * HOUR_SECONDS).alias(ts)
    )


def build_date_spine(
    df: DataFrame, keys: list[str], date_col: str = "date"
) -> DataFrame:
    """Generate every date from each key's earliest row to its latest."""
    spine = _build_spine(df, keys, F.unix_date(date_col))
    return spine.select(*keys, F.date_from_unix_date("step").alias(date_col))


def histogram(
    df: DataFrame, keys: list[str], value_col: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each group's value range, including empty bins.

    Returns a zero-based ``bin_no``, ``lower_edge``, ``upper_edge`` and ``count``. The last bin includes
    its upper edge. If a group has only one distinct value, its range is padded by 0.5 on each side.
    """
    value_counts = checkpoint(
        df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    )
    padding = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    bounds = [
        (F.min(value_col) - padding).alias("low"),
        (F.max(value_col) + padding).alias("high"),
    ]
    ranges = checkpoint(value_counts.groupBy(*keys).agg(*bounds))

    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_no = F.least(
        F.floor(
            round_float_noise(F.try_divide(bins * (F.col(value_col) - low), width))
        ).cast("int"),
        F.lit(bins - 1),
    )
    binned = (
        join_group_aggregates(value_counts, ranges, keys, value_col)
        .withColumn("bin_no", bin_no)
        .drop(value_col)
    )
    empty_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).withColumn("count", F.lit(0))
    return (
        binned.unionByName(empty_bins)
        .groupBy(*keys, "low", "high", "bin_no")
        .agg(F.sum("count").alias("count"))
        .select(
            *keys,
            "bin_no",
            (low + width * F.col("bin_no") / bins).alias("lower_edge"),
            (low + width * (F.col("bin_no") + 1) / bins).alias("upper_edge"),
            "count",
        )
    )


def _build_spine(df: DataFrame, keys: list[str], step: Column) -> DataFrame:
    """Generate every integer from each key's minimum ``step`` to its maximum, in chunks spread across tasks."""
    return (
        df.groupBy(*keys)
        .agg(F.min(step).alias("first"), F.max(step).alias("last"))
        .select(
            *keys,
            "last",
            F.explode(F.sequence("first", "last", F.lit(_STEPS_PER_CHUNK))).alias(
                "start"
            ),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys, "start")
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    "start", F.least("last", F.col("start") + _STEPS_PER_CHUNK - 1)
                )
            ),
        )
    )
