"""Time series window operations: lags, rolling windows, running totals and row numbers.

A plain window processes an entire series in one task, so these operators use one only after checking
that every series is within the row limit. Otherwise they split each series into buckets and supply each
bucket with the trailing rows or totals of the preceding ones. Both paths produce the same results.

A series is the set of rows that share a key. Its timestamps must be unique.
"""

from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.cluster import Materializer, checkpoint, reusable
from gridtide.functions import ColumnOrName
from gridtide.functions.clock import DAY_SECONDS, HOUR_SECONDS
from gridtide.operators.groups import groups_within_row_limit, get_max_group_rows

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

# Long series are split at week boundaries.
_WEEK_SECONDS = 7 * DAY_SECONDS

# Time bucket length as a multiple of the lookback span. This keeps row replication near 3%.
_SPANS_PER_BUCKET = 32

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_window_columns(
    df: DataFrame,
    keys: list[str],
    lookback_rows: int,
    columns_fn: WindowColumns,
    ts: str = "ts",
) -> DataFrame:
    """Add window columns that read at most ``lookback_rows`` preceding rows, regardless of time gaps.

    ``columns_fn`` receives a per-series window ordered by time, e.g. ``lambda w: {"lag": F.lag("x").over(w)}``.
    """
    df = reusable(df)
    if groups_within_row_limit(df, keys):
        return df.withColumns(columns_fn(Window.partitionBy(*keys).orderBy(ts)))

    # Assign each week to the bucket of its first row and replicate it to later buckets whose lookback includes it.
    bucket_size = max(get_max_group_rows(df.sparkSession), lookback_rows)
    df = df.withColumn("_week", _week(ts))
    cumulative_count = F.sum("count").over(
        _cumulative_window(Window.partitionBy(*keys).orderBy("_week"))
    )
    week_buckets = df.groupBy(*keys, "_week").count()
    week_buckets = week_buckets.select(
        *keys,
        "_week",
        F.floor((cumulative_count - F.col("count")) / bucket_size).alias("_home"),
        F.floor((cumulative_count - 1 + lookback_rows) / bucket_size).alias(
            "_farthest"
        ),
    )
    return _apply_bucketed_window(
        df.join(week_buckets, [*keys, "_week"]).drop("_week"),
        keys,
        F.col(ts),
        columns_fn,
    )


def with_time_window_columns(
    df: DataFrame,
    keys: list[str],
    lookback_hours: int,
    columns_fn: WindowColumns,
    ts: str = "ts",
) -> DataFrame:
    """Add window columns that look back at most ``lookback_hours`` of elapsed time.

    ``columns_fn`` receives a window ordered by epoch seconds, for range frames such as ``last_hours``.
    Buckets depend only on the timestamp, so this needs one shuffle and no group size check.
    """
    seconds = F.unix_seconds(ts)
    lookback_seconds = lookback_hours * HOUR_SECONDS
    bucket_seconds = max(lookback_seconds * _SPANS_PER_BUCKET, _WEEK_SECONDS)
    bucketed = df.withColumns(
        {
            "_home": F.floor(seconds / bucket_seconds),
            "_farthest": F.floor((seconds + lookback_seconds) / bucket_seconds),
        }
    )
    return _apply_bucketed_window(
        bucketed.withColumn("_seconds", seconds), keys, F.col("_seconds"), columns_fn
    ).drop("_seconds")


def with_running_totals(
    df: DataFrame, keys: list[str], totals: Mapping[str, ColumnOrName], ts: str = "ts"
) -> DataFrame:
    """Add running totals per series. ``totals`` maps each output name to the non-null column to sum."""
    df = reusable(df)
    if groups_within_row_limit(df, keys):
        return df.withColumns(
            _cumulative_sums(totals, Window.partitionBy(*keys).orderBy(ts))
        )

    bucketed = df.withColumn("_week", _week(ts))
    bucketed = bucketed.withColumns(
        _cumulative_sums(totals, Window.partitionBy(*keys, "_week").orderBy(ts))
    )
    # Reuse each week's final running total: a separate sum could round differently and make a rising total decrease.
    weekly_totals = bucketed.groupBy(*keys, "_week").agg(
        *(F.max_by(name, ts).alias(name) for name in totals)
    )
    prior_weeks = (
        Window.partitionBy(*keys)
        .orderBy("_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *(
            F.coalesce(F.sum(name).over(prior_weeks), F.lit(0)).alias(name)
            for name in totals
        )
    )
    return (
        bucketed.join(
            weekly_totals.select(*keys, "_week", offsets.alias("_carried")),
            [*keys, "_week"],
        )
        .withColumns({name: F.col("_carried")[name] + F.col(name) for name in totals})
        .drop("_week", "_carried")
    )


def with_global_row_numbers(
    df: DataFrame,
    order_by: list[str],
    row_number_col: str,
    totals: Mapping[str, str] | None = None,
    keep: Materializer = checkpoint,
) -> tuple[DataFrame, int]:
    """Add one-based global row numbers and running ``totals``. ``order_by`` must order the rows uniquely.

    The data is range-partitioned, sorted and materialized with ``keep``. Only per-partition counts and sums
    are collected to the driver. Returns the numbered DataFrame and its row count.
    """
    totals = totals or {}
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = keep(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), row_number_col: local_row_number}
        )
    )

    agg_exprs = [
        F.count("*").alias(row_number_col),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    ]
    partition_stats = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*agg_exprs).collect()
    }

    def get_partition_offset(name: str, sql_type: str) -> Column:
        subtotals = (
            partition_stats[i][name] if i in partition_stats else 0
            for i in range(max(partition_stats, default=0))
        )
        # A single string literal takes one JVM call, whereas a list would take one call per partition.
        offsets_csv = F.lit(",".join(map(str, accumulate(subtotals, initial=0))))
        return F.get(F.split(offsets_csv, ",").cast(f"array<{sql_type}>"), "_range")

    numbered = (
        partitioned.withColumns(
            _cumulative_sums(
                totals, Window.partitionBy("_range").orderBy(row_number_col)
            )
        )
        .withColumns(
            {
                name: get_partition_offset(name, "double") + F.col(name)
                for name in totals
            }
        )
        .withColumn(
            row_number_col,
            get_partition_offset(row_number_col, "bigint") + F.col(row_number_col),
        )
    )
    return numbered.drop("_range"), sum(
        row[row_number_col] for row in partition_stats.values()
    )


def _apply_bucketed_window(
    df: DataFrame, keys: list[str], order_by: Column, columns_fn: WindowColumns
) -> DataFrame:
    """Replicate each row to buckets ``_home`` to ``_farthest``, add window columns and keep the ``_home`` copy."""
    return (
        df.withColumn("_block", F.explode(F.sequence("_home", "_farthest")))
        .withColumn("_at_home", F.col("_block") == F.col("_home"))
        .withColumns(columns_fn(Window.partitionBy(*keys, "_block").orderBy(order_by)))
        .filter("_at_home")
        .drop("_home", "_farthest", "_block", "_at_home")
    )


def _week(ts: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / _WEEK_SECONDS)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cumulative_sums(
    totals: Mapping[str, ColumnOrName], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.sum(value).over(_cumulative_window(window))
        for name, value in totals.items()
    }
