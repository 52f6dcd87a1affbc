"""Incremental refresh of tables of trailing-window features.

A changed row affects the next ``lookback_rows`` rows, each of which depends on that many preceding rows.
These rows are usually within a few days of the change, but gaps can put them arbitrarily far away. Rows
are therefore counted per series and day around the changes, falling back to the series' full history
when that is not enough. The counts determine which days are ``stale`` and which are ``needed`` to
recompute them. No other days are read or rewritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint
from gridtide.sinks.dated import DatePartitionedTable

# Twice the span of a one-week lookback in an hourly series without gaps.
NEARBY_DAYS = 14

Transform = Callable[[DataFrame], DataFrame]


def mark_affected_days(
    daily_counts: DataFrame, key: str, lookback_rows: int
) -> DataFrame:
    """Flag each series' ``stale`` and ``needed`` days based on its daily ``changed`` flag and ``row_count``."""
    series_window = Window.partitionBy(key)
    cumulative_window = series_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = series_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_offset = F.col("end")
    start_offset = end_offset - F.col("row_count")
    return (
        daily_counts.withColumn("end", F.sum("row_count").over(cumulative_window))
        .withColumn(
            "stale",
            start_offset
            < F.max(F.when(F.col("changed"), end_offset)).over(cumulative_window)
            + lookback_rows,
        )
        .withColumn(
            "needed",
            end_offset
            > F.min(F.when(F.col("stale"), start_offset)).over(reverse_window)
            - lookback_rows,
        )
        .select(key, "day", "row_count", "stale", "needed")
        .fillna(False)
    )


def refresh_incrementally(
    target: DatePartitionedTable,
    changes: DataFrame,
    source: DatePartitionedTable,
    compute_features: Transform,
    lookback_rows: int,
    apply_changes: Transform = lambda df: df,
    batch_id: int | None = None,
) -> None:
    """Recompute the ``target`` rows affected by ``changes`` by applying ``compute_features`` to ``source``.

    Both tables must be partitioned by the same key and date. If the source does not contain the changes yet,
    ``apply_changes`` applies them to the rows read from it.
    """
    if not target.folders():
        target.replace_cells(compute_features(apply_changes(source.read())), batch_id)
        return
    key, day = target.key, F.col("day")
    changed_days = checkpoint(changes.select(key, target.date.alias("day")).distinct())
    if changed_days.isEmpty():
        return
    flagged_days = checkpoint(
        mark_affected_days(
            _get_daily_row_counts(source, changed_days, lookback_rows, apply_changes),
            key,
            lookback_rows,
        )
    )
    needed_days = flagged_days.filter("needed")
    stale_days = flagged_days.filter("stale")

    def join_on_key_and_day(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
        return (
            df.withColumn("day", target.date).join(days, [key, "day"], how).drop("day")
        )

    features_df = compute_features(
        join_on_key_and_day(
            apply_changes(source.read_cells(source.cells_of(needed_days, day))),
            needed_days,
            "left_semi",
        )
    )
    retained_df = join_on_key_and_day(
        target.read_cells(target.cells_of(stale_days, day)), stale_days, "left_anti"
    )
    target.replace_cells(
        retained_df.unionByName(
            join_on_key_and_day(features_df, stale_days, "left_semi")
        ),
        batch_id,
    )


def _get_daily_row_counts(
    source: DatePartitionedTable,
    changed_days: DataFrame,
    lookback_rows: int,
    apply_changes: Transform,
) -> DataFrame:
    """Count rows per day, covering at least ``lookback_rows`` rows on each side of a change or up to the series boundary."""
    key, day = source.key, F.col("day")

    def count_rows_by_day(source_df: DataFrame, series_keys: DataFrame) -> DataFrame:
        counts = (
            apply_changes(source_df)
            .groupBy(key, source.date.alias("day"))
            .agg(F.count("*").alias("row_count"))
        )
        change_flags = changed_days.withColumn("changed", F.lit(True))
        return counts.join(series_keys.select(key), key, "left_semi").join(
            change_flags, [key, "day"], "left"
        )

    candidate_days = changed_days.select(
        key, F.explode(F.sequence(day - NEARBY_DAYS, day + NEARBY_DAYS)).alias("day")
    )
    nearby_counts = checkpoint(
        count_rows_by_day(
            source.read_cells(source.cells_of(candidate_days, day)), changed_days
        )
    )

    epoch_day, (first_day, last_day) = F.unix_date(day), source.day_span()
    series_window = Window.partitionBy(key).orderBy(epoch_day)
    rows_before, rows_after = (
        F.coalesce(
            F.sum("row_count").over(series_window.rangeBetween(*bounds)), F.lit(0)
        )
        for bounds in ((-NEARBY_DAYS, -1), (1, NEARBY_DAYS))
    )
    needs_full_history = (rows_before < lookback_rows) & (
        epoch_day - NEARBY_DAYS > first_day
    ) | (rows_after < lookback_rows) & (epoch_day + NEARBY_DAYS < last_day)
    sparse_changes = checkpoint(
        nearby_counts.withColumn("too_few", needs_full_history).filter(
            "changed AND too_few"
        )
    )
    cells = source.cells_of(sparse_changes, day)
    if not cells:
        return nearby_counts
    return nearby_counts.join(sparse_changes.select(key), key, "left_anti").unionByName(
        count_rows_by_day(source.read_buckets_of(cells), sparse_changes)
    )
