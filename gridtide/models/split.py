"""Chronological train/test splits that prevent future data from leaking into training."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import Materializer, checkpoint, scratch_tables
from gridtide.operators.joins import join_group_aggregates
from gridtide.operators.ordered import with_global_row_numbers, with_running_totals

# The test set is the most recent 20% of rows, rounded up.
TEST_PERCENT = 20


@dataclass(frozen=True)
class TrainTestSplit:
    """Materialized ``rows`` with a ``row_no`` column and a ``split`` label of 'train' or 'test'."""

    rows: DataFrame
    key: str
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        """The earlier rows. Models must be trained only on these."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The later rows, held out for evaluation."""
        return self.rows.filter("split = 'test'")


def split_by_time(
    df: DataFrame,
    key: str,
    test_percent: int = TEST_PERCENT,
    keep: Materializer = checkpoint,
) -> TrainTestSplit:
    """Split all series together, ordered globally by time and then ``key``. ``keep`` materializes the sorted rows."""
    numbered_df, count = with_global_row_numbers(df, ["ts", key], "row_no", keep=keep)
    train_count = count * (100 - test_percent) // 100
    return TrainTestSplit(
        numbered_df.withColumn("split", _split_label(F.lit(train_count))),
        key,
        train_count,
        count - train_count,
    )


def split_features(
    spark: SparkSession,
    build_features: Callable[[Materializer], DataFrame],
    key: str,
    keep: Materializer,
) -> TrainTestSplit:
    """Apply ``split_by_time`` to the output of ``build_features``, which gets a materializer for intermediate results.

    Each table and its shuffle files are deleted once the next table is written, so the disk holds at
    most two tables and the shuffle between them. Only the output materialized by ``keep`` remains.
    """
    with scratch_tables(spark) as materialize_features:
        with scratch_tables(spark) as materialize_intermediate:
            features_df = materialize_features(build_features(materialize_intermediate))
        return split_by_time(features_df, key, keep=keep)


def split_each_series(
    df: DataFrame, key: str, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Split each series independently, adding ``row_no`` and ``split`` columns."""
    numbered_df = with_running_totals(df, [key], {"row_no": F.lit(1)})
    counts_df = numbered_df.groupBy(key).agg(
        F.expr(f"count(*) * {100 - test_percent} div 100").alias("train_rows")
    )
    joined_df = join_group_aggregates(numbered_df, checkpoint(counts_df), [key], "ts")
    return joined_df.withColumn("split", _split_label(F.col("train_rows"))).drop(
        "train_rows"
    )


def _split_label(train_count: Column) -> Column:
    return F.when(F.col("row_no") <= train_count, "train").otherwise("test")
