"""Join strategies for cases where Spark's default plan does not scale to large inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.operators.groups import get_max_group_rows

# Adaptive query execution splits a salted partition further if it is still too large.
_NUM_SALT_BUCKETS = 16


def join_series(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join two time series with a sort-merge join, preventing a broadcast.

    Both sides grow with the data, and Spark would estimate their size from the compressed source files.
    Inputs that were just aggregated by the join keys need no additional shuffle.
    """
    return left.join(right.hint("merge"), keys, how)


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    keys: list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to per-group ``aggregates``. Checkpoint ``aggregates`` first, as this calls ``count()`` on it.

    The aggregates are broadcast if they are within the per-task row limit. Otherwise the join is salted
    on ``salt_by``, a column that varies within a group, to avoid skew from large groups.
    ``how`` must be "inner" or "left".
    """
    if aggregates.count() <= get_max_group_rows(df.sparkSession):
        return df.join(F.broadcast(aggregates), keys, how)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), _NUM_SALT_BUCKETS))
    replicated = aggregates.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
