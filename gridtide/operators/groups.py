"""Group size check that determines whether a group can be sorted in a single task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_GROUP_ROWS_CONF = "spark.gridtide.maxGroupRows"

# Nearly three years of hourly rows.
DEFAULT_MAX_GROUP_ROWS = 25_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size for a single task. Larger groups are split without affecting results."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def groups_within_row_limit(df: DataFrame, keys: list[str]) -> bool:
    """Check that every group is within the row limit. Triggers an action, so call ``reusable`` on ``df`` first."""
    (max_group_size,) = df.groupBy(*keys).count().agg(F.max("count")).first()
    return (max_group_size or 0) <= get_max_group_rows(df.sparkSession)
