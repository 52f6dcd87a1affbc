"""Covariances and Pearson correlations per group, each computed in a single pass over the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.aggregates import correlation, pearson_from_moments, variance


def covariances(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Compute the row ``count``, column ``means`` and population ``covariance`` matrix per group.

    Within a group, each column must either contain no nulls or be entirely null.
    """
    # Aggregate one matrix row at a time so the aggregation stays narrow enough for whole-stage codegen.
    matrix_row = F.struct(
        "index",
        F.avg("value").alias("mean"),
        variance("value").alias("variance"),
        F.array(*(F.covar_pop("value", column) for column in columns)).alias("cells"),
    )
    moments = F.col("moments")

    def get_cell(i: Column, j: Column) -> Column:
        return F.when(i == j, moments[i]["variance"]).otherwise(
            moments[F.greatest(i, j)]["cells"][F.least(i, j)]
        )

    matrix = F.transform(
        moments["index"],
        lambda i: F.transform(moments["index"], lambda j: get_cell(i, j)),
    )
    return (
        df.select(
            *keys, *columns, F.posexplode(F.array(*columns)).alias("index", "value")
        )
        .groupBy(*keys, "index")
        .agg(F.count("*").alias("count"), matrix_row.alias("matrix_row"))
        .groupBy(*keys, "count")
        .agg(F.sort_array(F.collect_list("matrix_row")).alias("moments"))
        .select(
            *keys, "count", moments["mean"].alias("means"), matrix.alias("covariance")
        )
    )


def correlation_matrix(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Compute each group's correlation matrix in long format.

    Each row holds ``count`` and ``r`` for the pair of ``columns`` at positions ``index_a`` and ``index_b``.
    """
    matrix = F.col("covariance")
    i = F.col("index_a")
    j = F.col("index_b")
    indexes = F.sequence(F.lit(0), F.lit(len(columns) - 1))
    return (
        covariances(df, keys, columns)
        .withColumn("index_a", F.explode(indexes))
        .withColumn("index_b", F.explode(indexes))
        .select(
            *keys,
            i,
            j,
            "count",
            pearson_from_moments(matrix[i][j], matrix[i][i], matrix[j][j]).alias("r")
        )
    )


def correlations_with(
    df: DataFrame, keys: list[str], feature_cols: list[str], target_col: str
) -> DataFrame:
    """Return the row ``count`` and the correlation ``r`` with the target for each group and ``feature``."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("count"),
            *(
                correlation(feature, target_col).alias(feature)
                for feature in feature_cols
            )
        )
        .unpivot([*keys, "count"], feature_cols, "feature", "r")
    )
