"""Ordinary least squares with an intercept, fitted globally or per group.

A single pass aggregates each group into a covariance matrix, and a column expression solves the
normal equations on that one row. A group's rows never need to be shuffled into a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.models import TARGET_COLUMN
from gridtide.operators.correlation import covariances

# A feature is collinear (weight 0) if earlier features leave less than this fraction of its variance unexplained.
_DEPENDENCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``intercept`` is None if the training set was empty."""

    intercept: float | None
    weights: dict[str, float]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Return no rows if the training set was empty."""
        if self.intercept is None:
            return rows.limit(0).withColumn("predicted", F.lit(None).cast("double"))
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return rows.withColumn("predicted", sum(terms, F.lit(self.intercept)))


def fit_linear(train_df: DataFrame, features: list[str]) -> LinearModel:
    """Fit a single linear model on all rows."""
    row = fit_per_group(train_df, [], features).first()
    return (
        LinearModel(row["intercept"], dict(zip(features, row["weights"])))
        if row
        else LinearModel(None, {})
    )


def fit_per_group(
    train_df: DataFrame, keys: list[str], features: list[str]
) -> DataFrame:
    """Fit one model per group, returning its feature ``weights``, ``intercept`` and ``training_mean`` price.

    Features that are constant or linearly dependent on earlier features get a weight of 0.
    """
    size = len(features)
    covariance = F.col("covariance")
    means = F.col("means")
    reduced = F.aggregate(
        F.sequence(F.lit(0), F.lit(size - 1)),
        covariance,
        lambda acc, i: _gauss_jordan_step(acc, i, covariance),
    )
    explained_mean = F.expr(
        " + ".join(f"weights[{index}] * means[{index}]" for index in range(size))
    )
    return (
        covariances(train_df, keys, [*features, TARGET_COLUMN])
        .withColumn(
            "weights", F.transform(F.slice(reduced, 1, size), lambda row: row[size])
        )
        .select(
            *keys,
            "weights",
            (means[size] - explained_mean).alias("intercept"),
            means[size].alias("training_mean"),
        )
    )


def group_prediction(features: list[str]) -> Column:
    """Build the prediction expression for rows joined to their group's coefficients."""
    return F.expr(
        " + ".join(
            [
                "intercept",
                *(
                    f"weights[{index}] * `{name}`"
                    for index, name in enumerate(features)
                ),
            ]
        )
    )


def _gauss_jordan_step(matrix: Column, k: Column, original: Column) -> Column:
    """Apply one Gauss-Jordan elimination step on pivot ``k``, zeroing its row if the feature is collinear."""
    pivot = matrix[k][k]
    inverse = F.when(
        pivot > _DEPENDENCE_TOLERANCE * original[k][k], F.try_divide(F.lit(1.0), pivot)
    ).otherwise(0.0)

    def reduce_row(row: Column, index: Column) -> Column:
        scaled = F.transform(row, lambda value: value * inverse)
        eliminated = F.zip_with(
            row,
            matrix[k],
            lambda value, pivot_value: value - row[k] * inverse * pivot_value,
        )
        return F.when(index == k, scaled).otherwise(eliminated)

    return F.transform(matrix, reduce_row)
