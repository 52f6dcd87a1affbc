"""Test set predictions and error metrics."""

from collections.abc import Mapping
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.aggregates import variance
from gridtide.models import TARGET_COLUMN
from gridtide.models.split import TrainTestSplit


class Model(Protocol):
    """Interface for price prediction models."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Return no rows if the training set was empty."""


def predict_test_set(model: Model, split: TrainTestSplit) -> DataFrame:
    """Return the ``actual`` and ``predicted`` price for every test row."""
    return model.predict(split.test).select(
        split.key, "ts", F.col(TARGET_COLUMN).alias("actual"), "predicted"
    )


def error_metrics(actual: Column, predicted: Column, baseline: Column) -> list[Column]:
    """Build the ``baseline_mae``, ``mae`` and ``r2`` aggregates, ignoring rows where ``actual`` is null."""
    error = actual - predicted
    return [
        F.avg(F.abs(actual - baseline)).alias("baseline_mae"),
        F.avg(F.abs(error)).alias("mae"),
        (1.0 - F.try_divide(F.avg(error * error), variance(actual))).alias("r2"),
    ]


def compare_models(
    predictions: Mapping[str, DataFrame], split: TrainTestSplit
) -> DataFrame:
    """Return one row of error metrics per model, including a baseline that always predicts the training mean."""
    training_mean = F.lit(split.train.agg(F.avg(TARGET_COLUMN)).first()[0]).cast(
        "double"
    )
    prediction_dfs = (
        df.withColumn("model", F.lit(name)) for name, df in predictions.items()
    )
    return (
        reduce(DataFrame.unionByName, prediction_dfs)
        .groupBy("model")
        .agg(
            F.lit(split.train_rows).cast("long").alias("train_rows"),
            F.count("*").alias("test_rows"),
            *error_metrics(F.col("actual"), F.col("predicted"), training_mean),
        )
    )
