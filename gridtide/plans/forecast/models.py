"""Linear baseline and random forest models for hub prices, evaluated on a held-out test set."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint, scratch_tables, run_concurrently
from gridtide.models.forest import ForestSettings, fit_forest
from gridtide.models.least_squares import fit_linear, fit_per_group, group_prediction
from gridtide.models.scoring import compare_models, error_metrics, predict_test_set
from gridtide.models.split import split_each_series
from gridtide.operators.joins import join_group_aggregates
from gridtide.operators.selection import top_n_per_group
from gridtide.plans.forecast.features import (
    FEATURES,
    price_forecast_features,
    read_forecast_split,
)
from gridtide.workspace import Workspace

PRICE_FOREST = ForestSettings(depth=10)


def score_zone_baselines(features: DataFrame) -> DataFrame:
    """Fit and evaluate one linear model per zone, using a chronological train/test split within each zone."""
    split_rows = checkpoint(split_each_series(features, "zone_code"))
    zone_models = checkpoint(
        fit_per_group(split_rows.filter("split = 'train'"), ["zone_code"], FEATURES)
    )
    train_price, test_price = (
        F.when(F.col("split") == split_name, F.col("price"))
        for split_name in ("train", "test")
    )
    predicted = F.col("predicted")
    return (
        join_group_aggregates(split_rows, zone_models, ["zone_code"], "ts")
        .withColumn("predicted", group_prediction(FEATURES))
        .groupBy("zone_code")
        .agg(
            F.count(train_price).alias("train_rows"),
            F.count(test_price).alias("test_rows"),
            F.sqrt(F.avg((train_price - predicted) ** 2)).alias("train_rmse"),
            *error_metrics(test_price, predicted, F.col("training_mean")),
        )
        .select(
            "zone_code",
            "train_rows",
            "test_rows",
            "baseline_mae",
            "train_rmse",
            "mae",
            "r2",
        )
    )


def latest_predictions(predictions: DataFrame, count: int = 200) -> DataFrame:
    """Return each zone's latest ``count`` predictions with their ``residual`` and a 0-based chronological ``step``."""
    latest = top_n_per_group(predictions, ["zone_code"], [F.desc("ts")], count)
    step = F.row_number().over(Window.partitionBy("zone_code").orderBy("ts")) - 1
    residual = F.col("actual") - F.col("predicted")
    return latest.select(
        "zone_code",
        "ts",
        step.alias("step"),
        "actual",
        "predicted",
        residual.alias("residual"),
    )


def price_linear_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict test set prices with a single linear baseline trained on all zones."""
    split = read_forecast_split(spark, input_dir)
    return predict_test_set(fit_linear(split.train, FEATURES), split)


def zone_linear_baselines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit and evaluate a separate linear baseline for each zone."""
    return score_zone_baselines(price_forecast_features(spark, input_dir))


def price_forest_forecast(
    spark: SparkSession, input_dir: str, forest: ForestSettings = PRICE_FOREST
) -> DataFrame:
    """Predict test set prices with a random forest."""
    with scratch_tables(spark) as materialize:
        split = read_forecast_split(spark, input_dir, materialize)
        return checkpoint(predict_test_set(fit_forest(split, FEATURES, forest), split))


def price_forest_importance(
    spark: SparkSession, input_dir: str, forest: ForestSettings = PRICE_FOREST
) -> DataFrame:
    """Rank the price forecast features by random forest importance (error reduction)."""
    with scratch_tables(spark) as materialize:
        return fit_forest(
            read_forecast_split(spark, input_dir, materialize), FEATURES, forest
        ).importances(spark)


def forecast_last_200_hours(
    spark: SparkSession,
    input_dir: str,
    count: int = 200,
    forest: ForestSettings = PRICE_FOREST,
) -> DataFrame:
    """Return actual prices and random forest predictions for each zone's last ``count`` test rows."""
    return latest_predictions(price_forest_forecast(spark, input_dir, forest), count)


def price_forecast_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = PRICE_FOREST,
) -> DataFrame:
    """Train and compare the linear baseline and random forest, writing predictions and feature importances."""
    with scratch_tables(spark) as materialize:
        split = read_forecast_split(spark, input_dir, materialize)
        linear_model, forest_model = run_concurrently(
            spark,
            lambda: fit_linear(split.train, FEATURES),
            lambda: fit_forest(split, FEATURES, forest),
        )
        published = Workspace(spark, input_dir, output_dir).publish(
            price_linear_forecast=lambda: predict_test_set(linear_model, split),
            price_forest_forecast=lambda: predict_test_set(forest_model, split),
            price_forest_importance=lambda: forest_model.importances(spark),
        )
        return compare_models(
            {
                name: published[f"price_{name}_forecast"]
                for name in ("linear", "forest")
            },
            split,
        )
