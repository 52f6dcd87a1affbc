"""The bidding model: a single random forest that predicts the day-ahead price for all markets."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtide.cluster import checkpoint, scratch_tables, run_concurrently
from gridtide.models.forest import Forest, ForestSettings, fit_forest
from gridtide.models.scoring import compare_models, predict_test_set
from gridtide.models.split import TrainTestSplit
from gridtide.plans.bidding.features import BALANCE_FEATURES, FEATURES, read_bid_split
from gridtide.workspace import Workspace

log = logging.getLogger(__name__)

BID_FOREST = ForestSettings(depth=12)

MODEL_TABLE = "bid_model"

# v1 uses only calendar, weather and lag features; v2 adds generation and demand.
VERSIONS = {
    "v1": [feature for feature in FEATURES if feature not in BALANCE_FEATURES],
    "v2": FEATURES,
}


def train_or_load_forest(
    workspace: Workspace,
    split: TrainTestSplit,
    settings: ForestSettings,
    retrain: bool = True,
) -> Forest:
    """Train the model and save it as ``bid_model``, or load the last saved model if ``retrain`` is false."""
    if not retrain:
        return Forest.load(workspace.table(MODEL_TABLE))
    model = fit_forest(split, FEATURES, settings)
    model.save(workspace.table(MODEL_TABLE))
    return model


def report_test_error(
    workspace: Workspace, forest: Forest, split: TrainTestSplit
) -> DataFrame:
    """Write and return the test set predictions, and report their error metrics."""
    predictions = workspace.table("bid_model_predictions").replace(
        predict_test_set(forest, split)
    )
    metrics = workspace.report(
        "bid_model_error", compare_models({"v2": predictions}, split)
    ).first()
    if metrics is None:
        log.warning("bid model: there are no training rows")
    else:
        log.info(
            "bid model: mean absolute error %.1f, R2 %s, %d test hours",
            metrics.mae,
            metrics.r2,
            metrics.test_rows,
        )
    return predictions


def bid_model_train(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = BID_FOREST,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Train the bidding model, save it as ``bid_model`` for the bid report, and return test set predictions.

    ``start`` and ``end`` limit the time range of the input history.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    with scratch_tables(spark) as materialize:
        split = read_bid_split(spark, input_dir, materialize, start, end)
        return report_test_error(
            workspace, train_or_load_forest(workspace, split, forest), split
        )


def bid_model_comparison(
    spark: SparkSession, input_dir: str, forest: ForestSettings = BID_FOREST
) -> DataFrame:
    """Compare the bidding model's test error with and without the generation and demand features."""
    with scratch_tables(spark) as materialize:
        split = read_bid_split(spark, input_dir, materialize)
        models = run_concurrently(
            spark,
            *(
                partial(fit_forest, split, features, forest)
                for features in VERSIONS.values()
            )
        )
        predictions = {
            name: predict_test_set(model, split)
            for name, model in zip(VERSIONS, models)
        }
        return checkpoint(compare_models(predictions, split))


def bid_model_importance(
    spark: SparkSession, input_dir: str, forest: ForestSettings = BID_FOREST
) -> DataFrame:
    """Rank the bidding model's features by importance, measured as error reduction."""
    with scratch_tables(spark) as materialize:
        return fit_forest(
            read_bid_split(spark, input_dir, materialize), FEATURES, forest
        ).importances(spark)
