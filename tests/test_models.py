"""Tests for linear regression (against NumPy) and random forests (by holdout accuracy)."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from gridtide.models import trees
from gridtide.models.forest import Forest, ForestSettings, fit_forest
from gridtide.models.least_squares import fit_linear
from gridtide.models.scoring import predict_test_set
from gridtide.models.split import split_by_time
from gridtide.plans.forecast import models
from gridtide.plans.forecast.features import FEATURES
from gridtide.plans.forecast.sql import PRICE_FORECAST_FEATURES
from gridtide.sinks.tables import Table
from gridtide.workspace import Workspace
from tests.support import (
    HOUR,
    assert_close,
    at,
    split_train_test,
    compute_error_metrics,
    create_df,
    to_sorted_tuples,
    run_sql,
    measure_shuffle,
)

SMALL_FOREST = ForestSettings(depth=3, trees=4, grove_trees=3, partition_rows=1000)


def predict_least_squares(
    train_pdf: pd.DataFrame, eval_pdf: pd.DataFrame
) -> np.ndarray:
    non_constant_cols = [
        feature for feature in FEATURES if train_pdf[feature].nunique() > 1
    ]
    mean = train_pdf[non_constant_cols].mean()
    std = train_pdf[non_constant_cols].std()
    weights = np.linalg.lstsq(
        (train_pdf[non_constant_cols] - mean) / std,
        train_pdf.price - train_pdf.price.mean(),
        rcond=1e-9,
    )[0]
    return (
        (eval_pdf[non_constant_cols] - mean) / std
    ).to_numpy() @ weights + train_pdf.price.mean()


def make_hourly_split(spark, prices):
    rows = [
        ("Z", at("2025-01-01") + n * HOUR, float(n % 10), price)
        for n, price in enumerate(prices)
    ]
    return split_by_time(
        create_df(
            spark, "zone_code string, ts timestamp, x double, price double", rows
        ),
        "zone_code",
    )


@pytest.mark.parametrize("size, test_rows", [(1, 1), (5, 1), (6, 2), (15, 3)])
def test_split_holds_out_last_20_percent_rounded_up(spark, size, test_rows):
    split = make_hourly_split(spark, [1.0] * size)
    assert (split.train_rows, split.test_rows) == (size - test_rows, test_rows)
    split_labels = [label for _, label in to_sorted_tuples(split.rows, "ts", "split")]
    assert split_labels == ["train"] * split.train_rows + ["test"] * test_rows


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_linear_forecast_matches_numpy_least_squares(spark, request, folder):
    folder = request.getfixturevalue(folder)
    train_pdf, test_pdf = split_train_test(
        run_sql(folder, PRICE_FORECAST_FEATURES).to_pandas(), "zone_code"
    )
    result = to_sorted_tuples(
        models.price_linear_forecast(spark, folder),
        "ts",
        "zone_code",
        "actual",
        "predicted",
    )
    assert [row[1:3] for row in result] == list(zip(test_pdf.zone_code, test_pdf.price))
    assert [row[3] for row in result] == pytest.approx(
        predict_least_squares(train_pdf, test_pdf), abs=1e-6
    )


@pytest.mark.parametrize(
    "folder, session", [("sample_dir", "spark"), ("awkward_dir", "splitting_spark")]
)
def test_zone_baselines_match_per_zone_least_squares(request, folder, session):
    folder = request.getfixturevalue(folder)
    session = request.getfixturevalue(session)
    expected = []
    for zone, zone_pdf in (
        run_sql(folder, PRICE_FORECAST_FEATURES).to_pandas().groupby("zone_code")
    ):
        train_pdf, test_pdf = split_train_test(zone_pdf, "zone_code")
        if len(train_pdf):
            rmse = np.sqrt(
                np.mean(
                    (train_pdf.price - predict_least_squares(train_pdf, train_pdf)) ** 2
                )
            )
            baseline_mae, mae, r2 = compute_error_metrics(
                train_pdf, test_pdf, predict_least_squares(train_pdf, test_pdf)
            )
            expected.append(
                (zone, len(train_pdf), len(test_pdf), baseline_mae, rmse, mae, r2)
            )
    assert_close(
        to_sorted_tuples(models.zone_linear_baselines(session, folder)), expected
    )


def test_constant_and_collinear_features_get_zero_weight(spark):
    rows = [
        (0.1, a, b, a - 2 * b, 3 * a + b + 7)
        for a, b in np.random.default_rng(2).normal(5e4, 10, (40, 2)).tolist()
    ]
    train_df = create_df(
        spark, "constant double, a double, b double, mix double, price double", rows
    ).repartition(3)
    model = fit_linear(train_df, ["constant", "a", "b", "mix"])
    assert model.weights == {
        "constant": 0,
        "a": pytest.approx(3),
        "b": pytest.approx(1),
        "mix": 0,
    }
    assert model.intercept == pytest.approx(7, abs=1e-5)


def test_zones_with_fewer_rows_than_features_are_fitted_exactly(spark):
    rng = np.random.default_rng(4)
    rows = [
        (
            f"Z{num_rows}-{trial}",
            at("2025-01-01") + n * HOUR,
            *rng.normal(100, 30, 11).tolist(),
        )
        for num_rows in range(1, 15)
        for trial in range(5)
        for n in range(num_rows)
    ]
    schema = f"zone_code string, ts timestamp, price double, {', '.join(f'{name} double' for name in FEATURES)}"
    train_rmses = to_sorted_tuples(
        models.score_zone_baselines(create_df(spark, schema, rows)), "train_rmse"
    )
    assert len(train_rmses) == 13 * 5 and max(train_rmses) < (1e-6,)


def test_study_models_beat_mean_baseline_and_report_correct_metrics(
    spark, sample_dir, tmp_path
):
    train_pdf, test_pdf = split_train_test(
        run_sql(sample_dir, PRICE_FORECAST_FEATURES).to_pandas(), "zone_code"
    )
    scores = to_sorted_tuples(models.price_forecast_study(spark, sample_dir, tmp_path))
    workspace = Workspace(spark, sample_dir, tmp_path)
    assert [score[0] for score in scores] == ["forest", "linear"]
    for model_name, *score in scores:
        forecast_rows = to_sorted_tuples(
            workspace.table(f"price_{model_name}_forecast").read(),
            "ts",
            "zone_code",
            "predicted",
        )
        baseline_mae, mae, r2 = compute_error_metrics(
            train_pdf, test_pdf, [predicted for *_, predicted in forecast_rows]
        )
        assert_close([score], [(len(train_pdf), len(test_pdf), baseline_mae, mae, r2)])
        assert mae <= 0.8 * baseline_mae

    ranking = to_sorted_tuples(
        workspace.table("price_forest_importance").read(),
        "place",
        "feature",
        "importance",
    )
    ranks, features, importances = map(list, zip(*ranking))
    assert (
        ranks == list(range(1, 11))
        and sorted(features) == sorted(FEATURES)
        and "net_surplus" in features[:3]
    )
    assert (
        importances == sorted(importances, reverse=True)
        and sum(importances) == pytest.approx(1)
        and importances[-1] >= 0
    )


def test_forest_predictions_are_independent_of_partitioning(
    spark, splitting_spark, sample_dir
):
    predictions = to_sorted_tuples(
        models.price_forest_forecast(spark, sample_dir, SMALL_FOREST)
    )
    expected = [
        (zone, ts, step, actual, predicted, actual - predicted)
        for zone_code in sorted({row[0] for row in predictions})
        for step, (zone, ts, actual, predicted) in enumerate(
            [row for row in predictions if row[0] == zone_code][-200:]
        )
    ]
    assert len(expected) < len(predictions)
    assert_close(
        to_sorted_tuples(
            models.forecast_last_200_hours(
                splitting_spark, sample_dir, forest=SMALL_FOREST
            )
        ),
        expected,
    )


def test_forest_has_no_test_leakage_and_predicts_within_training_range(spark):
    split = make_hourly_split(spark, [0.1] * 80 + [1e6] * 20)
    forest = fit_forest(split, ["x"], SMALL_FOREST)
    assert set(
        to_sorted_tuples(predict_test_set(forest, split), "actual", "predicted")
    ) == {(1e6, 0.1)}
    assert to_sorted_tuples(forest.importances(spark)) == [("x", 0.0, 1)]


@pytest.mark.parametrize("size", [50, 5000])
def test_single_outlier_gets_own_leaf_regardless_of_dataset_size(spark, size):
    rows = [
        ("Z", at("2025-01-01") + n * HOUR, float(n == 7), 1000.0 * (n == 7))
        for n in range(size)
    ]
    split = split_by_time(
        create_df(
            spark, "zone_code string, ts timestamp, x double, price double", rows
        ),
        "zone_code",
    )
    forest = fit_forest(
        split, ["x"], ForestSettings(depth=3, trees=20, partition_rows=500)
    )
    assert forest.predict(split.train.where("x = 1")).first().predicted > 300


def make_random_split(spark, num_rows, features):
    """Build a train/test split with 40 possible values per feature and price as a noisy function of the first two."""
    rng = np.random.default_rng(7)
    feature_matrix = rng.integers(0, 40, (num_rows, len(features))).astype(float)
    prices = (
        3 * feature_matrix[:, 0]
        + 50 * np.sin(feature_matrix[:, 1])
        + rng.normal(0, 20, num_rows)
    )
    rows = [
        ("Z", at("2025-01-01") + n * HOUR, *row)
        for n, row in enumerate(np.c_[prices, feature_matrix].tolist())
    ]
    schema = f"zone_code string, ts timestamp, price double, {', '.join(f'{name} double' for name in features)}"
    return split_by_time(create_df(spark, schema, rows), "zone_code")


def test_deep_forest_on_multiple_partitions_has_bounded_shuffle_size(spark):
    features = list("abcdef")
    split = make_random_split(spark, 5000, features)
    settings = ForestSettings(depth=8, trees=4, partition_rows=1000)
    fitted_forests = []
    assert (
        0
        < measure_shuffle(
            spark, lambda: fitted_forests.append(fit_forest(split, features, settings))
        ).bytes
        < 2_000_000
    )
    assert [tree.depth for tree in fitted_forests[0].trees] == [8] * 4


def test_tree_matches_mllib_on_same_bootstrap_sample(spark):
    features = list("abc")
    split = make_random_split(spark, 1000, features)
    forest = fit_forest(
        split, features, ForestSettings(depth=6, trees=1, min_leaf_rows=2)
    )
    train_table = (
        forest.predict(split.train)
        .toArrow()
        .sort_by("row_no")
        .select([*features, "price", "predicted"])
    )
    sample_counts = trees.bootstrap_counts(
        42, 0, trees.TrainingBlock(0, np.empty(0), np.empty(len(train_table)))
    )
    assert sample_counts.mean() == pytest.approx(1, abs=0.1) and (
        sample_counts == 0
    ).mean() == pytest.approx(1 / np.e, abs=0.05)
    sample_df = spark.createDataFrame(
        train_table.take(np.repeat(np.arange(len(train_table)), sample_counts))
    )
    sample_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        sample_df
    )
    mllib_tree = DecisionTreeRegressor(
        labelCol="price", maxDepth=6, maxBins=64, minInstancesPerNode=2
    ).fit(sample_df)
    predicted, expected = zip(
        *to_sorted_tuples(mllib_tree.transform(sample_df), "predicted", "prediction")
    )
    assert predicted == pytest.approx(expected, abs=1e-5)


def test_forest_predictions_are_independent_of_task_memory_budget(spark):
    split = make_random_split(spark, 500, ["a", "b"])
    settings = ForestSettings(depth=4, trees=3, bins=16)
    default_forest = fit_forest(split, ["a", "b"], settings)
    low_memory_forest = fit_forest(
        split, ["a", "b"], replace(settings, histogram_mb=0, grove_trees=1)
    )
    assert to_sorted_tuples(
        predict_test_set(low_memory_forest, split)
    ) == to_sorted_tuples(predict_test_set(default_forest, split))


def test_trees_with_too_few_samples_to_split_do_not_block_others(spark):
    split = make_hourly_split(spark, [0.0, 10.0, 7.0])
    forest = fit_forest(split, ["x"], ForestSettings(depth=3, trees=30))
    assert {tree.depth for tree in forest.trees} == {0, 1}
    assert 5 < predict_test_set(forest, split).first().predicted < 10


def test_forest_fits_single_training_row(spark):
    split = make_hourly_split(spark, [-3.5, 9.0])
    assert to_sorted_tuples(
        predict_test_set(fit_forest(split, ["x"], SMALL_FOREST), split), "predicted"
    ) == [(-3.5,)]


def test_forest_save_and_load_preserves_predictions(spark, tmp_path):
    split = make_hourly_split(spark, [float(n % 10) ** 2 for n in range(200)])
    forest = fit_forest(split, ["x"], SMALL_FOREST)
    Forest(["x"]).save(Table(spark, tmp_path))
    forest.save(Table(spark, tmp_path))
    loaded_forest = Forest.load(Table(spark, tmp_path))
    assert loaded_forest.features == ["x"]
    assert to_sorted_tuples(predict_test_set(loaded_forest, split)) == to_sorted_tuples(
        predict_test_set(forest, split)
    )


def test_empty_training_set_yields_no_predictions(spark):
    split = make_hourly_split(spark, [1.0])
    for model in (
        fit_linear(split.train, ["x"]),
        fit_forest(split, ["x"], SMALL_FOREST),
    ):
        assert predict_test_set(model, split).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        models.price_forecast_study,
        models.price_forest_importance,
        models.forecast_last_200_hours,
        models.zone_linear_baselines,
    ],
)
def test_empty_input_gives_empty_results(spark, empty_dir, job):
    assert to_sorted_tuples(job(spark, empty_dir)) == []
