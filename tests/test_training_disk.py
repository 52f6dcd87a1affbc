"""Test disk usage in the shared directory during and after training. All data is synthetic."""

import os
from contextlib import suppress
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gridtide.cluster import materialize, scratch_tables, get_shared_dir
from gridtide.models import forest
from gridtide.models.forest import ForestSettings, fit_forest
from gridtide.models.split import split_by_time, split_features
from gridtide.plans.bidding import report
from gridtide.plans.bidding.features import read_bid_split
from gridtide.plans.forecast import models
from gridtide.sources.landed import SCHEMAS
from gridtide.sources.series import FILTER_CODES
from tests.support import (
    HOUR,
    create_arrow_table,
    assert_same_rows,
    at,
    chunk_json,
    write_landed_file,
)

NUM_HOURS = 4200
SMALL_FOREST = ForestSettings(depth=1, trees=2)


def get_data_file_sizes(spark) -> dict[str, int]:
    """Return the size of each data file in the shared directory, skipping any that Spark deletes concurrently."""
    sizes = {}
    for directory, _, names in os.walk(get_shared_dir(spark)):
        for path in (
            os.path.join(directory, name) for name in names if name.startswith("part-")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


def get_bytes_written_since(spark, files_before: dict[str, int]) -> int:
    return sum(
        size
        for path, size in get_data_file_sizes(spark).items()
        if path not in files_before
    )


def make_random_hourly_df(spark):
    random_exprs = (
        f"rand({seed}) AS {name}" for seed, name in enumerate(["price", "a", "b"])
    )
    return spark.range(0, NUM_HOURS, 1, 1).selectExpr(
        "'Z' AS zone_code", "timestamp_seconds(id * 3600) AS ts", *random_exprs
    )


@pytest.mark.parametrize("level_mb", [0, 1])
def test_batched_training_fits_same_forest_with_lower_peak_disk_usage(
    spark, monkeypatch, level_mb
):
    split = split_by_time(make_random_hourly_df(spark), "zone_code")
    partition_rows = -(-split.train_rows // spark.sparkContext.defaultParallelism)
    settings = ForestSettings(
        depth=6, trees=100, bins=256, grove_trees=50, partition_rows=partition_rows
    )

    def fit_and_measure_peak(settings: ForestSettings) -> tuple[forest.Forest, int]:
        files_before = get_data_file_sizes(spark)
        usage_samples = []

        def materialize_spy(rows, path):
            materialized_df = materialize(rows, path)
            usage_samples.append(get_bytes_written_since(spark, files_before))
            return materialized_df

        monkeypatch.setattr(forest, "materialize", materialize_spy)
        return fit_forest(split, ["a", "b"], settings), max(usage_samples)

    baseline_model, baseline_peak_bytes = fit_and_measure_peak(settings)
    batched_model, batched_peak_bytes = fit_and_measure_peak(
        replace(settings, level_mb=level_mb)
    )
    np.testing.assert_equal(batched_model.trees, baseline_model.trees)
    assert batched_peak_bytes < (0.6 if level_mb == 0 else 1) * baseline_peak_bytes


@pytest.mark.parametrize(
    "partitions, cores, sizes", [(1, 12, [10]), (4, 8, [2] * 5), (22, 12, [1] * 10)]
)
def test_schedules_smallest_batches_that_saturate_cores(partitions, cores, sizes):
    batches = forest._schedule_tree_groups(10, partitions, cores)
    assert list(map(len, batches)) == sizes and np.concatenate(
        batches
    ).tolist() == list(range(10))


def test_intermediate_files_are_deleted_before_features_are_sorted(spark):
    hourly_df = make_random_hourly_df(spark)
    files_before = get_data_file_sizes(spark)
    intermediate_files = set()

    def build_features(store):
        materialized_df = store(hourly_df)
        intermediate_files.update(get_data_file_sizes(spark).keys() - files_before)
        return materialized_df

    with scratch_tables(spark) as store:

        def check_cleanup_and_store(rows):
            assert intermediate_files and intermediate_files.isdisjoint(
                get_data_file_sizes(spark)
            )
            return store(rows)

        split = split_features(
            spark, build_features, "zone_code", check_cleanup_and_store
        )
        assert len(get_data_file_sizes(spark).keys() - files_before) == len(
            split.rows.inputFiles()
        )
        assert_same_rows(split.rows, split_by_time(hourly_df, "zone_code").rows)


@pytest.mark.parametrize("job", [report.bid_risk_summary, report.daily_bid_report])
def test_bidding_stores_one_copy_of_history_and_cleans_it_up(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    files_before = get_data_file_sizes(spark)
    history_files = set()

    def read_bid_split_spy(*args):
        split = read_bid_split(*args)
        history_files.update(get_data_file_sizes(spark).keys() - files_before)
        return split

    monkeypatch.setattr(report, "read_bid_split", read_bid_split_spy)
    result_df = job(spark, awkward_dir, tmp_path, forest=SMALL_FOREST)
    assert len(
        set(map(os.path.dirname, history_files))
    ) == 1 and history_files.isdisjoint(get_data_file_sizes(spark))
    assert result_df.collect()


@pytest.fixture(scope="module")
def chunks_dir(spark, tmp_path_factory) -> str:
    """Return an input directory with four series of random readings for one zone."""
    rng = np.random.default_rng(3)
    input_dir = tmp_path_factory.mktemp("chunks")
    weeks = [
        (code, at("2025-01-06") + hour * HOUR)
        for code in FILTER_CODES.values()
        for hour in range(0, NUM_HOURS, 168)
    ]
    chunks = [
        {
            "fetch_id": fetch_id,
            "fetched_at": at("2026-01-01"),
            "zone_code": "Z",
            "filter_code": code,
            "chunk_ms": int(start.timestamp() * 1000),
            "http_status": 200,
            "payload": chunk_json(start, rng.random(168).tolist()),
        }
        for fetch_id, (code, start) in enumerate(weeks)
    ]
    write_landed_file(
        input_dir,
        "series_chunks",
        pa.Table.from_pylist(
            chunks, create_arrow_table(SCHEMAS["series_chunks"], []).schema
        ),
    )
    return str(input_dir)


def assert_no_training_data_on_disk(spark, job, input_dir: str, rows: int) -> None:
    """Assert that the job leaves less on disk than one copy of the data (eight bytes per random reading)."""
    files_before = get_data_file_sizes(spark)
    result_df = job(spark, input_dir, forest=SMALL_FOREST)
    assert (
        get_bytes_written_since(spark, files_before) < 8 * len(FILTER_CODES) * NUM_HOURS
    )
    assert len(result_df.collect()) == rows


def test_forest_forecast_cleans_up_training_data(spark, chunks_dir):
    assert_no_training_data_on_disk(
        spark, models.price_forest_forecast, chunks_dir, rows=807
    )


def test_forecast_study_cleans_up_training_data(spark, chunks_dir):
    assert_no_training_data_on_disk(
        spark, models.price_forecast_study, chunks_dir, rows=2
    )


def test_feature_importance_cleans_up_training_data(spark, chunks_dir):
    assert_no_training_data_on_disk(
        spark, models.price_forest_importance, chunks_dir, rows=10
    )


def test_latest_predictions_clean_up_training_data(spark, chunks_dir):
    assert_no_training_data_on_disk(
        spark, models.forecast_last_200_hours, chunks_dir, rows=200
    )
