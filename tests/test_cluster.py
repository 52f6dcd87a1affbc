"""Tests for the shared directory, checkpointing and concurrent actions."""

import threading
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from gridtide.cluster import (
    CHECKPOINT_DIR_CONF,
    checkpoint,
    repartition_across_cores,
    reusable,
    get_shared_dir,
    run_concurrently,
)
from gridtide.workspace import Workspace


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_default_outputs_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )
    assert Path(Workspace(spark, "input").output_dir).parent == shared_dir


def test_checkpoint_cleans_up_shuffle_files(spark):
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    counts_df = (
        spark.range(1000)
        .selectExpr("id % 100 AS key")
        .groupBy("key")
        .count()
        .repartition(3)
    )
    checkpointed_df = checkpoint(counts_df)
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert (
        sorted(checkpointed_df.collect())
        == sorted(counts_df.collect())
        == [(key, 10) for key in range(100)]
    )


def test_reusable_checkpoints_aggregates_but_not_scans(spark, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "stored"))
    scan_df = (
        spark.read.parquet(str(tmp_path / "stored"))
        .filter("id > 2")
        .selectExpr("id % 2 AS odd")
    )
    assert reusable(scan_df) is scan_df
    counts_df = reusable(scan_df.groupBy("odd").count())
    assert counts_df.inputFiles() == [] and reusable(counts_df) is counts_df


def test_repartitions_only_when_input_files_leave_cores_idle(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for name, file_count in (("one file, 100%", 1), ("many", num_cores)):
        spark.range(0, 1000, 1, file_count).write.parquet(str(tmp_path / name))
    assert (
        repartition_across_cores(
            spark.read.parquet(str(tmp_path / "one file, 100%")), "id"
        ).rdd.getNumPartitions()
        == num_cores
    )
    for df in (
        spark.read.parquet(str(tmp_path / "many")),
        spark.range(0, 1000, 1, 2 * num_cores),
    ):
        assert repartition_across_cores(df, "id") is df


def test_configured_shared_dir_is_used_unchanged():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_unconfigured_shared_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(make_mock_session("yarn", None))


def test_actions_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def action():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    assert run_concurrently(spark, action, action) == ["nightly", "nightly"]


def test_exception_is_raised_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
