"""Cluster utilities for shared storage, checkpointing and parallelism."""

import io
import itertools
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridtide import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# Assumed input split size, used to estimate the number of tasks per file.
_BYTES_PER_TASK = 32 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()

# Per-session stack of config values saved by active context managers; the first is the user's original value.
_saved_cleanup_confs: dict[SparkSession, list[str]] = {}

_contexts_with_package = WeakSet()
_ship_package_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and files.is_in_dir(spark, current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtide-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to survive executor loss, and clean up shuffle files."""
    get_shared_dir(rows.sparkSession)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one with select("*").
        return rows.select("*").checkpoint()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return files.join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet to survive executor loss, clean up shuffle files and read the result back."""
    spark = rows.sparkSession
    path = path or new_shared_path(spark, "step")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits."""
    counter = itertools.count()
    with files.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        yield lambda rows: materialize(rows, files.join(temp_dir, str(next(counter))))


def reusable(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for cheap reuse, unless the plan only projects and filters stored data."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        rows
        if plan.nodeName() in ("LogicalRelation", "LogicalRDD")
        else checkpoint(rows)
    )


def repartition_across_cores(rows: DataFrame, id_col: str) -> DataFrame:
    """Repartition input that has fewer splits than cores. Use before work that costs far more than the shuffle."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if paths:
        n_tasks = sum(
            math.ceil(files.size(spark, path) / _BYTES_PER_TASK)
            for path in paths[:n_cores]
        )
    else:
        n_tasks = rows.rdd.getNumPartitions()
    return rows if n_tasks >= n_cores else rows.repartition(n_cores, id_col)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc in _contexts_with_package:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for name, source in _iter_module_sources(
                resources.files("gridtide"), "gridtide"
            ):
                zip_file.writestr(name, source)
        path = f"{new_shared_path(spark, 'gridtide')}.zip"
        files.create_file_atomically(spark, path, archive.getvalue())
        sc.addPyFile(path)
        _contexts_with_package.add(sc)


def _iter_module_sources(
    package_dir: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Under concurrent use, the last thread to exit restores the setting."""
    with _setup_lock:
        _saved_cleanup_confs.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _setup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_cleanup_confs[spark].pop())
            if not _saved_cleanup_confs[spark]:
                del _saved_cleanup_confs[spark]
