"""Micro-batch execution of streaming queries, resuming from the last checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from gridtide.sinks.tables import RetentionPolicy
from gridtide.sources.landed import stream_landed
from gridtide.workspace import Workspace


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and retention settings. By default a stream processes all available data in one batch and stops.

    Of the snapshots that a run writes and then supersedes, each table retains the latest ``kept_states``.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    kept_states: int = 10


def read_stream(workspace: Workspace, table: str, config: StreamConfig) -> DataFrame:
    """Read a landed input table as a stream."""
    return stream_landed(
        workspace.spark, workspace.input_dir, table, config.files_per_batch
    )


def run_stream(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    apply_batch: Callable[[Workspace, DataFrame, int], None],
    config: StreamConfig,
) -> None:
    """Call ``apply_batch`` on each micro-batch. The checkpoint is stored with the tables to keep them in sync."""
    trigger = (
        {"processingTime": f"{config.poll_seconds} seconds"}
        if config.poll_seconds
        else {"availableNow": True}
    )
    writer = df.writeStream.option(
        "checkpointLocation", workspace.path("progress", name)
    ).trigger(**trigger)
    stream_workspace = Workspace(
        workspace.spark,
        workspace.input_dir,
        workspace.output_dir,
        RetentionPolicy(config.kept_states),
    )
    writer.foreachBatch(
        partial(apply_batch, stream_workspace)
    ).start().awaitTermination()
