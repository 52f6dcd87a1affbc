"""Shared document ingestion flow: parse once, load valid documents and report rejected ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridtide.cluster import checkpoint, run_concurrently
from gridtide.sources.documents import get_rejected_documents
from gridtide.workspace import Workspace


def ingest(
    workspace: Workspace,
    feed: str,
    parsed: DataFrame,
    load: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``load(parsed)`` and write the ``unreadable_<feed>`` report, parsing each document only once."""
    parsed = checkpoint(parsed.drop("payload"))
    loaded, _ = run_concurrently(
        workspace.spark,
        lambda: load(parsed),
        lambda: workspace.report_problems(
            f"unreadable_{feed}", get_rejected_documents(parsed)
        ),
    )
    return loaded
