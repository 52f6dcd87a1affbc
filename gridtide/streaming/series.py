"""Streaming ingestion of series chunk documents."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.cluster import checkpoint, run_concurrently
from gridtide.functions.numbers import round_to_cents
from gridtide.operators.selection import ENTRY_ARRIVAL_ORDER, first_per_key
from gridtide.sinks.dated import DatePartitionedTable
from gridtide.sources.documents import get_rejected_documents
from gridtide.sources.series import parse_chunks, series_readings
from gridtide.streaming.runner import StreamConfig, read_stream, run_stream
from gridtide.workspace import Workspace

# Each reading is stored with its arrival order, so that an earlier fetch in a later batch can replace it.
READINGS_SCHEMA = (
    "zone_code string, filter_code int, ts timestamp, reading double, fetched_at timestamp, fetch_id bigint, "
    "entry_no int"
)

_KEY = ["zone_code", "filter_code", "ts"]


def apply_chunks(workspace: Workspace, chunks: DataFrame, batch_id: int) -> None:
    """Upsert a batch into ``series_readings`` and quarantine rejected documents in ``unreadable_chunks``."""
    parsed = checkpoint(parse_chunks(chunks).drop("payload"))
    readings = series_readings(parsed).withColumn("reading", round_to_cents("reading"))
    run_concurrently(
        workspace.spark,
        lambda: _readings_table(workspace).upsert(
            readings, _deduplicate_readings, batch_id
        ),
        lambda: workspace.table("unreadable_chunks").append(
            get_rejected_documents(parsed), batch_id
        ),
    )


def stream_series_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Ingest chunk documents as they land, keeping the earliest fetched value per series and hour."""
    workspace = Workspace(spark, input_dir, output_dir)
    run_stream(
        workspace,
        "series_readings",
        read_stream(workspace, "series_chunks", pace),
        apply_chunks,
        pace,
    )
    return _readings_table(workspace).read().select(*_KEY, "reading", "fetch_id")


def _readings_table(workspace: Workspace) -> DatePartitionedTable:
    return workspace.dated_table("series_readings", READINGS_SCHEMA, "zone_code")


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return first_per_key(
        readings, _KEY, ENTRY_ARRIVAL_ORDER, ["reading", *ENTRY_ARRIVAL_ORDER]
    )
