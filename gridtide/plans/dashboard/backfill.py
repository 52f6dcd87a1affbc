"""Backfill the zone price, generation mix and bid history tables by time range."""

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import run_concurrently
from gridtide.functions.clock import calendar_columns
from gridtide.operators.selection import between, is_between
from gridtide.plans.bidding.features import read_joined_hours
from gridtide.plans.dashboard.generation_mix import generation_mix
from gridtide.plans.dashboard.market_prices import zone_price_rows
from gridtide.plans.ingest import ingest
from gridtide.plans.landing.weather import archive_hours, parse_archive
from gridtide.sinks.dated import DatePartitionedTable
from gridtide.sinks.tables import get_schema_ddl
from gridtide.sources.market_xml import (
    document_points,
    parse_generation_documents,
    parse_price_documents,
)
from gridtide.workspace import Workspace

TimeRange = tuple[datetime | None, datetime | None]

# Table name -> (series key, column averaged in the summary). Tables are stored under ``history/``.
TABLES = {
    "prices_europe": ("zone_code", "price_eur_mwh"),
    "generation_mix": ("zone_code", "total_generation_mw"),
    "bid_history": ("market_code", "price"),
}


def overwrite_time_range(
    table: DatePartitionedTable,
    rows: DataFrame,
    start: datetime | None,
    end: datetime | None,
) -> None:
    """Atomically overwrite the table's rows in ``[start, end)``. Either bound may be ``None`` (unbounded)."""
    start_date = start.astimezone(timezone.utc).date() if start else date.min
    end_date = end.astimezone(timezone.utc).date() if end else date.max
    table.replace_days(
        between(rows, start, end), start_date, end_date, is_between(start, end)
    )


def backfill_time_ranges(workspace: Workspace, spans: Sequence[TimeRange]) -> None:
    """Backfill the three tables for each time range in order, tagging rows with the range's ``load_no``.

    Ranges filter on delivery time, so a document that crosses a boundary contributes rows to both sides.
    Documents are parsed once for all ranges, and those that fail to parse are reported.
    """
    spark, read = workspace.spark, workspace.read

    def ingest_points(feed: str, parse) -> DataFrame:
        return ingest(workspace, feed, parse(read(feed)), document_points)

    def build_bid_history() -> DataFrame:
        weather = ingest(
            workspace,
            "weather_documents",
            parse_archive(read("weather_documents")),
            archive_hours,
        )
        return read_joined_hours(spark, workspace.input_dir, weather)

    builders = {
        "prices_europe": lambda: zone_price_rows(
            ingest_points("price_documents", parse_price_documents)
        ),
        "generation_mix": lambda: generation_mix(
            ingest_points("generation_documents", parse_generation_documents)
        ),
        "bid_history": build_bid_history,
    }

    def backfill_table(name: str) -> None:
        rows = builders[name]()
        for load_no, time_range in enumerate(spans, start=1):
            batch = rows.withColumn("load_no", F.lit(load_no))
            overwrite_time_range(
                workspace.dated_table(
                    f"history/{name}", get_schema_ddl(batch), TABLES[name][0]
                ),
                batch,
                *time_range,
            )

    run_concurrently(spark, *(partial(backfill_table, name) for name in TABLES))


def parse_time_ranges(text: str) -> list[TimeRange]:
    """Parse time ranges such as ``2026-01-01..2026-04-01,..2026-03-15``, treating dates as midnight UTC."""

    def parse_bound(iso_date: str) -> datetime | None:
        return (
            datetime.combine(
                date.fromisoformat(iso_date), datetime.min.time(), timezone.utc
            )
            if iso_date
            else None
        )

    return [
        (parse_bound(start), parse_bound(end))
        for start, end in (part.strip().split("..") for part in text.split(","))
    ]


def history_range_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    spans: str = "2026-01-01..2026-04-01, ..2026-03-15, 2026-03-29..",
) -> DataFrame:
    """Backfill zone prices, generation mix and bid history for ``spans``, leaving other dates untouched.

    Returns the latest load number, row count and average value per table, area and UTC date.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    backfill_time_ranges(workspace, parse_time_ranges(spans))

    def read_history(name: str, area_column: str, value_column: str) -> DataFrame:
        table = workspace.table(
            f"history/{name}",
            f"{area_column} string, ts timestamp, {value_column} double, load_no int",
        )
        return table.read().select(
            F.lit(name), area_column, *calendar_columns("date"), "load_no", value_column
        )

    rows = reduce(
        DataFrame.union,
        (read_history(name, *columns) for name, columns in TABLES.items()),
    )
    return (
        rows.toDF("table_name", "area_code", "date", "load_no", "value")
        .groupBy("table_name", "area_code", "date")
        .agg(
            F.max("load_no").alias("load_no"),
            F.count("*").alias("row_count"),
            F.avg("value").alias("avg_value"),
        )
    )
