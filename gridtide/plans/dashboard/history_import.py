"""Import prices from a legacy system's history files, ignoring their feature columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide import files
from gridtide.cluster import checkpoint
from gridtide.operators.joins import join_series
from gridtide.operators.selection import first_per_key
from gridtide.plans.dashboard.price_history import HOUR, PRICE, set_prices
from gridtide.plans.dashboard.tables import history_table
from gridtide.sources.stored_prices import (
    FEATURE_FIELDS,
    parse_lines,
    read_history_files,
    stored_prices,
)
from gridtide.workspace import Workspace


def import_history_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Upsert lines from ``read_history_files`` into ``prices_daily`` and return reconciliation counts per zone.

    Lines are deduplicated by zone and timestamp, keeping the first valid one, which overrides any existing
    price. Only new or changed prices are written, so the import is idempotent. Invalid lines go to the
    ``rejected_history_lines`` report.
    """
    table = history_table(workspace)
    lines = checkpoint(parse_lines(lines))
    workspace.report_problems(
        "rejected_history_lines",
        lines.filter("NOT is_valid").select("zone_code", "text"),
    )
    incoming = checkpoint(
        first_per_key(stored_prices(lines), HOUR, ["line_id"], [PRICE])
    )
    existing = table.read_cells(table.cells_of(incoming)).select(
        *HOUR, F.col(PRICE).alias("known")
    )
    joined = checkpoint(join_series(incoming, existing, HOUR, "left"))
    is_unchanged = F.col(PRICE) == F.col("known")
    set_prices(table, joined.filter(~is_unchanged.eqNullSafe(True)).drop("known"))

    line_stats = lines.groupBy("zone_code").agg(
        F.count("*").alias("lines_read"),
        F.count_if(~F.col("is_valid")).alias("rejected_lines"),
    )
    upsert_stats = joined.groupBy("zone_code").agg(
        F.count_if(is_unchanged.isNull()).alias("added_hours"),
        F.count_if(~is_unchanged).alias("changed_hours"),
        F.count_if(is_unchanged).alias("equal_hours"),
    )
    table_stats = table.read().groupBy("zone_code")
    table_stats = table_stats.agg(
        F.count("*").alias("total_hours"), F.avg("price_ma7d").alias("avg_ma7d")
    )
    line_count_columns = line_stats.columns[1:]
    hour_count_columns = [*upsert_stats.columns[1:], "total_hours"]
    duplicate_count = F.expr(
        "lines_read - rejected_lines - added_hours - changed_hours - equal_hours"
    )
    return (
        line_stats.join(upsert_stats, "zone_code", "left")
        .join(table_stats, "zone_code", "full")
        .fillna(0, [*line_count_columns, *hour_count_columns])
        .select(
            "zone_code",
            *line_count_columns,
            duplicate_count.alias("repeated_lines"),
            *hour_count_columns,
            "avg_ma7d"
        )
    )


def history_file_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feature_fields: int = FEATURE_FIELDS,
) -> DataFrame:
    """Upsert CSVs under ``price_history/zone_code=<zone>/`` into ``prices_daily`` and return reconciliation counts."""
    lines = read_history_files(
        spark, files.join(input_dir, "price_history"), feature_fields
    )
    return import_history_lines(Workspace(spark, input_dir, output_dir), lines)
