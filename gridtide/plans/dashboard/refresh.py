"""Scheduled entry point that refreshes all six dashboard tables and their CSV exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import run_concurrently
from gridtide.functions.clock import date_of
from gridtide.plans.dashboard.generation_mix import generation_mix_build
from gridtide.plans.dashboard.market_prices import multi_zone_price_build, publish_pivot
from gridtide.plans.dashboard.merge import publish_daily_summary, publish_merged
from gridtide.plans.dashboard.price_history import price_history_refresh
from gridtide.plans.dashboard.tables import SCHEMAS, dashboard_table, export_table
from gridtide.workspace import Workspace

# Tables within a step are built concurrently and depend only on landed input or earlier steps.
STEPS = [
    ["prices_daily", "generation_mix", "prices_europe"],
    ["merged_dataset", "prices_pivot"],
    ["daily_summary"],
]


def daily_refresh_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Publish and export the six dashboard tables, or ``only`` the named one, and return a summary of all six.

    Each table is updated atomically and each job is idempotent, so a run that is
    interrupted at any point can simply be restarted.
    """
    if only is not None and only not in SCHEMAS:
        raise ValueError(
            f"no dashboard table is named {only}; there are {', '.join(SCHEMAS)}"
        )
    workspace = Workspace(spark, input_dir, output_dir)

    pending_exports = []
    for table_names in [[only]] if only else STEPS:
        run_concurrently(
            spark,
            *(partial(_build_table, workspace, name) for name in table_names),
            *pending_exports,
        )
        pending_exports = [
            partial(export_table, workspace, name) for name in table_names
        ]
    run_concurrently(spark, *pending_exports)
    return reduce(
        DataFrame.union, (_summarize_table(workspace, name) for name in SCHEMAS)
    )


def _build_table(workspace: Workspace, name: str) -> None:
    job_args = (workspace.spark, workspace.input_dir, workspace.output_dir)
    match name:
        case "prices_daily":
            price_history_refresh(*job_args)
        case "generation_mix":
            generation_mix_build(*job_args)
        case "prices_europe":
            multi_zone_price_build(*job_args)
        case "prices_pivot":
            publish_pivot(workspace, dashboard_table(workspace, "prices_europe").read())
        case "merged_dataset":
            publish_merged(workspace)
        case "daily_summary":
            publish_daily_summary(
                workspace, dashboard_table(workspace, "merged_dataset").read()
            )


def _summarize_table(workspace: Workspace, name: str) -> DataFrame:
    rows = dashboard_table(workspace, name).read()
    date_column = F.col("date") if "date" in rows.columns else date_of("ts")
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    )
