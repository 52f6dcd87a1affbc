"""Parse each market's hourly generation and consumption from strings and load them by calendar quarter."""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint
from gridtide.functions.aggregates import time_range
from gridtide.functions.clock import (
    MARKET_TIME,
    calendar_columns,
    date_of,
    day_start,
    quarter_of,
)
from gridtide.functions.numbers import parse_number, percent
from gridtide.operators.joins import join_series
from gridtide.operators.selection import ROW_ARRIVAL_ORDER, first_per_key
from gridtide.sinks.dated import DatePartitionedTable
from gridtide.sources.landed import read_landed
from gridtide.workspace import Workspace

log = logging.getLogger(__name__)

GENERATION_SCHEMA = (
    "market_code string, ts timestamp, quarter_start date, total double, wind double, sun double, river double, "
    "geothermal double, renewable double, re_share double"
)
CONSUMPTION_SCHEMA = "market_code string, ts timestamp, quarter_start date, consumption_mwh double, deliveries bigint"

_HOUR = ["market_code", "ts"]
_OUTPUTS = ["total", "wind", "sun", "river", "geothermal"]
_SPARK_FAILURES = (PySparkException, Py4JJavaError)
_LONGEST_QUARTER = timedelta(days=92)


def clean_generation(delivered: DataFrame) -> DataFrame:
    """Parse the first row received per market and hour. ``renewable`` is null if any of its four components is null."""
    numeric_cols = [parse_number(col_name).alias(col_name) for col_name in _OUTPUTS]
    return (
        first_per_key(delivered, _HOUR, ROW_ARRIVAL_ORDER, _OUTPUTS)
        .select(
            *_HOUR, *calendar_columns("quarter_start", zone=MARKET_TIME), *numeric_cols
        )
        .withColumn("renewable", F.expr("wind + sun + river + geothermal"))
        .withColumn("re_share", percent("renewable", "total"))
    )


def clean_consumption(delivered: DataFrame) -> DataFrame:
    """Parse the first value received per market and hour, and record the input row count as ``deliveries``."""
    first_value = F.min_by("consumption_mwh", F.struct(*ROW_ARRIVAL_ORDER))
    return (
        delivered.groupBy(*_HOUR)
        .agg(
            parse_number(first_value).alias("consumption_mwh"),
            F.count("*").alias("deliveries"),
        )
        .select(
            *_HOUR,
            *calendar_columns("quarter_start", zone=MARKET_TIME),
            "consumption_mwh",
            "deliveries",
        )
    )


def quarter_completeness(consumption: DataFrame) -> DataFrame:
    """Summarize rows read, distinct hours, null readings, total consumption and time range per market and quarter."""
    return consumption.groupBy("market_code", "quarter_start").agg(
        F.sum("deliveries").alias("rows_read"),
        F.count("*").alias("hours"),
        F.count_if(F.col("consumption_mwh").isNull()).alias("null_hours"),
        F.sum("consumption_mwh").alias("total_mwh"),
        *time_range(),
    )


def load_quarters(
    table: DatePartitionedTable,
    read: Callable[..., DataFrame],
    clean: Callable[[DataFrame], DataFrame],
    quarter_date: date | None = None,
) -> tuple[list[date], list[str]]:
    """Overwrite the table by local calendar quarter; return the failed quarters and unreadable files.

    ``read(only_files=...)`` returns the raw rows. If ``quarter_date`` is set, only the quarter
    containing it is loaded. All quarters are first attempted in a single pass. If that fails,
    corrupt files are isolated and each quarter is loaded separately from the remaining files.
    A quarter is marked as failed and keeps its existing rows if its load fails, if a corrupt file
    is known to contain rows for it, or if it would lose stored hours while any file is corrupt.
    """

    def read_raw(paths: list[str] | None = None) -> DataFrame:
        return (
            read(only_files=paths)
            if quarter_date is None
            else _filter_to_quarter(read(only_files=paths), quarter_date)
        )

    if _succeeds(lambda: _overwrite_quarters(table, clean(read_raw()))):
        return [], []
    log.warning(
        "%s: loading all quarters together failed; loading them one by one", table.path
    )

    paths = sorted(read().inputFiles())
    corrupt_paths = _find_unreadable_files(read_raw, paths)
    readable_df = read_raw([path for path in paths if path not in corrupt_paths])
    failed_quarters = set()
    for path in corrupt_paths:
        _succeeds(
            lambda path=path: failed_quarters.update(
                _collect_quarters(read_raw([path]))
            )
        )
    if corrupt_paths:
        existing_df = (
            table.read()
            if quarter_date is None
            else _filter_to_quarter(table.read(), quarter_date)
        )
        failed_quarters.update(
            _collect_quarters(
                join_series(
                    existing_df,
                    readable_df.select(*_HOUR).distinct(),
                    _HOUR,
                    "left_anti",
                )
            )
        )
    for quarter in set(_collect_quarters(readable_df)) - failed_quarters:
        if not _succeeds(
            partial(
                _overwrite_quarters,
                table,
                clean(_filter_to_quarter(readable_df, quarter)),
            )
        ):
            failed_quarters.add(quarter)
    return sorted(failed_quarters), corrupt_paths


def realtime_generation_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quarter: date | None = None,
) -> DataFrame:
    """Load hourly generation by quarter: deduplicate, parse numeric strings and sum renewable output."""
    workspace = Workspace(spark, input_dir, output_dir)
    return _load(
        workspace, "realtime_generation", GENERATION_SCHEMA, clean_generation, quarter
    )


def realtime_consumption_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quarter: date | None = None,
) -> DataFrame:
    """Load hourly consumption by quarter and return completeness metrics per market and quarter."""
    workspace = Workspace(spark, input_dir, output_dir)
    loaded = _load(
        workspace,
        "realtime_consumption",
        CONSUMPTION_SCHEMA,
        clean_consumption,
        quarter,
    )
    return quarter_completeness(loaded)


def _load(
    workspace: Workspace,
    name: str,
    schema: str,
    clean: Callable[[DataFrame], DataFrame],
    quarter_date: date | None,
) -> DataFrame:
    spark = workspace.spark
    table = workspace.dated_table(
        name, schema, "market_code", date_of("ts", MARKET_TIME)
    )
    quarters, paths = load_quarters(
        table,
        partial(read_landed, spark, workspace.input_dir, name),
        clean,
        quarter_date,
    )
    failed_quarters = spark.tvf.explode(F.lit(quarters).cast("array<date>")).toDF(
        "quarter_start"
    )
    failed_files = spark.tvf.explode(F.lit(paths).cast("array<string>")).toDF("file")
    workspace.report_problems(f"failed_{name}_quarters", failed_quarters)
    workspace.report_problems(f"unreadable_{name}_files", failed_files)
    return table.read()


def _overwrite_quarters(table: DatePartitionedTable, rows: DataFrame) -> None:
    rows = checkpoint(rows)
    if quarters := _collect_quarters(rows):
        table.replace_days(
            rows,
            quarters[0],
            quarters[-1] + _LONGEST_QUARTER,
            F.col("quarter_start").isin(quarters),
        )


def _collect_quarters(rows: DataFrame) -> list[date]:
    return sorted(
        start
        for (start,) in rows.select(quarter_of("ts", MARKET_TIME)).distinct().collect()
    )


def _find_unreadable_files(
    read: Callable[[list[str]], DataFrame], paths: list[str]
) -> list[str]:
    """Recursively bisect ``paths`` to find the files that fail a full scan."""
    if _succeeds(lambda: read(paths).write.format("noop").mode("append").save()):
        return []
    mid = len(paths) // 2
    return (
        _find_unreadable_files(read, paths[:mid])
        + _find_unreadable_files(read, paths[mid:])
        if mid
        else paths
    )


def _succeeds(action: Callable[[], None]) -> bool:
    try:
        action()
    except _SPARK_FAILURES as error:
        log.warning(
            "a step of the load failed: %s", " ".join(str(error).splitlines()[:2])
        )
        return False
    return True


def _filter_to_quarter(rows: DataFrame, quarter_date: date) -> DataFrame:
    start = F.trunc(F.lit(quarter_date), "quarter")
    ts = F.col("ts")
    return rows.filter(
        (ts >= day_start(start, MARKET_TIME))
        & (ts < day_start(F.add_months(start, 3), MARKET_TIME))
    )
