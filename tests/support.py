"""Test helpers for building small inputs and comparing results."""

import csv
import json
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from statistics import fmean
from typing import NamedTuple
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtide.sinks.tables import Table
from gridtide.sources.landed import SCHEMAS
from gridtide.sources.weather import WEATHER_VARIABLES

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of a landed table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_landed_file(input_dir, table: str, rows) -> None:
    """Append tuples or an Arrow table to a landed table as a new Parquet file."""
    path = Path(input_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(SCHEMAS[table], rows)
    )
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table, path / f".{name}")
    (path / f".{name}").rename(path / name)


def read_parquet_files(directories) -> pa.Table:
    """Read the Parquet files in the given directories into one Arrow table."""
    paths = (
        path for directory in directories for path in Path(directory).glob("*.parquet")
    )
    return pa.concat_tables(pq.ParquetFile(path).read() for path in paths)


def read_csv_rows(directory) -> list[dict]:
    """Recursively read a directory's CSV files with ``csv.DictReader``, in path order."""
    paths = sorted(Path(directory).rglob("*.csv"))
    return [
        row
        for path in paths
        for row in csv.DictReader(path.read_text().splitlines(keepends=True))
    ]


@contextmanager
def folders_read() -> Iterator[set[str]]:
    """Yield a set that records the output table directories read within the context."""
    read_dirs, original_read = set(), Table._read

    def read_spy(table, snapshot, partitions):
        read_dirs.update(
            table._locate(snapshot.folders[partition]) for partition in partitions
        )
        return original_read(table, snapshot, partitions)

    with mock.patch.object(Table, "_read", read_spy):
        yield read_dirs


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run an action and return the total shuffle write records and bytes of its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {n for job in jobs for n in job.stageIds}
    ]
    return ShuffleMetrics(
        sum(s.shuffleWriteRecords() for s in stages),
        sum(s.shuffleWriteBytes() for s in stages),
    )


def run_sql(input_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the landed tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC and nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                column.to_pylist()
                for column in _get_sorted_columns(
                    table.select(columns or table.column_names)
                )
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _get_sorted_columns(actual), _get_sorted_columns(expected)
    ):
        if not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if not _is_close(*pair)
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[0]}"


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of tuples are equal within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_within_rank_error(
    values, probability: float, quantile: float, tail_mean: float | None = None
) -> None:
    """Assert that a quantile and, if given, its lower-tail mean are within a rank error of 0.1%."""
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((probability - 0.001) * count), 1)
    max_rank = min(math.ceil((probability + 0.001) * count) + 1, count)
    assert (
        sorted_values[min_rank - 1] <= quantile <= sorted_values[max_rank - 1]
    ), f"{quantile} is not near the share {probability}"
    if tail_mean is not None:
        assert (
            fmean(sorted_values[:min_rank]) - 1e-9
            <= tail_mean
            <= fmean(sorted_values[:max_rank]) + 1e-9
        ), f"{tail_mean} is no tail mean"


def split_train_test(df: pd.DataFrame, key: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split chronologically into train and test sets, holding out the last 20% of rows (rounded up)."""
    sorted_df = df.sort_values(["ts", key])
    split_index = len(df) - math.ceil(len(df) / 5)
    return sorted_df[:split_index], sorted_df[split_index:]


def compute_error_metrics(
    train: pd.DataFrame, test: pd.DataFrame, predicted
) -> tuple[float, float, float | None]:
    """Return the baseline MAE (predicting the training mean), the model MAE and the model R squared."""
    errors = test.price - list(predicted)
    r2 = (
        1 - (errors**2).mean() / test.price.var(ddof=0)
        if test.price.nunique() > 1
        else None
    )
    return (test.price - train.price.mean()).abs().mean(), errors.abs().mean(), r2


def chunk_json(start: datetime, values) -> str:
    """Build a JSON time series chunk with one value per hour."""
    return json.dumps(
        {
            "series": [
                [int((start + n * HOUR).timestamp() * 1000), value]
                for n, value in enumerate(values)
            ]
        }
    )


def period_xml(
    start: datetime | str | None,
    resolution: str | None,
    amounts,
    tag: str = "price.amount",
) -> str:
    """Build a ``Period`` element with one ``Point`` per amount, omitting fields that are None."""
    start = f"{start:%Y-%m-%dT%H:%MZ}" if isinstance(start, datetime) else start
    points = "".join(
        element_xml("Point", element_xml("position", n) + element_xml(tag, a))
        for n, a in enumerate(amounts, start=1)
    )
    return element_xml(
        "Period",
        element_xml("timeInterval", element_xml("start", start))
        + element_xml("resolution", resolution)
        + points,
    )


def document_xml(*series: str) -> str:
    """Build an XML market document, wrapping each argument in a ``TimeSeries`` element."""
    body = "\n".join(element_xml("TimeSeries", content) for content in series)
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<Document xmlns="urn:example:test">{body}</Document>'


def source_xml(
    psr_type: str | None, start: datetime, resolution: str | None, amounts
) -> str:
    """Build the XML body of a generation time series."""
    return element_xml("MktPSRType", element_xml("psrType", psr_type)) + period_xml(
        start, resolution, amounts, "quantity"
    )


def element_xml(tag: str, content) -> str:
    """Return an XML element, or an empty string if ``content`` is None."""
    return "" if content is None else f"<{tag}>{content}</{tag}>"


def weather_json(local_start: datetime, readings) -> str:
    """Build a JSON weather document from hourly tuples of the four weather variables."""
    times = [f"{local_start + n * HOUR:%Y-%m-%dT%H:%M}" for n in range(len(readings))]
    return json.dumps(
        {"hourly": {"time": times, **dict(zip(WEATHER_VARIABLES, zip(*readings)))}}
    )


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring nullability because Parquet does not preserve it."""
    return [
        (name, str(_cast_to_utc(table[name]).type).replace(" not null", ""))
        for name in table.column_names
    ]


def _get_sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    """Return the columns with rows sorted by non-double columns first, so floating-point noise cannot reorder them."""
    columns = [_cast_to_utc(column) for column in table.columns]
    exact_keys = [
        column
        for column in columns
        if column.type != pa.float64() and not pa.types.is_list(column.type)
    ]
    rounded_keys = [
        column.to_numpy().clip(-1e300, 1e300).round(6)
        for column in columns
        if column.type == pa.float64()
    ]
    sort_keys = pa.table(
        {str(i): key for i, key in enumerate(exact_keys + rounded_keys)}
    )
    indices = pc.sort_indices(
        sort_keys,
        [(name, "ascending") for name in sort_keys.column_names],
        null_placement="at_start",
    )
    return [column.take(indices) for column in columns]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
