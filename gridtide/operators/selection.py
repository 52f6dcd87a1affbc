"""Row selection: deduplication by first or latest arrival, top N per group and time range filters.

Per-key selection is applied map-side before the shuffle, so a key that was fetched a million
times sends one candidate per task instead of a million rows to a single reducer.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions import ColumnOrName

ROW_ARRIVAL_ORDER = ["fetched_at", "row_id"]
ENTRY_ARRIVAL_ORDER = ["fetched_at", "fetch_id", "entry_no"]

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def first_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], value_cols: list[str]
) -> DataFrame:
    """Deduplicate by key, keeping ``value_cols`` from the first row by ``order_by``, even if they are null."""
    first_row = F.min(F.struct(*dict.fromkeys([*order_by, *value_cols])))
    return (
        df.groupBy(*keys)
        .agg(first_row.alias("first"))
        .select(*keys, *(f"first.{name}" for name in value_cols))
    )


def select_latest_document_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's rows from the most recently fetched document that contains the key."""
    window = Window.partitionBy(*keys).orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return (
        df.withColumn("age", F.rank().over(window))
        .filter("age = 1")
        .drop("age", "fetched_at", "fetch_id")
    )


def top_n_per_group(
    df: DataFrame,
    keys: list[str],
    order_by: list[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def between(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    ts: str = "ts",
) -> DataFrame:
    """Filter to timestamps in ``[start, end)``. The predicate is pushed down to the Parquet scan."""
    return df.filter(is_between(start, end, ts))


def is_between(
    start: datetime | None = None, end: datetime | None = None, ts: str = "ts"
) -> Column:
    """Return a predicate for timestamps in ``[start, end)``. Pass None to leave either side unbounded."""
    if any(bound is not None and bound.tzinfo is None for bound in (start, end)):
        raise ValueError("start and end need a time zone")
    return (F.col(ts) >= start if start else F.lit(True)) & (
        F.col(ts) < end if end else F.lit(True)
    )


def get_fetch_time_range(df: DataFrame) -> tuple[datetime, datetime]:
    """Return the earliest and latest ``fetched_at``. Jobs use the latest as "now" so reruns are reproducible.

    Both default to the Unix epoch if the table is empty.
    """
    bounds = df.agg(
        F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))
    ).first()
    earliest, latest = (
        _EPOCH + timedelta(microseconds=micros or 0) for micros in bounds
    )
    return earliest, latest
