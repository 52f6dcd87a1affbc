"""Weekly chunks of hourly series: ``{"series": [[epoch_ms, value], ...]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint
from gridtide.functions.clock import is_valid_epoch_seconds
from gridtide.functions.numbers import finite_or_null
from gridtide.operators.joins import join_group_aggregates
from gridtide.operators.selection import ENTRY_ARRIVAL_ORDER, top_n_per_group
from gridtide.sources.documents import (
    parse_json_payload,
    explode_valid_entries,
    validate_documents,
)

# Maps each series name to the feed's filter code.
FILTER_CODES = {"price": 4169, "wind": 4067, "solar": 4068, "consumption": 410}

_SERIES_KEYS = ["zone_code", "filter_code"]


def select_latest_chunks(
    chunks: DataFrame, series_names: list[str], num_weeks: int
) -> DataFrame:
    """Return all fetches of the latest ``num_weeks`` chunks for each zone and requested series.

    A cutoff is computed per series without reading any payloads. The minimum cutoff is pushed down
    to the scan, and the per-series cutoffs filter out the remaining older chunks as they are read.
    """
    chunks = chunks.filter(
        F.col("filter_code").isin([FILTER_CODES[name] for name in series_names])
    )
    latest = top_n_per_group(
        chunks.select(*_SERIES_KEYS, "chunk_ms").distinct(),
        _SERIES_KEYS,
        [F.desc("chunk_ms")],
        num_weeks,
    )
    cutoffs = checkpoint(
        latest.groupBy(*_SERIES_KEYS).agg(F.min("chunk_ms").alias("cutoff_ms"))
    )
    recent = chunks.filter(
        F.col("chunk_ms") >= (cutoffs.agg(F.min("cutoff_ms")).first()[0] or 0)
    )
    return (
        join_group_aggregates(recent, cutoffs, _SERIES_KEYS, "fetch_id")
        .filter("chunk_ms >= cutoff_ms")
        .drop("cutoff_ms")
    )


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse and validate chunks; every entry must pair an epoch timestamp with a number or null."""
    parsed = parse_json_payload(chunks, "series array<array<double>>").withColumn(
        "entries", F.col("document.series")
    )
    return validate_documents(
        parsed,
        F.col("fits")
        & (F.col("entries").isNull() | F.forall("entries", _is_valid_pair)),
    )


def pair_columns(pair: str) -> list[Column]:
    """Extract the ``ts`` and ``reading`` columns from a pair in a valid chunk."""
    ts = F.timestamp_millis(F.get(pair, 0).cast("long"))
    return [ts.alias("ts"), finite_or_null(F.get(pair, 1)).alias("reading")]


def series_readings(parsed: DataFrame) -> DataFrame:
    """Return one row per non-null ``reading``, with its series keys, ``ts`` and arrival order columns."""
    pairs = explode_valid_entries(parsed).select(
        *_SERIES_KEYS, *pair_columns("entry"), *ENTRY_ARRIVAL_ORDER
    )
    return pairs.filter(F.col("reading").isNotNull())


def _is_valid_pair(pair: Column) -> Column:
    epoch_ms = F.get(pair, 0)
    return (
        (F.size(pair) == 2)
        & (epoch_ms == F.rint(epoch_ms))
        & is_valid_epoch_seconds(epoch_ms / 1000)
    )
