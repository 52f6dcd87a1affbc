"""Incremental matching of the day-ahead and intraday price streams.

The ``market_quotes`` table stores the earliest quote from each feed per market and hour, so quotes
can be matched however far apart they arrive. ``intraday_spreads`` contains the hours that have a
quote from both feeds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.numbers import is_finite
from gridtide.operators.selection import ROW_ARRIVAL_ORDER
from gridtide.plans.intraday.spreads import select_valid_quotes
from gridtide.streaming.runner import StreamConfig, read_stream, run_stream
from gridtide.workspace import Workspace

_QUOTE = "struct<fetched_at timestamp, row_id bigint, price double>"

QUOTES_SCHEMA = (
    f"market_code string, ts timestamp, day_ahead {_QUOTE}, intraday {_QUOTE}"
)
SPREADS_SCHEMA = "market_code string, ts timestamp, day_ahead_price double, intraday_price double, spread double"

_HOUR = ["market_code", "ts"]


def union_quotes(day_ahead: DataFrame, contracts: DataFrame) -> DataFrame:
    """Union the valid quotes from both feeds; in each row, the other feed's quote column is null."""
    quote = F.struct(*ROW_ARRIVAL_ORDER, "price")
    day_ahead_quotes = day_ahead.filter(is_finite("price")).select(
        *_HOUR, quote.alias("day_ahead")
    )
    intraday_quotes = select_valid_quotes(contracts).select(
        *_HOUR, quote.alias("intraday")
    )
    return day_ahead_quotes.unionByName(intraday_quotes, allowMissingColumns=True)


def apply_quotes(workspace: Workspace, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch of quotes and recompute spreads for the affected dates and markets."""
    quotes = workspace.dated_table("market_quotes", QUOTES_SCHEMA, "market_code")
    spreads = workspace.dated_table("intraday_spreads", SPREADS_SCHEMA, "market_code")
    affected_cells = quotes.upsert(batch, _deduplicate_quotes, batch_id)
    spreads.replace_cells(
        _compute_matched_spreads(quotes.read_cells(affected_cells)), batch_id
    )


def stream_intraday_spread(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Match day-ahead and intraday prices as they arrive and update the spread table."""
    workspace = Workspace(spark, input_dir, output_dir)
    day_ahead = read_stream(workspace, "day_ahead_prices", pace)
    contracts = read_stream(workspace, "intraday_contracts", pace)
    run_stream(
        workspace,
        "intraday_spreads",
        union_quotes(day_ahead, contracts),
        apply_quotes,
        pace,
    )
    return workspace.table("intraday_spreads", SPREADS_SCHEMA).read()


def _deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    by_market_hour = quotes.groupBy(*_HOUR)
    return by_market_hour.agg(
        F.min("day_ahead").alias("day_ahead"), F.min("intraday").alias("intraday")
    )


def _compute_matched_spreads(quotes: DataFrame) -> DataFrame:
    prices = quotes.selectExpr(
        *_HOUR, "day_ahead.price AS day_ahead_price", "intraday.price AS intraday_price"
    )
    return prices.dropna().withColumn(
        "spread", F.col("intraday_price") - F.col("day_ahead_price")
    )
