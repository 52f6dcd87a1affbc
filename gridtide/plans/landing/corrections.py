"""Upsert price corrections into the current price table.

Batches may arrive out of order or be replayed. ``price_deliveries`` stores the deduplicated history
of received rows, and the ``current_prices`` date partitions affected by a batch are recomputed from
it. Both steps are idempotent, so a load that fails between them can be recovered by rerunning it.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import reusable
from gridtide.functions.numbers import is_finite
from gridtide.operators.selection import (
    ROW_ARRIVAL_ORDER,
    get_fetch_time_range,
    between,
)
from gridtide.sinks.dated import PARTITION_COLUMN, DatePartitionedTable
from gridtide.sources.landed import SCHEMAS
from gridtide.workspace import Workspace

CURRENT_SCHEMA = (
    "zone_code string, ts timestamp, price_eur_mwh double, first_price double, is_corrected boolean, "
    "deliveries bigint, updated_at timestamp"
)


def filter_valid_prices(batch: DataFrame) -> DataFrame:
    """Keep only rows with a finite price."""
    return batch.filter(is_finite("price_eur_mwh"))


def current_prices(deliveries: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest and first prices, and whether they differ, per zone, timestamp and any ``extra_keys``."""
    delivery = F.struct(*ROW_ARRIVAL_ORDER, F.col("price_eur_mwh").alias("price"))
    first, last = F.min(delivery), F.max(delivery)
    return deliveries.groupBy(*extra_keys, "zone_code", "ts").agg(
        last["price"].alias("price_eur_mwh"),
        first["price"].alias("first_price"),
        (last["price"] != first["price"]).alias("is_corrected"),
        F.count("*").alias("deliveries"),
        last["fetched_at"].alias("updated_at"),
    )


def upsert_prices(workspace: Workspace, batch: DataFrame) -> DatePartitionedTable:
    """Upsert a batch of ``zone_prices`` rows and return the current table. Rows without a finite price are ignored."""
    deliveries = workspace.dated_table(
        "price_deliveries", SCHEMAS["zone_prices"], "zone_code"
    )
    current = workspace.dated_table("current_prices", CURRENT_SCHEMA, "zone_code")
    valid_prices = reusable(filter_valid_prices(batch))
    cells = deliveries.cells_of(valid_prices)
    deliveries.replace_cells(
        deliveries.read_cells(cells).unionByName(valid_prices),
        None,
        lambda df: df.distinct(),
    )
    current.replace_cells(
        deliveries.read_cells(cells),
        None,
        lambda df: current_prices(df, PARTITION_COLUMN),
    )
    return current


def price_correction_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert into ``current_prices`` in ``loads`` equal fetch-time intervals; return it with corrections flagged."""
    workspace = Workspace(spark, input_dir, output_dir)
    prices = workspace.read("zone_prices")
    first, last = get_fetch_time_range(prices)
    boundaries = [
        None,
        *(first + (last - first) * index / loads for index in range(1, loads)),
        None,
    ]
    for start, end in pairwise(boundaries):
        current = upsert_prices(workspace, between(prices, start, end, ts="fetched_at"))
    return current.read()
