"""Rolling, lag and return features, recomputed incrementally when a past hour changes.

Alongside ``zone_features``, the stream maintains the underlying hourly prices. Each batch reads only
the prices around the hours it updates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec

from gridtide.functions.numbers import round_float_noise
from gridtide.operators.ordered import with_row_window_columns
from gridtide.operators.price_features import (
    HOURS_PER_WEEK,
    lag_columns,
    return_column,
    rolling_columns,
)
from gridtide.plans.zones.hourly import filter_priced_readings
from gridtide.sinks.mending import refresh_incrementally
from gridtide.streaming.runner import StreamConfig, read_stream, run_stream
from gridtide.streaming.zone_summaries import HOURLY_SCHEMA, update_hourly_means
from gridtide.workspace import Workspace

FEATURES_SCHEMA = (
    "zone_code string, ts timestamp, price double, price_ma24h double, price_ma7d double, price_std24h double, "
    "price_lag24 double, price_lag48 double, price_lag168 double, price_return_pct double"
)


def zone_features(hourly_means: DataFrame) -> DataFrame:
    """Return hourly prices with rolling statistics, lags and returns, all computed over row-based windows."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            **rolling_columns("price", window),
            **lag_columns("price", window),
            **return_column("price", window),
        }

    prices = hourly_means.select(
        "zone_code", "ts", round_float_noise("avg_price").alias("price")
    )
    return with_row_window_columns(
        prices, ["zone_code"], HOURS_PER_WEEK, build_features
    )


def apply_readings(workspace: Workspace, readings: DataFrame, batch_id: int) -> None:
    """Merge a batch into the hourly prices and recompute the affected rows of ``zone_features``."""
    prices = workspace.dated_table("zone_feature_prices", HOURLY_SCHEMA, "zone_code")
    features = workspace.dated_table("zone_features", FEATURES_SCHEMA, "zone_code")
    update_hourly_means(prices, readings, batch_id)
    refresh_incrementally(
        features,
        filter_priced_readings(readings),
        prices,
        zone_features,
        HOURS_PER_WEEK,
        batch_id=batch_id,
    )


def stream_feature_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Update rolling, lag and return features as prices arrive, recomputing later rows when a past hour changes."""
    workspace = Workspace(spark, input_dir, output_dir)
    run_stream(
        workspace,
        "zone_features",
        read_stream(workspace, "zone_prices", pace),
        apply_readings,
        pace,
    )
    return workspace.table("zone_features", FEATURES_SCHEMA).read()
