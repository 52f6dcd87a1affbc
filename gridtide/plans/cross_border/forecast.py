"""Forecast each zone's hub spread, and backtest trading on the forecast rather than with perfect foresight."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.cluster import run_concurrently
from gridtide.functions.clock import calendar_columns
from gridtide.models import TARGET_COLUMN
from gridtide.models.forest import ForestSettings, fit_forest
from gridtide.models.scoring import compare_models
from gridtide.models.split import split_by_time
from gridtide.operators.frames import hours_earlier
from gridtide.operators.joins import join_series
from gridtide.operators.ordered import with_time_window_columns
from gridtide.operators.price_features import LAGS
from gridtide.plans.cross_border.arbitrage import TradingTerms, read_spreads
from gridtide.plans.fundamentals.hourly import fundamentals_hourly
from gridtide.workspace import Workspace

SPREAD_FOREST = ForestSettings(depth=10)

# Feature columns of the spread model, in input order.
LAG_FEATURES = [f"spread_lag{hours}" for hours in LAGS]
HUB_FEATURES = ["wind", "solar", "consumption", "net_surplus"]
CALENDAR_FEATURES = ["hour", "month", "dayofweek"]
FEATURES = [*LAG_FEATURES, *HUB_FEATURES, *CALENDAR_FEATURES]


def spread_features(spreads: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Build the spread model's features, keeping only rows with a 24-hour lag and matching hub fundamentals.

    Missing 48-hour and 168-hour lags fall back to the 24-hour lag.
    """

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            name: hours_earlier("spread", window, hours)
            for name, hours in zip(LAG_FEATURES, LAGS)
        }

    spreads = spreads.select("zone_code", "ts", "hub_code", "spread")
    lagged = with_time_window_columns(
        spreads, ["zone_code"], max(LAGS), build_lags
    ).dropna(subset=["spread_lag24"])
    hub_fundamentals = fundamentals.select(
        F.col("zone_code").alias("hub_code"), "ts", *HUB_FEATURES
    )
    return join_series(lagged, hub_fundamentals, ["hub_code", "ts"]).select(
        *spreads.columns,
        *(F.coalesce(name, "spread_lag24").alias(name) for name in LAG_FEATURES),
        *HUB_FEATURES,
        *calendar_columns(*CALENDAR_FEATURES),
    )


def trade_on_forecast(
    predictions: DataFrame, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Add a ``traded`` flag from the ``predicted`` spread and ``pnl`` at the actual spread, under the realistic scenario."""
    traded = F.col("predicted") < -terms.realistic.cost
    pnl = F.when(traded, -F.col("spread") * terms.realistic.mw).otherwise(0.0)
    return predictions.withColumns({"traded": traded, "pnl": pnl})


def cross_border_spread_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = SPREAD_FOREST,
    terms: TradingTerms = TradingTerms(),
) -> DataFrame:
    """Backtest trading on a random forest's test set spread predictions, and compare the PnL with perfect foresight."""
    workspace = Workspace(spark, input_dir, output_dir)
    features = spread_features(
        read_spreads(spark, input_dir), fundamentals_hourly(spark, input_dir)
    )
    features = workspace.table("spread_features").replace(features)
    split = split_by_time(
        features.withColumn(TARGET_COLUMN, F.col("spread")), "zone_code"
    )
    predictions = fit_forest(split, FEATURES, forest).predict(split.test)
    predictions = predictions.select(
        "zone_code", "ts", "hub_code", "spread", "spread_lag24", "predicted"
    )
    trades = workspace.table("spread_forecast").replace(
        trade_on_forecast(predictions, terms)
    )

    metrics = compare_models(
        {"forest": trades.withColumnRenamed("spread", "actual")}, split
    )
    pnl_by_zone = trades.groupBy("zone_code").agg(
        F.count("*").alias("hours"),
        F.count_if("traded").alias("trades"),
        F.sum("pnl").alias("forecast_pnl"),
        F.sum(terms.realistic.gross_pnl()).alias("hindsight_pnl"),
    )
    run_concurrently(
        spark,
        lambda: workspace.report("spread_forecast_error", metrics),
        lambda: workspace.table("spread_forecast_profit").replace(pnl_by_zone),
    )
    return trades
