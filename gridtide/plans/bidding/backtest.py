"""Backtest the bid report on historical weather forecasts, settling each bid against the actual price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint, scratch_tables, run_concurrently
from gridtide.functions.clock import MARKET_TIME, date_of, day_start
from gridtide.functions.numbers import percent
from gridtide.models.forest import ForestSettings
from gridtide.models.split import TrainTestSplit
from gridtide.operators.joins import join_series
from gridtide.plans.bidding.features import (
    LAG_FEATURES,
    read_bid_split,
    tomorrow_features,
)
from gridtide.plans.bidding.model import BID_FOREST, train_or_load_forest
from gridtide.plans.bidding.report import (
    BidPolicy,
    predict_next_day_prices,
    recommend_bids,
    find_unscored_hours,
)
from gridtide.plans.intraday.day_ahead import read_auction_prices
from gridtide.plans.landing.weather import historical_next_day_hours
from gridtide.workspace import Workspace

_HOUR = ["market_code", "ts"]
_BID_COLUMNS = [
    "hist_std",
    "hist_q25",
    "raw_forecast",
    "lower_bound",
    "upper_bound",
    "recommended_bid",
    "acceptance_pct",
    "risk",
]


def select_backtest_hours(forecast: DataFrame, split: TrainTestSplit) -> DataFrame:
    """Select the forecast hours of local days that start after the training period."""
    train_end = F.timestamp_micros(
        F.lit(split.train.agg(F.unix_micros(F.max("ts"))).first()[0]).cast("long")
    )
    return checkpoint(
        forecast.filter(day_start(date_of("ts", MARKET_TIME), MARKET_TIME) > train_end)
    )


def settle_bids(bids: DataFrame, auction_prices: DataFrame) -> DataFrame:
    """Add the ``actual`` price and the ``accepted`` and ``in_band`` flags, all null if the price is missing.

    ``accepted`` means the price was at or above the bid; ``in_band`` means it was within the forecast bounds.
    """
    actual = F.col("actual")
    settled = join_series(
        bids,
        auction_prices.select(*_HOUR, F.col("price").alias("actual")),
        _HOUR,
        "left",
    )
    in_band = F.when(
        F.col("upper_bound").isNotNull(),
        actual.between(F.col("lower_bound"), F.col("upper_bound")),
    )
    return settled.withColumns(
        {"accepted": actual >= F.col("recommended_bid"), "in_band": in_band}
    )


def acceptance_by_risk(settled_bids: DataFrame) -> DataFrame:
    """Compare the predicted and actual acceptance rates of settled bids per market and risk level."""
    return (
        settled_bids.dropna(subset=["actual"])
        .groupBy("market_code", "risk")
        .agg(
            F.count("*").alias("bids"),
            F.avg("acceptance_pct").alias("promised_pct"),
            percent(F.count_if("accepted"), F.count("accepted")).alias("accepted_pct"),
        )
    )


def bid_report_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
    forest: ForestSettings = BID_FOREST,
    policy: BidPolicy = BidPolicy(),
) -> DataFrame:
    """Backtest the bid report on every historical forecast after the training period and evaluate its accuracy.

    A single random forest scores all days. If ``retrain`` is False, the model saved in the output
    directory is used. Each day's bids use only prices from before that day.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    with scratch_tables(spark) as materialize:
        split = read_bid_split(spark, input_dir, materialize)
        backtest_hours = select_backtest_hours(
            historical_next_day_hours(workspace.read("weather_documents")), split
        )
        model, features = run_concurrently(
            spark,
            lambda: train_or_load_forest(workspace, split, forest, retrain),
            lambda: checkpoint(
                tomorrow_features(backtest_hours, split.rows, replay=True)
            ),
        )
        detail_cols = [*LAG_FEATURES, "history_hours"]
        bids = recommend_bids(
            predict_next_day_prices(model, features),
            split.rows,
            policy,
            replay=True,
            details=detail_cols,
        )
        bids = bids.select(
            *_HOUR,
            date_of("ts", MARKET_TIME).alias("bid_date"),
            "hour",
            *detail_cols,
            *_BID_COLUMNS
        )
        settled = workspace.table("settled_bids").replace(
            settle_bids(bids, read_auction_prices(spark, input_dir))
        )
    metrics = settled.agg(
        F.avg(F.abs(F.col("actual") - F.col("raw_forecast"))).alias("mae"),
        percent(F.count_if("in_band"), F.count("in_band")).alias("in_band_pct"),
    )
    run_concurrently(
        spark,
        lambda: workspace.table("bid_acceptance_by_risk").replace(
            acceptance_by_risk(settled)
        ),
        lambda: workspace.report("bid_backtest_error", metrics),
        lambda: workspace.report_problems(
            "unscored_replay_hours", find_unscored_hours(features, settled)
        ),
        lambda: workspace.report_problems(
            "unsettled_bids", settled.filter("actual IS NULL").select(*_HOUR)
        ),
    )
    return settled
