"""Next-day bid report: hourly price forecast, forecast band, recommended bid, acceptance rate and risk level."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint, scratch_tables, run_concurrently
from gridtide.functions.aggregates import percent_where
from gridtide.functions.clock import MARKET_TIME, date_of
from gridtide.functions.lists import array_stddev, array_quantile
from gridtide.functions.numbers import clip_lower, percent, round_to_integer
from gridtide.models.forest import Forest, ForestSettings
from gridtide.operators.joins import join_group_aggregates
from gridtide.operators.quantiles import describe_groups
from gridtide.plans.bidding.features import (
    FEATURES,
    SAME_HOUR,
    bid_features,
    read_bid_split,
    tomorrow_features,
    with_prior_prices,
)
from gridtide.plans.bidding.model import (
    BID_FOREST,
    train_or_load_forest,
    report_test_error,
)
from gridtide.plans.landing.weather import weather_next_day
from gridtide.workspace import Workspace


@dataclass(frozen=True)
class BidPolicy:
    """Bid-to-forecast ratio, band half-width in standard deviations, and minimum acceptance rate per risk level."""

    forecast_share: float = 0.85
    band_deviations: float = 0.5
    low_risk_pct: float = 85.0
    medium_risk_pct: float = 75.0


def recommend_bids(
    forecasts: DataFrame,
    history: DataFrame,
    policy: BidPolicy = BidPolicy(),
    replay: bool = False,
    details: Sequence[str] = (),
) -> DataFrame:
    """Compute a bid from each hour's ``raw_forecast`` and the market's historical prices at that hour of day.

    The bid is a fraction of the forecast, capped at the lower quartile of those prices. Its
    acceptance rate is the percentage of those prices at or above the bid. With ``replay``, each
    forecast uses only the history before its local day. ``details`` lists extra columns to
    return: any column of ``forecasts``, or ``history_hours``, the number of historical prices used.
    """
    forecast = F.col("raw_forecast")
    acceptance = F.col("acceptance_pct")
    passthrough_columns = [name for name in details if name in forecasts.columns]
    hours = forecasts.select(*SAME_HOUR, "ts", forecast, *passthrough_columns)
    build_bids = _build_point_in_time_bids if replay else _build_bids_from_full_history
    bids = build_bids(
        hours, history, F.least(policy.forecast_share * forecast, "hist_q25")
    )

    band_half_width = policy.band_deviations * F.col("hist_std")
    risk = F.when(acceptance >= policy.low_risk_pct, "LOW").when(
        acceptance >= policy.medium_risk_pct, "MED"
    )
    return bids.select(
        "market_code",
        "ts",
        "hour",
        forecast,
        "hist_std",
        "hist_q25",
        round_to_integer(forecast).alias("price_forecast"),
        round_to_integer(clip_lower(forecast - band_half_width, 0)).alias(
            "lower_bound"
        ),
        round_to_integer(forecast + band_half_width).alias("upper_bound"),
        round_to_integer("bid").alias("recommended_bid"),
        acceptance,
        risk.otherwise("HIGH").alias("risk"),
        *details,
    )


def with_acceptance_rate(
    bids: DataFrame, history: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add ``acceptance_pct``: the percentage of historical prices at the same hour of day at or above the ``bid``."""
    joined = join_group_aggregates(
        history.select(*join_keys, "price"), bids, join_keys, "price"
    )
    rates = joined.groupBy("market_code", "ts").agg(
        percent_where(F.expr("price >= bid")).alias("acceptance_pct")
    )
    return bids.join(rates, ["market_code", "ts"], "left")


def summarize_risk(bids: DataFrame) -> DataFrame:
    """Count hours by risk level per market and local date, and list the low-risk hours as ``best_hours``."""
    risk = F.col("risk")
    return bids.groupBy(
        "market_code", date_of("ts", MARKET_TIME).alias("bid_date")
    ).agg(
        F.count("*").alias("hours"),
        F.count_if(risk == "LOW").alias("low_hours"),
        F.count_if(risk == "MED").alias("med_hours"),
        F.count_if(risk == "HIGH").alias("high_hours"),
        F.sort_array(F.collect_list(F.when(risk == "LOW", F.col("hour")))).alias(
            "best_hours"
        ),
    )


def predict_next_day_prices(forest: Forest, features: DataFrame) -> DataFrame:
    """Predict ``raw_forecast`` for each next-day hour that has no null features."""
    return forest.predict(features.dropna()).withColumnRenamed(
        "predicted", "raw_forecast"
    )


def find_unscored_hours(features: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the forecast hours that have no bid, with their ``missing_features``."""
    missing = F.array_compact(
        F.array(*(F.when(F.col(feature).isNull(), feature) for feature in FEATURES))
    )
    return features.join(bids, ["market_code", "ts"], "left_anti").select(
        "market_code", "ts", missing.alias("missing_features")
    )


def naive_bid_report(
    spark: SparkSession, input_dir: str, policy: BidPolicy = BidPolicy()
) -> DataFrame:
    """Apply the bid policy to each hour's last known price, as a fallback and baseline for the model."""
    history = checkpoint(
        bid_features(spark, input_dir).select("market_code", "hour", "ts", "price")
    )
    features = tomorrow_features(weather_next_day(spark, input_dir), history)
    forecasts = features.dropna(subset=["price_lag24"]).withColumnRenamed(
        "price_lag24", "raw_forecast"
    )
    return recommend_bids(forecasts, history, policy)


def daily_bid_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
    forest: ForestSettings = BID_FOREST,
    policy: BidPolicy = BidPolicy(),
) -> DataFrame:
    """Write the next-day bids and risk summary for every market, and return the bids.

    The model is saved in the output directory. If ``retrain`` is false, the last saved model is used.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    with scratch_tables(spark) as materialize:
        split = read_bid_split(spark, input_dir, materialize)
        model, features = run_concurrently(
            spark,
            lambda: train_or_load_forest(workspace, split, forest, retrain),
            lambda: checkpoint(
                tomorrow_features(weather_next_day(spark, input_dir), split.rows)
            ),
        )
        forecasts = predict_next_day_prices(model, features)
        bids, _ = run_concurrently(
            spark,
            lambda: workspace.table("bid_report").replace(
                recommend_bids(forecasts, split.rows, policy)
            ),
            lambda: report_test_error(workspace, model, split),
        )
    run_concurrently(
        spark,
        lambda: workspace.table("bid_risk_summary").replace(summarize_risk(bids)),
        lambda: workspace.report_problems(
            "unscored_forecast_hours", find_unscored_hours(features, bids)
        ),
    )
    return bids


def bid_risk_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
    forest: ForestSettings = BID_FOREST,
    policy: BidPolicy = BidPolicy(),
) -> DataFrame:
    """Count next-day hours by risk level and list the low-risk hours.

    The model is saved in the output directory. If ``retrain`` is false, the last saved model is used.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    with scratch_tables(spark) as materialize:
        split = read_bid_split(spark, input_dir, materialize)
        features = tomorrow_features(weather_next_day(spark, input_dir), split.rows)
        forecasts = predict_next_day_prices(
            train_or_load_forest(workspace, split, forest, retrain), features
        )
        return checkpoint(summarize_risk(recommend_bids(forecasts, split.rows, policy)))


def _build_bids_from_full_history(
    hours: DataFrame, history: DataFrame, bid: Column
) -> DataFrame:
    aggregations = [
        F.stddev_samp("price").alias("hist_std"),
        F.count("*").alias("history_hours"),
    ]
    history_stats = describe_groups(
        history, SAME_HOUR, "price", {"hist_q25": 0.25}, aggregations
    )
    bids = hours.join(history_stats, SAME_HOUR, "left").fillna({"history_hours": 0})
    return with_acceptance_rate(
        checkpoint(bids.withColumn("bid", bid)), history, SAME_HOUR
    )


def _build_point_in_time_bids(
    hours: DataFrame, history: DataFrame, bid: Column
) -> DataFrame:
    """Like ``_build_bids_from_full_history``, but as of each local day's start, without replicating history per day."""
    accepted_prices = F.filter("known", lambda price: price >= F.col("bid"))
    return (
        with_prior_prices(hours, history)
        .withColumn("known", F.sort_array("known"))
        .withColumns(
            {
                "hist_std": array_stddev("known"),
                "hist_q25": array_quantile("known", 0.25),
            }
        )
        .withColumns({"history_hours": F.size("known").cast("long"), "bid": bid})
        .withColumn(
            "acceptance_pct", percent(F.size(accepted_prices), F.col("history_hours"))
        )
    )
