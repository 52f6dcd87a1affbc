"""Feature table and chronological train/test split for the price forecast."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtide.cluster import Materializer, checkpoint, reusable
from gridtide.functions.clock import day_of_week
from gridtide.models.split import (
    TEST_PERCENT,
    TrainTestSplit,
    split_by_time,
    split_features,
)
from gridtide.operators.ordered import with_row_window_columns
from gridtide.operators.price_features import LAGS, lag_columns
from gridtide.plans.fundamentals.hourly import fundamentals_hourly

# Feature columns for the price models, in input order.
FEATURES = [
    "hour",
    "month",
    "dayofweek",
    "solar",
    "wind",
    "consumption",
    "net_surplus",
    "price_lag24",
    "price_lag48",
    "price_lag168",
]


def forecast_features(hourly: DataFrame, store: Materializer = reusable) -> DataFrame:
    """Return the price and its ten features. Lags are row-based, so each zone's first 168 rows are dropped."""
    return (
        with_row_window_columns(
            store(hourly), ["zone_code"], max(LAGS), partial(lag_columns, "price")
        )
        .withColumn("dayofweek", day_of_week("ts"))
        .select("zone_code", "ts", "price", *FEATURES)
        .dropna()
    )


def price_forecast_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the price forecast feature table: calendar features, fundamentals and three price lags."""
    return forecast_features(fundamentals_hourly(spark, input_dir))


def read_forecast_split(
    spark: SparkSession, input_dir: str, keep: Materializer = checkpoint
) -> TrainTestSplit:
    """Return a chronological train/test split of the features for all zones, materialized with ``keep``."""
    return split_features(
        spark,
        partial(forecast_features, fundamentals_hourly(spark, input_dir)),
        "zone_code",
        keep,
    )


def chronological_split(
    spark: SparkSession, input_dir: str, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Number the feature rows chronologically and assign the last ``test_percent`` percent to the test set."""
    feature_keys = price_forecast_features(spark, input_dir).select("zone_code", "ts")
    return split_by_time(feature_keys, "zone_code", test_percent).rows
