"""Bidding model features for historical and next-day hours. Calendar features use market local time."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtide.cluster import Materializer, checkpoint, reusable
from gridtide.functions.clock import (
    MARKET_TIME,
    date_of,
    day_of_week,
    day_start,
    is_weekend,
)
from gridtide.functions.numbers import clip_lower, clip_upper, percent
from gridtide.models.split import TrainTestSplit, split_features
from gridtide.operators.correlation import correlations_with
from gridtide.operators.joins import join_series
from gridtide.operators.ordered import with_row_window_columns
from gridtide.operators.price_features import HOURS_PER_DAY, HOURS_PER_WEEK, lag_columns
from gridtide.operators.selection import between, top_n_per_group
from gridtide.plans.intraday.day_ahead import read_auction_prices
from gridtide.plans.landing.realtime import clean_consumption, clean_generation
from gridtide.plans.landing.weather import (
    archive_hours,
    parse_archive,
    weather_next_day,
)
from gridtide.sources.landed import read_landed
from gridtide.sources.weather import WEATHER_VARIABLES

# Feature columns of the bidding model, in input order.
CALENDAR_FEATURES = ["hour", "month", "dayofweek", "is_weekend"]
BALANCE_FEATURES = [
    "renewable",
    "wind",
    "sun",
    "consumption_mwh",
    "net_surplus",
    "re_share",
]
LAG_FEATURES = ["price_lag24", "price_lag168"]
FEATURES = [*CALENDAR_FEATURES, *WEATHER_VARIABLES, *BALANCE_FEATURES, *LAG_FEATURES]

# Features included in the price correlation report.
WATCHED_FEATURES = [
    "re_share",
    "net_surplus",
    "renewable",
    "shortwave_radiation",
    "wind",
    "temperature_2m",
]

SAME_HOUR = ["market_code", "hour"]

_HOUR = ["market_code", "ts"]
_DAY = ["market_code", "_opening"]


@dataclass(frozen=True)
class BalanceRules:
    """Heuristics for estimating generation and demand, in MWh, from a weather forecast."""

    sun_per_radiation: float = 0.05
    wind: float = 5000.0
    base_renewable: float = 15000.0
    renewable_per_sun: float = 10.0
    demand_at_freezing: float = 35000.0
    demand_drop_per_degree: float = 200.0
    min_demand: float = 20000.0
    total_generation: float = 45000.0
    max_share_pct: float = 80.0

    def estimates(self) -> dict[str, Column]:
        """Return the balance feature expressions for a forecast hour. Null readings propagate to dependent features."""
        sun = self.sun_per_radiation * F.col("shortwave_radiation")
        renewable = self.base_renewable + self.renewable_per_sun * sun
        demand_drop = self.demand_drop_per_degree * F.col("temperature_2m")
        demand = clip_lower(self.demand_at_freezing - demand_drop, self.min_demand)
        return {
            "renewable": renewable,
            "wind": F.lit(float(self.wind)),
            "sun": sun,
            "consumption_mwh": demand,
            "net_surplus": renewable - demand,
            "re_share": clip_upper(
                percent(renewable, F.lit(self.total_generation)), self.max_share_pct
            ),
        }


def shared_hours(
    prices: DataFrame, weather: DataFrame, generation: DataFrame, consumption: DataFrame
) -> DataFrame:
    """Inner join the four sources on market and timestamp, keeping rows with null values."""
    joined = join_series(prices, weather.select(*_HOUR, *WEATHER_VARIABLES), _HOUR)
    joined = join_series(joined, generation.drop("quarter_start"), _HOUR)
    return join_series(joined, consumption.select(*_HOUR, "consumption_mwh"), _HOUR)


def history_features(shared: DataFrame, store: Materializer = reusable) -> DataFrame:
    """Return the price and all model features for the output of ``shared_hours``.

    Lags are row offsets over the joined hours, computed before rows with nulls are dropped.
    """
    # The lag computation materializes its input, so prune unused columns first.
    pruned = shared.select(
        *_HOUR, "price", *(name for name in FEATURES if name in shared.columns)
    )
    return (
        with_row_window_columns(
            store(pruned),
            ["market_code"],
            HOURS_PER_WEEK,
            partial(lag_columns, "price", lags=(HOURS_PER_DAY, HOURS_PER_WEEK)),
        )
        .withColumns(
            {
                "net_surplus": F.col("renewable") - F.col("consumption_mwh"),
                **_weekday_features(),
            }
        )
        .select(*_HOUR, "price", *FEATURES)
        .dropna()
    )


def tomorrow_features(
    forecast: DataFrame,
    history: DataFrame,
    rules: BalanceRules = BalanceRules(),
    replay: bool = False,
) -> DataFrame:
    """Build features for forecast hours, using the latest and seventh latest price at that hour of day as lags.

    Lags fall back to the market's mean price if the hour has no history. With less than a week of history,
    the weekly lag falls back to the latest price.
    With ``replay``, each forecast hour uses only the history before its local day.
    """
    with_prices = _with_prices_before_the_day if replay else _with_latest_prices
    lags = {
        "price_lag24": F.coalesce("latest", "market_mean"),
        "price_lag168": F.coalesce("week_before", "latest", "market_mean"),
    }
    return (
        with_prices(forecast, history)
        .withColumns({**_weekday_features(), **rules.estimates(), **lags})
        .select(*_HOUR, *FEATURES)
    )


def with_prior_prices(hours: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``known``: an array of the market's prices at the same hour on all earlier local days, latest first.

    Each hour of day has one price per day. The array is shuffled once, regardless of how many days join to it,
    so reduce ``known`` to the required scalar values before the next shuffle.
    """
    latest_first = F.sort_array(F.collect_list(F.struct("ts", "price")), asc=False)
    prices_by_hour = history.groupBy(*SAME_HOUR).agg(latest_first.alias("_prices"))
    prior_prices = F.filter("_prices", lambda entry: entry["ts"] < F.col("_opening"))[
        "price"
    ]
    joined = join_series(
        hours.withColumn("_opening", _local_day_start()),
        prices_by_hour,
        SAME_HOUR,
        "left",
    )
    return joined.select(
        *hours.columns, F.coalesce(prior_prices, F.array()).alias("known")
    )


def read_joined_hours(
    spark: SparkSession, input_dir: str, weather: DataFrame
) -> DataFrame:
    """Read the landed prices, generation and demand, and join them to ``weather`` with ``shared_hours``."""
    return shared_hours(
        read_auction_prices(spark, input_dir),
        weather,
        clean_generation(read_landed(spark, input_dir, "realtime_generation")),
        clean_consumption(read_landed(spark, input_dir, "realtime_consumption")),
    )


def bid_features(
    spark: SparkSession,
    input_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Build the bidding model's training table from prices, weather, generation and demand.

    ``start`` and ``end`` filter the history before lags are computed, so the first week serves only as lookback.
    """
    return history_features(_read_history(spark, input_dir, start, end))


def read_bid_split(
    spark: SparkSession,
    input_dir: str,
    keep: Materializer,
    start: datetime | None = None,
    end: datetime | None = None,
) -> TrainTestSplit:
    """Return a chronological train/test split of ``bid_features``, materialized with ``keep``."""
    build_features = partial(
        history_features, _read_history(spark, input_dir, start, end)
    )
    return split_features(spark, build_features, "market_code", keep)


def bid_feature_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate renewable, balance and weather features with each market's day-ahead price."""
    correlations = correlations_with(
        bid_features(spark, input_dir), ["market_code"], WATCHED_FEATURES, "price"
    )
    return correlations.select(
        "market_code", "feature", F.col("count").alias("hours"), "r"
    )


def next_day_features(
    spark: SparkSession, input_dir: str, rules: BalanceRules = BalanceRules()
) -> DataFrame:
    """Build next-day features from the weather forecast, balance heuristics and the latest prices."""
    history = checkpoint(bid_features(spark, input_dir).select(*_HOUR, "hour", "price"))
    return tomorrow_features(weather_next_day(spark, input_dir), history, rules)


def _read_history(
    spark: SparkSession, input_dir: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    weather = archive_hours(
        parse_archive(read_landed(spark, input_dir, "weather_documents"))
    )
    return between(read_joined_hours(spark, input_dir, weather), start, end)


def _with_latest_prices(forecast: DataFrame, history: DataFrame) -> DataFrame:
    recent_prices = (
        top_n_per_group(
            history, SAME_HOUR, [F.desc("ts")], HOURS_PER_WEEK // HOURS_PER_DAY
        )
        .groupBy(*SAME_HOUR)
        .agg(
            F.min_by("price", "place").alias("latest"),
            F.max(
                F.when(
                    F.col("place") == HOURS_PER_WEEK // HOURS_PER_DAY, F.col("price")
                )
            ).alias("week_before"),
        )
    )
    market_means = history.groupBy("market_code").agg(
        F.avg("price").alias("market_mean")
    )
    return forecast.join(market_means, "market_code", "left").join(
        recent_prices, SAME_HOUR, "left"
    )


def _with_prices_before_the_day(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Point-in-time ``_with_latest_prices``, as of each local day's start. Means use running totals of daily aggregates."""
    forecast = forecast.withColumn("_opening", _local_day_start())
    prior_days = (
        Window.partitionBy("market_code")
        .orderBy("_opening")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    market_means = (
        history.select("market_code", _local_day_start().alias("_opening"), "price")
        .unionByName(forecast.select(*_DAY), allowMissingColumns=True)
        .groupBy(*_DAY)
        .agg(F.sum("price").alias("total"), F.count("price").alias("hours"))
        .select(
            *_DAY,
            F.try_divide(
                F.sum("total").over(prior_days), F.sum("hours").over(prior_days)
            ).alias("market_mean")
        )
    )
    hours = with_prior_prices(forecast.join(market_means, _DAY, "left"), history)
    return hours.withColumns(
        {
            "latest": F.get("known", 0),
            "week_before": F.get("known", HOURS_PER_WEEK // HOURS_PER_DAY - 1),
        }
    )


def _local_day_start() -> Column:
    return day_start(date_of("ts", MARKET_TIME), MARKET_TIME)


def _weekday_features() -> dict[str, Column]:
    return {
        "dayofweek": day_of_week("ts", MARKET_TIME),
        "is_weekend": is_weekend("ts", MARKET_TIME).cast("int"),
    }
