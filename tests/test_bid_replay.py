"""Test that multi-day bid replay is point-in-time correct and does not duplicate the history for each day."""

from datetime import timedelta

import pytest

from gridtide.models.forest import ForestSettings
from gridtide.plans.bidding.backtest import bid_report_backtest
from gridtide.plans.bidding.features import tomorrow_features
from gridtide.plans.bidding.report import recommend_bids
from gridtide.sources.weather import WEATHER_VARIABLES
from tests.support import (
    DAY,
    HOUR,
    assert_close,
    at,
    create_df,
    write_landed_file,
    to_sorted_tuples,
    measure_shuffle,
    weather_json,
)

LOCAL_START = at("2025-01-01")
START = LOCAL_START - timedelta(hours=3)


def test_history_is_not_shuffled_once_per_replayed_day(splitting_spark, tmp_path):
    n_days = 300
    n_replay_days = 50
    weather = (10.0, 50.0, 5.0, 100.0)
    hours = [(n, "M", START + n * HOUR) for n in range(24 * n_days)]
    end = START + n_days * DAY
    write_landed_file(
        tmp_path,
        "day_ahead_prices",
        [(*hour, float(hour[0] % 97), None, end) for hour in hours],
    )
    write_landed_file(
        tmp_path,
        "realtime_generation",
        [(*hour, "10", "1", "2", "3", "1", end) for hour in hours],
    )
    write_landed_file(
        tmp_path,
        "realtime_consumption",
        [(*hour, f"{hour[0] % 24:02d}:00", "9", end) for hour in hours],
    )
    forecasts = [
        (
            day,
            "M",
            "forecast",
            START + day * DAY - HOUR,
            200,
            weather_json(LOCAL_START + day * DAY, [weather] * 24),
        )
        for day in range(n_days - n_replay_days, n_days)
    ]
    archive = (
        0,
        "M",
        "archive",
        end,
        200,
        weather_json(LOCAL_START, [weather] * len(hours)),
    )
    write_landed_file(tmp_path, "weather_documents", [archive, *forecasts])

    spark = splitting_spark
    forest = ForestSettings(depth=1, trees=1)
    results = []
    shuffle_metrics = measure_shuffle(
        spark,
        lambda: results.append(bid_report_backtest(spark, tmp_path, forest=forest)),
    )
    assert to_sorted_tuples(results[0], "history_hours") == [
        (day - 7,) for day in range(n_days - n_replay_days, n_days) for _ in range(24)
    ]
    assert shuffle_metrics.rows < 20 * len(hours)


@pytest.mark.parametrize("step", [tomorrow_features, recommend_bids])
def test_replay_matches_daily_runs_on_prior_history(spark, step):
    def make_hour_key(day: int, hour: int) -> tuple:
        return "M", START + day * DAY + hour * HOUR, hour

    history = [
        (*make_hour_key(day, 0), day * 37 % 11 * 10.1 - 20)
        for day in range(12)
        if day != 4
    ]
    history += [(*make_hour_key(day, 23), 0.1) for day in range(1, 12)]
    history_schema = "market_code string, ts timestamp, hour int, price double"
    value_fields = ", ".join(
        f"{name} double" for name in ("raw_forecast", *WEATHER_VARIABLES)
    )
    schema = f"market_code string, ts timestamp, hour int, month int, {value_fields}"
    forecast_rows, expected = [], []
    for day in (0, 1, 4, 9):
        day_rows = [
            (*make_hour_key(day, hour), 1, 30.0, 10.0, 50.0, 5.0, 100.0)
            for hour in (0, 12, 23)
        ]
        prior_history = [row for row in history if row[1] < START + day * DAY]
        forecast_rows += day_rows
        expected += to_sorted_tuples(
            step(
                create_df(spark, schema, day_rows),
                create_df(spark, history_schema, prior_history),
            )
        )
    assert_close(
        to_sorted_tuples(
            step(
                create_df(spark, schema, forecast_rows),
                create_df(spark, history_schema, history),
                replay=True,
            )
        ),
        expected,
    )
