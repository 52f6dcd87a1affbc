"""Tests for column expressions using hand-picked inputs."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridtide.functions import clock, market, numbers
from gridtide.functions.aggregates import correlation
from gridtide.functions.clock import BERLIN, MARKET_TIME
from gridtide.sources.intraday import delivery_start
from tests.support import at, create_df, to_sorted_tuples


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` maps each key of ``expected`` to its value."""

    def assert_expression_results(data_type, expression, expected):
        input_df = create_df(
            spark, f"n int, x {data_type}", enumerate(expected)
        ).repartition(1)
        assert to_sorted_tuples(
            input_df.select("n", expression.alias("result"))
        ) == list(enumerate(expected.values()))

    return assert_expression_results


def test_parse_number_accepts_only_plain_finite_numbers(check):
    valid_cases = {"7": 7.0, " -1.50 ": -1.5, "+2E+3": 2000.0, "1e-2": 0.01, "007": 7.0}
    invalid_inputs = [
        None,
        "",
        "-",
        "NaN",
        "Infinity",
        "12,5",
        "3 MWh",
        "1e999",
        ".5",
        "5.",
        "1d",
        "0x1p3",
        "٣",
        "4\n",
        "\t4",
    ]
    check(
        "string", numbers.parse_number("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_rounding_is_half_even(check):
    check(
        "double",
        numbers.round_to_cents("x"),
        {0.125: 0.12, 0.375: 0.38, 2.675: 2.68, -1.005: -1.0, 1e300: 1e300, None: None},
    )
    check(
        "double",
        numbers.round_to_integer("x"),
        {0.5: 0, 1.5: 2, 2.5: 2, -3.5: -4, None: None},
    )
    check(
        "double",
        numbers.round_float_noise("x"),
        {0.1 + 0.2: 0.3, 5.0000000005: 5.0, 5.0000000015: 5.000000002, 1e308: 1e308},
    )


def test_non_finite_values_become_null(check):
    check(
        "double",
        numbers.finite_or_null("x"),
        {1.0: 1.0, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_percent_change_uses_signed_base_and_is_null_for_zero_base(check):
    check(
        "double",
        numbers.percent_change(F.lit(10.0), "x"),
        {5.0: 100.0, -5.0: -300.0, 0.0: None, None: None},
    )


def test_clipping_preserves_nulls(check):
    check(
        "double",
        numbers.clip_upper(numbers.clip_lower(F.col("x"), 0), 80),
        {-1.0: 0.0, 5.0: 5.0, 99.0: 80.0, None: None},
    )


def test_regime_upper_bounds_are_inclusive(check):
    expected = {
        -999.0: None,
        -1.0: "Negative",
        0.0: "Negative",
        50.0: "Low (<50)",
        50.01: "Medium (50-100)",
        200.0: "High (100-200)",
        9999.0: "Extreme (>200)",
        10000.0: None,
        None: None,
    }
    check("double", market.regime_label(market.regime_number("x")), expected)


def test_flag_thresholds_are_exclusive(check):
    check("double", market.is_spike("x"), {200.0: False, 200.01: True})
    check("double", market.is_negative("x"), {0.0: False, -0.01: True})
    check(
        "double",
        market.sign_label("x"),
        {0.0: "zero", 1.0: "positive", -1.0: "negative", None: None},
    )
    check("double", market.GasPlant().spark_spread("x"), {70.0: 0.0, 71.0: 1.0})


def test_peak_period_spans_thirteen_hours_on_weekdays(check):
    monday_cases = {
        at(f"2025-09-15 {hour}"): is_peak
        for hour, is_peak in {"07:59": False, "08:00": True, "20:59": True}.items()
    }
    check(
        "timestamp",
        clock.is_peak("x"),
        monday_cases | {at("2025-09-15 21:00"): False, at("2025-09-20 12:00"): False},
    )


def test_calendar_columns_use_given_time_zone(spark):
    date_parts = (
        "date",
        "hour",
        "month",
        "year",
        "quarter_start",
        "dayofweek",
        "weekday",
        "is_weekend",
    )
    timestamp_df = create_df(spark, "ts timestamp", [(at("2023-12-31 21:30"),)])
    assert to_sorted_tuples(
        timestamp_df.select(*clock.calendar_columns(*date_parts))
    ) == [(date(2023, 12, 31), 21, 12, 2023, date(2023, 10, 1), 6, "Sunday", True)]
    assert to_sorted_tuples(
        timestamp_df.select(*clock.calendar_columns(*date_parts, zone=MARKET_TIME))
    ) == [(date(2024, 1, 1), 0, 1, 2024, date(2024, 1, 1), 0, "Monday", False)]


def test_repeated_hours_at_dst_end_remain_distinct(check):
    cest_ts = at("2025-10-26 00:30")
    cet_ts = at("2025-10-26 01:30")
    check("timestamp", clock.hour_of("x", BERLIN), {cest_ts: 2, cet_ts: 2})
    check(
        "timestamp",
        clock.hour_start("x"),
        {cest_ts: at("2025-10-26 00:00"), cet_ts: at("2025-10-26 01:00")},
    )
    check(
        "timestamp",
        clock.format_timestamp("x", "HH:mmxxx", BERLIN),
        {cest_ts: "02:30+02:00", cet_ts: "02:30+01:00"},
    )


def test_hours_in_day_accounts_for_dst(check):
    check(
        "date",
        clock.hours_in_day("x", BERLIN),
        {date(2025, 3, 30): 23, date(2025, 6, 1): 24, date(2025, 10, 26): 25},
    )


def test_pre_epoch_timestamps_are_floored(check):
    pre_epoch_ts = at("1969-12-31 23:59:59.5")
    check("timestamp", clock.hour_start("x"), {pre_epoch_ts: at("1969-12-31 23:00")})
    check("timestamp", clock.date_of("x"), {pre_epoch_ts: date(1969, 12, 31)})


def test_delivery_start_parses_contract_names_as_local_time(check):
    midnight = at("2025-03-31 21:00")
    valid_cases = {
        "PH25040100": midnight,
        "İh25040100-R": midnight,
        "PH24022923": at("2024-02-29 20:00"),
    }
    valid_cases["PH99123100"] = at("2099-12-30 21:00")
    invalid_inputs = [
        None,
        "PHxx",
        "PH250401",
        " PH25040100",
        "PH25022900",
        "PH25040124",
        "PH25130100",
        "PH２5040100",
    ]
    check("string", delivery_start("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_correlation_is_null_for_constant_column_or_single_row(splitting_spark):
    rows = [("constant", 0.1, float(n)) for n in range(99)] + [
        ("single", 1.0, 2.0),
        ("line", 1.0, 3.0),
        ("line", 2.0, 1.0),
    ]
    pairs_df = create_df(
        splitting_spark, "name string, a double, b double", rows
    ).repartition(7)
    result_df = pairs_df.groupBy("name").agg(correlation("a", "b").alias("r"))
    assert to_sorted_tuples(result_df) == [
        ("constant", None),
        ("line", -1.0),
        ("single", None),
    ]
