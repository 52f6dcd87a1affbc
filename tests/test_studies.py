"""Test study output tables, study options and approximate quantiles."""

from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest

from gridtide.plans.cross_border import arbitrage
from gridtide.plans.cross_border import sql as cross_border_sql
from gridtide.plans.cross_border.study import cross_border_study
from gridtide.plans.fundamentals import sql as fundamentals_sql
from gridtide.plans.fundamentals.backtest import (
    score_trades,
    compute_valley_trades,
    with_cumulative_pnl,
)
from gridtide.plans.fundamentals.reports import monthly_negative_prices
from gridtide.plans.fundamentals.study import fundamentals_study
from gridtide.plans.intraday import sql as intraday_sql
from gridtide.plans.intraday.day_ahead import hourly_bid_guide_approx
from gridtide.plans.intraday.study import intraday_market_study
from gridtide.plans.zones.reports import zone_price_quartiles_approx
from gridtide.plans.zones.risk import pooled_return_var_approx
from gridtide.plans.zones.sql import POOLED_RETURNS
from gridtide.sinks.tables import Table
from tests.support import (
    DAY,
    HOUR,
    assert_within_rank_error,
    assert_same_rows,
    at,
    create_df,
    write_landed_file,
    to_sorted_tuples,
    run_sql,
)

MIDNIGHT = at("2025-04-01")

# Maps each study to its reference SQL module and expected output tables.
STUDY_OUTPUTS = {
    fundamentals_study: (
        fundamentals_sql,
        "fundamentals_hourly monthly_negative_prices hourly_price_profile fundamentals_correlation lowest_price_hours "
        "solar_valley_backtest solar_valley_summary month_hour_heatmap",
    ),
    cross_border_study: (
        cross_border_sql,
        "zone_aligned_hours zone_price_statistics zone_correlation_matrix arbitrage_window_stats cross_border_pnl "
        "cross_border_daily_pnl cross_border_summary",
    ),
    intraday_market_study: (
        intraday_sql,
        "intraday_spread_hours intraday_spread_profile day_ahead_hourly_profile day_ahead_monthly_profile "
        "seasonal_hour_profile day_ahead_histogram intraday_spread_histogram hourly_bid_guide",
    ),
}


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.fixture(scope="module")
def studied(spark, awkward_dir, tmp_path_factory):
    """Run all three studies and return their shared output directory."""
    output_dir = tmp_path_factory.mktemp("studies")
    for study in STUDY_OUTPUTS:
        study(spark, awkward_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "sql, name",
    [(sql, name) for sql, names in STUDY_OUTPUTS.values() for name in names.split()],
)
def test_study_output_matches_standalone_report_sql(
    spark, awkward_dir, studied, sql, name
):
    assert_same_rows(
        Table(spark, studied / name).read(),
        run_sql(awkward_dir, getattr(sql, name.upper())),
    )


def test_studies_report_excluded_zones_and_contracts(spark, studied):
    zones_df = Table(spark, studied / "reports" / "zones_without_prices").read()
    assert to_sorted_tuples(zones_df, "zone_code") == [("SILENT",), ("UNPRICED_HUB",)]
    names = to_sorted_tuples(
        Table(spark, studied / "reports" / "undecodable_contract_names").read(),
        "contract_name",
    )
    assert {(None,), ("PH",), ("PH25023000",)} <= set(names) and (
        "PH25091503",
    ) not in names


def test_valley_strategy_trades_large_spreads_of_either_sign(spark):
    daily_prices = [(10.0, 30.0), (30.0, 10.0), (10.0, 15.0), (22.01, 32.01)]
    rows = [
        ("Z", MIDNIGHT + n * DAY + hour * HOUR, hour, price)
        for n, prices in enumerate(daily_prices)
        for hour, price in zip((11, 17), prices)
    ]
    trades_df = compute_valley_trades(
        create_df(spark, "zone_code string, ts timestamp, hour int, price double", rows)
    )
    assert to_sorted_tuples(
        with_cumulative_pnl(trades_df),
        "date",
        "daily_pnl",
        "cum_pnl",
        "real_pnl",
        "executed",
    ) == [
        (date(2025, 4, 1), 20, 20, 19, True),
        (date(2025, 4, 2), -20, 0, -21, True),
        (date(2025, 4, 3), 5, 5, 4, False),
        (date(2025, 4, 4), 10, 15, 9, False),
    ]
    assert to_sorted_tuples(score_trades(trades_df)) == [
        ("Z", 4, 3, 1, 75, 15, 20, -20, 2, -2)
    ]


def test_costs_are_thresholds_in_backtest_and_deducted_in_ledger(spark):
    rows = [
        ("Z", MIDNIGHT + n * HOUR, spread)
        for n, spread in enumerate([-40.0, -30.0, -10.0, -5.0, 50.0])
    ]
    spreads_df = create_df(spark, "zone_code string, ts timestamp, spread double", rows)
    profits = to_sorted_tuples(
        arbitrage.hourly_pnl(spreads_df), "ts", "theoretical_pnl", "realistic_pnl"
    )
    assert [row[1:] for row in profits] == [
        (4000, 1200),
        (3000, 0),
        (1000, 0),
        (0, 0),
        (0, 0),
    ]
    assert to_sorted_tuples(
        arbitrage.build_trade_ledger(spreads_df), "trade_no", "book_pnl"
    ) == [(1, 300)]
    low_cost_terms = arbitrage.TradingTerms(auction_cost=15, utilization=0.5)
    assert to_sorted_tuples(
        arbitrage.build_trade_ledger(spreads_df, low_cost_terms), "trade_no", "book_pnl"
    ) == [(1, 1000), (2, 1500)]


def test_study_filters_by_time_range(spark, tmp_path):
    write_landed_file(
        tmp_path, "bidding_zones", [("HUB", None, "C", 1), ("Z", None, "C", 2)]
    )
    rows = [
        (zone, MIDNIGHT + n * HOUR, float(n * step), MIDNIGHT)
        for zone, step in (("HUB", 0), ("Z", 1))
        for n in range(9)
    ]
    write_landed_file(
        tmp_path, "zone_prices", [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    findings_df = cross_border_study(
        spark, tmp_path, start=MIDNIGHT + 2 * HOUR, end=MIDNIGHT + 5 * HOUR
    )
    assert to_sorted_tuples(findings_df, "zone_code", "hours", "avg_spread") == [
        ("Z", 3, 3.0)
    ]


def test_monthly_report_can_group_by_year(spark, awkward_dir):
    hours = to_sorted_tuples(
        run_sql(awkward_dir, fundamentals_sql.FUNDAMENTALS_HOURLY), "zone_code", "ts"
    )
    months = group_by_key(((zone, ts.year, ts.month), ts) for zone, ts in hours)
    result = to_sorted_tuples(
        monthly_negative_prices(spark, awkward_dir, by_year=True),
        "zone_code",
        "year",
        "month",
        "total_hours",
    )
    assert result == sorted(
        (*month, len(timestamps)) for month, timestamps in months.items()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_zone_quartiles_are_within_rank_error(spark, folder):
    prices = group_by_key(
        to_sorted_tuples(
            run_sql(
                folder,
                "SELECT zone_code, price_eur_mwh FROM zone_prices WHERE isfinite(price_eur_mwh)",
            )
        )
    )
    result = to_sorted_tuples(zone_price_quartiles_approx(spark, folder))
    assert [row[0] for row in result] == sorted(prices)
    for zone, count, mean, min_price, *quartiles, max_price in result:
        values = prices[zone]
        assert (count, mean, min_price, max_price) == (
            len(values),
            pytest.approx(fmean(values)),
            min(values),
            max(values),
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert_within_rank_error(values, probability, quartile)


def test_approx_bid_guide_is_within_rank_error(spark, folder):
    prices = group_by_key(
        to_sorted_tuples(
            run_sql(
                folder,
                f"WITH {intraday_sql.AUCTION_PRICES} SELECT hour, price FROM auction_prices",
            )
        )
    )
    result = to_sorted_tuples(hourly_bid_guide_approx(spark, folder))
    assert [row[:3] for row in result] == [
        (hour, len(prices[hour]), pytest.approx(fmean(prices[hour])))
        for hour in range(24)
    ]
    for hour, _, _, q25, q75 in result:
        assert_within_rank_error(prices[hour], 0.25, q25)
        assert_within_rank_error(prices[hour], 0.75, q75)


def test_approx_pooled_var_is_within_rank_error(spark, folder):
    returns = [value for (value,) in to_sorted_tuples(run_sql(folder, POOLED_RETURNS))]
    ((count, var, cvar),) = to_sorted_tuples(pooled_return_var_approx(spark, folder))
    assert count == len(returns)
    assert_within_rank_error(returns, 0.05, var, cvar)
