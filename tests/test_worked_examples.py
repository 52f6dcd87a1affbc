"""Test jobs on small synthetic inputs against hand-calculated results."""

import json
import math
from datetime import date

import pytest

from gridtide.catalog import JOBS
from gridtide.sources.landed import SCHEMAS
from gridtide.workspace import Workspace
from tests.support import (
    DAY,
    HOUR,
    assert_close,
    at,
    chunk_json,
    read_csv_rows,
    document_xml,
    element_xml,
    write_landed_file,
    period_xml,
    to_sorted_tuples,
    source_xml,
    weather_json,
)

FRIDAY = at("2025-04-04")
MINUTE = HOUR / 60


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input rows, prepending IDs except for bidding_zones, and runs a job."""
    for table in SCHEMAS:
        write_landed_file(tmp_path, table, [])

    def run_job(job_name: str, **tables: list[tuple]):
        for table, rows in tables.items():
            write_landed_file(
                tmp_path,
                table,
                (
                    rows
                    if table == "bidding_zones"
                    else [(n, *row) for n, row in enumerate(rows)]
                ),
            )
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def make_chunk_row(
    start, values, code=4169, zone="Z", week=0, fetched_at=FRIDAY
) -> tuple:
    return zone, code, week, fetched_at, 200, chunk_json(start, values)


def readings(zone: str, start, prices, step=HOUR) -> list[tuple]:
    return [(zone, start + n * step, price, FRIDAY) for n, price in enumerate(prices)]


def make_fundamentals_rows(start, prices) -> list[tuple]:
    """Build chunk rows for a zone's four series: the given prices, wind rising by 1 per hour, solar 20, demand 50."""
    other_series = {
        4067: range(len(prices)),
        4068: [20] * len(prices),
        410: [50] * len(prices),
    }
    return [
        make_chunk_row(start, values, code)
        for code, values in {4169: prices, **other_series}.items()
    ]


def test_latest_chunk_uses_last_valid_fetch_without_fallback_to_older_chunk(run):
    chunks = [
        make_chunk_row(FRIDAY, [7], week=2),
        make_chunk_row(
            FRIDAY, [None, -1.005, 0, None], week=2, fetched_at=FRIDAY + HOUR
        ),
        ("Z", 4169, 2, FRIDAY + DAY, 500, None),
        make_chunk_row(FRIDAY, [99], code=410, week=3),
        make_chunk_row(FRIDAY, [5], zone="Y", week=1),
        ("Y", 4169, 2, FRIDAY, 200, "{"),
    ]
    assert to_sorted_tuples(run("latest_chunk_summary", series_chunks=chunks)) == [
        ("Y", 2, 0, 0, None, None, None, None),
        ("Z", 2, 2, 1, -1.005, 0, FRIDAY + HOUR, FRIDAY + 2 * HOUR),
    ]
    assert to_sorted_tuples(run("latest_chunk_prices")) == [
        ("Z", FRIDAY + HOUR, -1.005, True),
        ("Z", FRIDAY + 2 * HOUR, 0, False),
    ]


def test_local_day_has_25_hours_when_dst_ends(run):
    sunday = date(2025, 10, 26)
    monday = date(2025, 10, 27)
    prices = readings("Z", at("2025-10-25 22:00"), [-1.0] + [4.0] * 24)
    prices += readings("Z", at("2025-10-27 06:00"), [1.0, 3.0])
    assert_close(
        to_sorted_tuples(run("local_day_summary", zone_prices=prices)),
        [
            ("Z", sunday, 25, 25, 3.8, -1, 4, 1, None, 3.8),
            ("Z", monday, 2, 24, 2, 1, 3, 0, 3, 1),
        ],
    )


def test_monthly_margins_use_exclusive_thresholds_and_group_by_year(run):
    prices = readings("Z", FRIDAY, [-1.0, 0.0, 70.0, 200.0, 201.0]) + readings(
        "Z", at("2024-04-30 23:00"), [71.0]
    )
    assert to_sorted_tuples(run("zone_monthly_margins", zone_prices=prices)) == [
        ("Z", 2024, 4, 1, 71, 0, 0, 1, 1),
        ("Z", 2025, 4, 5, 94, 1, 1, 24, 2),
    ]


def test_hourly_resample_spans_null_prices_without_imputation(run):
    prices = readings("Z", FRIDAY, [1.0, 2.0, math.nan, 6.0], 15 * MINUTE)
    prices += readings("Z", FRIDAY + 150 * MINUTE, [None])
    assert to_sorted_tuples(run("zone_hourly_resample", zone_prices=prices)) == [
        ("Z", FRIDAY, 3, 3),
        ("Z", FRIDAY + HOUR, 0, None),
        ("Z", FRIDAY + 2 * HOUR, 0, None),
    ]


def test_trailing_export_covers_90_days_and_is_idempotent(spark, tmp_path):
    timestamps = [
        FRIDAY - 90 * DAY - MINUTE,
        FRIDAY - 90 * DAY,
        FRIDAY - MINUTE,
        FRIDAY,
    ]
    write_landed_file(
        tmp_path,
        "zone_prices",
        [
            (n, "ZZYY"[n], ts, None, FRIDAY + 59 * MINUTE)
            for n, ts in enumerate(timestamps)
        ],
    )
    write_landed_file(tmp_path, "bidding_zones", [("Z", 'Zé, "north"', "C", 1)])
    for _ in range(2):
        exported_df = JOBS["trailing_90_day_export"](
            spark, tmp_path, tmp_path / "output"
        )
    assert to_sorted_tuples(exported_df) == [
        (1, "Z", 'Zé, "north"', timestamps[1], None),
        (2, "Y", None, timestamps[2], None),
    ]
    assert [row["row_id"] for row in read_csv_rows(tmp_path / "output" / "csv")] == [
        "1",
        "2",
    ]


def test_price_regime_upper_bound_is_inclusive(run):
    prices = [40, 60, *[None] * 22, 50.01, *[None] * 23, 20, *[None] * 23, -999]
    assert_close(
        to_sorted_tuples(
            run(
                "price_regime_profile",
                series_chunks=make_fundamentals_rows(FRIDAY, prices),
            )
        ),
        [
            ("Z", 2, "Low (<50)", 2, 3, 40, 49 / 3, 20, 50),
            ("Z", 3, "Medium (50-100)", 1, 1, 50.01, 24, 20, 50),
        ],
    )


def test_forecast_lags_use_row_offsets_across_gaps(run):
    prices = [None if hour == 160 else hour for hour in range(170)]
    assert to_sorted_tuples(
        run(
            "price_forecast_features",
            series_chunks=make_fundamentals_rows(FRIDAY, prices),
        )
    ) == [("Z", FRIDAY + 169 * HOUR, 169, 1, 4, 4, 20, 169, 50, 139, 144, 120, 0)]


def test_arbitrage_requires_spread_above_cost_in_aligned_hours(run):
    zones = [("H", None, "C", 1), ("Z", None, "C", 2), ("UNPRICED", None, "C", 3)]
    prices = readings("H", FRIDAY, [50.1] * 4) + readings(
        "Z", FRIDAY, [55.1, 45.1, 56.1, 10.1, 0.0]
    )
    states = to_sorted_tuples(
        run("hub_spread_states", bidding_zones=zones, zone_prices=prices),
        "ts",
        "spread",
        "state",
    )
    assert [row[1:] for row in states] == [
        (5, "none"),
        (-5, "none"),
        (6, "from_hub"),
        (-40, "to_hub"),
    ]
    findings = to_sorted_tuples(run("cross_border_monthly_findings"))
    assert_close(findings, [("Z", "C", 2025, 4, 4, -8.5, None, 25, 4000, 1200, 70)])


def test_builds_historical_and_next_day_bid_features(run):
    # History starts at local midnight, and hour n has price n. Hour 170 has no demand row; 169 has zero total generation.
    start, hours = FRIDAY - 3 * HOUR, range(313)
    timestamps = [start + n * HOUR for n in hours]
    forecast = [(9, 9, 9, 9)] * 24 + [
        (10, 1, 2, 100),
        (80, 1, 2, 50_000),
        (None, 1, 2, None),
    ]
    history_df = run(
        "bid_features",
        day_ahead_prices=[
            ("M", ts, float(n), None, ts) for n, ts in enumerate(timestamps)
        ],
        realtime_generation=[
            ("M", ts, "0" if n == 169 else "1e3", f" {n} ", "2", "3", "4", ts)
            for n, ts in enumerate(timestamps)
        ],
        realtime_consumption=[
            ("M", ts, "", str(2 * n), ts) for n, ts in enumerate(timestamps) if n != 170
        ],
        weather_documents=[
            (
                "M",
                "archive",
                FRIDAY,
                200,
                weather_json(FRIDAY, [(5, 6, 7, 8)] * len(hours)),
            ),
            (
                "M",
                "forecast",
                FRIDAY + 13 * DAY,
                200,
                weather_json(FRIDAY + 13 * DAY, [(0, 0, 0, 0)] * 72),
            ),
            (
                "M",
                "forecast",
                start + 14 * DAY,
                200,
                weather_json(FRIDAY + 14 * DAY, forecast),
            ),
        ],
    )
    assert_close(
        to_sorted_tuples(history_df)[:2],
        [
            (
                "M",
                timestamps[168],
                168,
                0,
                4,
                4,
                0,
                5,
                6,
                7,
                8,
                177,
                168,
                2,
                336,
                -159,
                17.7,
                144,
                0,
            ),
            (
                "M",
                timestamps[171],
                171,
                3,
                4,
                4,
                0,
                5,
                6,
                7,
                8,
                180,
                171,
                2,
                342,
                -162,
                18.0,
                146,
                2,
            ),
        ],
    )
    correlations = {"net_surplus": -1, "re_share": 1, "renewable": 1, "wind": 1}
    correlations |= {"shortwave_radiation": None, "temperature_2m": None}
    assert_close(
        to_sorted_tuples(run("bid_feature_correlation")),
        [("M", name, 143, correlations[name]) for name in sorted(correlations)],
    )

    saturday = [start + 15 * DAY + n * HOUR for n in range(3)]
    assert to_sorted_tuples(run("weather_next_day")) == [
        ("M", saturday[n], n, 4, *forecast[24 + n]) for n in range(3)
    ]
    # Midnight has seven historical prices (168 to 312). The next two hours have five, so both lags use the latest price.
    assert_close(
        to_sorted_tuples(run("next_day_features")),
        [
            (
                "M",
                saturday[0],
                0,
                4,
                5,
                1,
                *forecast[24],
                15050,
                5000,
                5,
                33000,
                -17950,
                15050 / 450,
                312,
                168,
            ),
            (
                "M",
                saturday[1],
                1,
                4,
                5,
                1,
                *forecast[25],
                40000,
                5000,
                2500,
                20000,
                20000,
                80,
                289,
                289,
            ),
            (
                "M",
                saturday[2],
                2,
                4,
                5,
                1,
                *forecast[26],
                None,
                5000,
                None,
                None,
                None,
                None,
                290,
                290,
            ),
        ],
    )


def test_trailing_gaps_extend_to_end_of_their_own_feed(run):
    prices = readings("A", FRIDAY, [1.0, None, math.inf, 1.0, 1.0]) + readings(
        "B", FRIDAY + 75 * MINUTE, [1.0]
    )
    prices += readings("C", FRIDAY, [None])
    gaps_df = run(
        "feed_gap_report",
        zone_prices=prices,
        series_chunks=[make_chunk_row(FRIDAY, [1])],
    )
    assert to_sorted_tuples(gaps_df) == [
        ("zone_prices", "A", FRIDAY + HOUR, FRIDAY + 3 * HOUR, 2, False),
        ("zone_prices", "B", FRIDAY + 2 * HOUR, FRIDAY + 5 * HOUR, 3, True),
    ]


def test_reconciliation_flags_differences_over_one_cent_and_reports_earliest_worst_hour(
    spark, run, tmp_path
):
    pln_series_xml = element_xml("currency_Unit.name", "PLN") + period_xml(
        FRIDAY + 3 * HOUR, None, [400]
    )
    daily_df = run(
        "price_feed_reconciliation",
        series_chunks=[make_chunk_row(FRIDAY, [10, 20, 30, 40])],
        price_documents=[
            (
                "Z",
                FRIDAY,
                200,
                document_xml(
                    period_xml(FRIDAY, "PT30M", [10, 10.02, 22]), pln_series_xml
                ),
            )
        ],
        zone_prices=readings("Z", FRIDAY + 2 * HOUR, [28.0])
        + readings("Z", FRIDAY + DAY, [1.0]),
    )
    assert to_sorted_tuples(daily_df) == [
        ("Z", date(2025, 4, 4), 4, 2, 1, 3, 2, 2, FRIDAY + HOUR),
        ("Z", date(2025, 4, 5), 0, 0, 1, 0, 0, None, None),
    ]
    workspace = Workspace(spark, tmp_path, tmp_path / "output")
    JOBS["price_feed_reconciliation"](spark, tmp_path, workspace.output_dir)
    assert to_sorted_tuples(workspace.table("mismatched_price_hours").read())[0] == (
        "Z",
        FRIDAY + HOUR,
        20,
        22,
        None,
        2,
    )
    assert to_sorted_tuples(
        workspace.table("reports/prices_in_other_currencies").read(), "currency"
    ) == [("PLN",)]


def test_capture_price_is_weighted_by_hourly_generation(run):
    generation_xml = document_xml(
        source_xml("B16", FRIDAY, "PT30M", [2, 4, 1, None, 9]),
        source_xml("b16", FRIDAY, None, [0]),
    )
    capture_prices_df = run(
        "source_capture_prices",
        series_chunks=[make_chunk_row(FRIDAY, [-10, 50])],
        generation_documents=[("Z", FRIDAY, 200, generation_xml)],
    )
    assert to_sorted_tuples(capture_prices_df) == [
        ("Z", 2025, 4, "B16", "Solar", True, 2, 4, 20, 20, 5, 75),
        ("Z", 2025, 4, "b16", "b16", False, 1, 0, 0, -10, None, None),
    ]


def test_lira_revaluation_uses_as_of_exchange_rate(run):
    midnight = FRIDAY - 3 * HOUR
    quotes = [
        ("A", 100.0, 0.0),
        ("A", 100.0, 2.0),
        ("A", 999.0, 1.0),
        ("B", 110.0, 3.0),
    ]
    entries = [
        {"date": f"2025-04-{day}:00:00+03:00", "ptf": 84}
        for day in ("03T23", "04T00", "20T00")
    ]
    revalued_df = run(
        "lira_rate_revaluation",
        day_ahead_prices=[
            (market, midnight, *prices, FRIDAY) for market, *prices in quotes
        ],
        clearing_documents=[
            ("M", FRIDAY, 200, json.dumps({"body": {"ptfSmfList": entries}}))
        ],
    )
    expected_at_rate_42 = (84, 2.4, date(2025, 4, 4), 42, 2, 20)
    assert_close(
        to_sorted_tuples(revalued_df),
        [
            ("M", midnight - HOUR, 84, 2.4, *[None] * 4),
            ("M", midnight, *expected_at_rate_42),
            ("M", midnight + 16 * DAY, *expected_at_rate_42),
        ],
    )
