"""Test the bidding model's held-out accuracy and check bids against a Python reference implementation."""

from datetime import timedelta

import pytest

from gridtide.models.forest import Forest, ForestSettings, fit_forest
from gridtide.plans.bidding import backtest, model, report, sql
from gridtide.plans.bidding.features import FEATURES, LAG_FEATURES, history_features
from gridtide.workspace import Workspace
from tests.support import (
    assert_close,
    assert_same_rows,
    at,
    split_train_test,
    compute_error_metrics,
    create_df,
    to_sorted_tuples,
    run_sql,
)

SMALL_FOREST = ForestSettings(depth=5, trees=5)


def compute_expected_bid(forecast: float, prices) -> tuple:
    """Compute the expected columns ``hist_std`` through ``risk`` from a forecast and that hour's historical prices."""
    std = prices.std() if len(prices) > 1 else None
    q25 = prices.quantile(0.25) if len(prices) else None
    bid = min(value for value in (0.85 * forecast, q25) if value is not None)
    acceptance_pct = 100 * (prices >= bid).sum() / len(prices) if len(prices) else None
    band = (
        (None, None)
        if std is None
        else (round(max(forecast - std / 2, 0)), round(forecast + std / 2))
    )
    risk = ["HIGH", "MED", "LOW"][
        sum((acceptance_pct or 0) >= threshold for threshold in (75, 85))
    ]
    return std, q25, round(forecast), *band, round(bid), acceptance_pct, risk


def assert_bids_follow_rules(bids, input_dir) -> None:
    history = run_sql(input_dir, sql.BID_FEATURES).to_pandas()
    train, _ = split_train_test(history, "market_code")
    scorable_keys = [
        row[:3]
        for row in to_sorted_tuples(run_sql(input_dir, sql.NEXT_DAY_FEATURES))
        if None not in row
    ]
    assert scorable_keys and [row[:3] for row in bids] == scorable_keys
    for market, _, hour, forecast, *bid_values in bids:
        assert train.price.min() <= forecast <= train.price.max()
        assert_close(
            [bid_values],
            [
                compute_expected_bid(
                    forecast,
                    history.price[
                        (history.market_code == market) & (history.hour == hour)
                    ],
                )
            ],
        )


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train and save the full-size bidding model, returning its workspace and held-out predictions."""
    workspace = Workspace(spark, sample_dir, tmp_path_factory.mktemp("bidding"))
    return workspace, model.bid_model_train(spark, sample_dir, workspace.output_dir)


def test_bid_model_beats_mean_baseline_and_reports_error_metrics(trained):
    workspace, predictions_df = trained
    train, test = split_train_test(
        run_sql(workspace.input_dir, sql.BID_FEATURES).to_pandas(), "market_code"
    )
    _, markets, actual, predicted = zip(
        *to_sorted_tuples(predictions_df, "ts", "market_code", "actual", "predicted")
    )
    assert (markets, actual) == (tuple(test.market_code), tuple(test.price))
    baseline_mae, mae, r2 = compute_error_metrics(train, test, predicted)
    assert mae <= 0.8 * baseline_mae
    reported_metrics = to_sorted_tuples(
        workspace.table("reports/bid_model_error").read()
    )
    assert_close(
        reported_metrics, [("v2", len(train), len(test), baseline_mae, mae, r2)]
    )


def test_saved_model_generates_next_day_bids(spark, trained):
    workspace, _ = trained
    bids_df = report.daily_bid_report(
        spark, workspace.input_dir, workspace.output_dir, retrain=False
    )
    assert_bids_follow_rules(to_sorted_tuples(bids_df), workspace.input_dir)


def test_daily_job_bids_on_each_forecast_hour_or_reports_it_unscored(
    splitting_spark, awkward_dir, tmp_path
):
    bids = to_sorted_tuples(
        report.daily_bid_report(
            splitting_spark, awkward_dir, tmp_path, forest=SMALL_FOREST
        )
    )
    assert_bids_follow_rules(bids, awkward_dir)

    workspace = Workspace(splitting_spark, awkward_dir, tmp_path)
    assert to_sorted_tuples(
        workspace.table("reports/unscored_forecast_hours").read()
    ) == [
        (market, ts, [name for name, value in zip(FEATURES, values) if value is None])
        for market, ts, *values in to_sorted_tuples(
            run_sql(awkward_dir, sql.NEXT_DAY_FEATURES)
        )
        if None in values
    ]

    summary = report.bid_risk_summary(
        splitting_spark, awkward_dir, tmp_path, retrain=False
    ).toArrow()
    assert_same_rows(workspace.table("bid_risk_summary").read(), summary)
    assert [row[0] for row in to_sorted_tuples(summary)] == sorted(
        {row[0] for row in bids}
    )
    for market, bid_date, *counts, best_hours in to_sorted_tuples(summary):
        market_bids = [row for row in bids if row[0] == market]
        assert {(row[1] + timedelta(hours=3)).date() for row in market_bids} == {
            bid_date
        }
        assert counts == [
            len(market_bids),
            *(
                sum(row[-1] == risk for row in market_bids)
                for risk in ("LOW", "MED", "HIGH")
            ),
        ]
        assert best_hours == [row[2] for row in market_bids if row[-1] == "LOW"]


def test_risk_thresholds_are_inclusive_and_missing_history_is_high_risk(spark):
    # The bid is min(85, lower quartile); each hour varies how many historical prices fall below it.
    prices_by_hour = {
        0: [1.0] * 3 + [99.0] * 17,
        1: [1.0] * 4 + [99.0] * 16,
        2: [1.0] * 5 + [99.0] * 15,
        3: [1.0, 99.0],
        4: [85.0],
    }
    history_df = create_df(
        spark,
        "market_code string, hour int, price double",
        [("M", h, p) for h in prices_by_hour for p in prices_by_hour[h]],
    )
    rows = [("M", at(f"2025-04-01 0{hour}:00"), hour, 100.0) for hour in range(6)]
    forecasts_df = create_df(
        spark, "market_code string, ts timestamp, hour int, raw_forecast double", rows
    )
    assert to_sorted_tuples(
        report.recommend_bids(forecasts_df, history_df),
        "hour",
        "recommended_bid",
        "acceptance_pct",
        "risk",
    ) == [
        (0, 85, 85.0, "LOW"),
        (1, 85, 80.0, "MED"),
        (2, 74, 75.0, "MED"),
        (3, 26, 50.0, "HIGH"),
        (4, 85, 100.0, "LOW"),
        (5, 85, None, "HIGH"),
    ]


@pytest.fixture
def sharing_the_fit(trained, monkeypatch):
    """Patch ``fit_forest`` to reuse the model from ``trained`` when the features and settings match."""

    def load_or_fit(split, features, settings):
        is_trained = (features, settings) == (FEATURES, model.BID_FOREST)
        return (
            Forest.load(trained[0].table(model.MODEL_TABLE))
            if is_trained
            else fit_forest(split, features, settings)
        )

    monkeypatch.setattr(model, "fit_forest", load_or_fit)


def test_generation_and_demand_features_reduce_mae(spark, sample_dir, sharing_the_fit):
    scores = to_sorted_tuples(
        model.bid_model_comparison(spark, sample_dir), "model", "baseline_mae", "mae"
    )
    (weather_version, baseline_mae, weather_mae), (full_version, _, full_mae) = scores
    assert (
        (weather_version, full_version) == ("v1", "v2")
        and full_mae < weather_mae < baseline_mae
        and full_mae <= 0.8 * baseline_mae
    )


def test_backtest_uses_only_prior_prices_and_settles_bids(spark, trained):
    workspace, _ = trained
    settled_df = backtest.bid_report_backtest(
        spark, workspace.input_dir, workspace.output_dir, retrain=False
    )
    expected = run_sql(workspace.input_dir, sql.REPLAYED_BID_INPUTS)
    assert len(expected) > 100
    assert_same_rows(settled_df.select(*expected.column_names), expected)

    history = run_sql(workspace.input_dir, sql.BID_FEATURES).to_pandas()
    history["date"] = (history.ts + timedelta(hours=3)).dt.date
    history_by_market_hour = dict(list(history.groupby(["market_code", "hour"])))
    for bid in settled_df.collect():
        hour_history = history_by_market_hour.get(
            (bid.market_code, bid.hour), history[:0]
        )
        _, _, _, low, high, bid_price, *risk_metrics = compute_expected_bid(
            bid.raw_forecast, hour_history.price[hour_history.date < bid.bid_date]
        )
        accepted = None if bid.actual is None else bid.actual >= bid_price
        in_band = None if None in (bid.actual, low) else low <= bid.actual <= high
        assert_close(
            [bid[10:]],
            [(low, high, bid_price, *risk_metrics, bid.actual, accepted, in_band)],
        )

    bid_counts = to_sorted_tuples(
        workspace.table("bid_acceptance_by_risk").read(), "bids"
    )
    assert sum(n_bids for (n_bids,) in bid_counts) + workspace.table(
        "reports/unsettled_bids"
    ).read().count() == len(expected)


def test_net_surplus_ranks_in_top_three_by_feature_importance(
    spark, sample_dir, sharing_the_fit
):
    ranking = [
        feature
        for _, feature in to_sorted_tuples(
            model.bid_model_importance(spark, sample_dir), "place", "feature"
        )
    ]
    assert sorted(ranking) == sorted(FEATURES) and "net_surplus" in ranking[:3]


@pytest.mark.parametrize(
    "job",
    [
        model.bid_model_train,
        model.bid_model_comparison,
        report.daily_bid_report,
        report.bid_risk_summary,
        backtest.bid_report_backtest,
    ],
)
def test_empty_input_returns_empty_results(spark, empty_dir, job):
    assert to_sorted_tuples(job(spark, empty_dir)) == []


def test_history_features_do_not_materialize_unused_columns(spark):
    input_df = spark.range(170).selectExpr(
        "'M' AS market_code",
        "timestamp_seconds(id * 3600) AS ts",
        *(
            f"double(id) AS {name}"
            for name in ["price", *FEATURES]
            if name not in LAG_FEATURES
        ),
        "double(raise_error('an unused column was stored')) AS river",
    )
    assert to_sorted_tuples(history_features(input_df), "price", *LAG_FEATURES) == [
        (168, 144, 0),
        (169, 145, 1),
    ]
