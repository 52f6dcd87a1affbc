"""Test spread forecast features against reference SQL and the random forest on held-out data."""

import pytest

from gridtide.plans.cross_border.forecast import cross_border_spread_forecast
from gridtide.plans.cross_border.sql import SPREAD_FEATURES
from gridtide.workspace import Workspace
from tests.support import assert_same_rows, split_train_test, to_sorted_tuples, run_sql


def test_forecast_beats_baselines_and_drives_trades(spark, sample_dir, tmp_path):
    trades = (
        cross_border_spread_forecast(spark, sample_dir, tmp_path)
        .toPandas()
        .sort_values(["ts", "zone_code"])
    )
    workspace = Workspace(spark, sample_dir, tmp_path)
    features = run_sql(sample_dir, SPREAD_FEATURES)
    assert_same_rows(workspace.table("spread_features").read(), features)
    train, test = split_train_test(features.to_pandas(), "zone_code")
    assert sorted(zip(trades.zone_code, trades.spread)) == sorted(
        zip(test.zone_code, test.spread)
    )

    predictions = (trades.predicted, trades.spread_lag24, train.spread.mean())
    errors = [((trades.spread - prediction) ** 2).mean() for prediction in predictions]
    assert (
        errors[0] < min(errors[1:])
        and trades.predicted.between(train.spread.min(), train.spread.max()).all()
    )
    assert list(trades.traded) == list(trades.predicted < -30)
    assert list(trades.pnl) == pytest.approx(list(-30 * trades.spread * trades.traded))
    profits = workspace.table("spread_forecast_profit").read().toPandas()
    assert profits.forecast_pnl.sum() == pytest.approx(trades.pnl.sum())
    assert profits.hindsight_pnl.sum() == pytest.approx(
        -30 * trades.spread[trades.spread < -30].sum()
    )


def test_empty_input_returns_empty_forecast(spark, empty_dir):
    assert to_sorted_tuples(cross_border_spread_forecast(spark, empty_dir)) == []
