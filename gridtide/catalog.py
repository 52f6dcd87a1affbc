"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gridtide.plans.audit import gaps, reconciliation
from gridtide.plans.bidding import backtest as bid_backtest
from gridtide.plans.bidding import features as bid_features
from gridtide.plans.bidding import model as bid_model
from gridtide.plans.bidding import report as bid_report
from gridtide.plans.cross_border import alignment, arbitrage
from gridtide.plans.cross_border import forecast as spread_forecast
from gridtide.plans.cross_border import study as cross_border_study
from gridtide.plans.dashboard import (
    backfill,
    generation_mix,
    history_import,
    market_prices,
    merge,
    price_history,
    publication,
    refresh,
)
from gridtide.plans.forecast import features as forecast_features
from gridtide.plans.forecast import models as forecast_models
from gridtide.plans.fundamentals import backtest
from gridtide.plans.fundamentals import hourly as fundamentals_hourly
from gridtide.plans.fundamentals import reports as fundamentals_reports
from gridtide.plans.fundamentals import study as fundamentals_study
from gridtide.plans.intraday import day_ahead, spreads
from gridtide.plans.intraday import study as intraday_study
from gridtide.plans.landing import corrections, feeds, quarantine, realtime, weather
from gridtide.plans.valuation import capture, lira
from gridtide.plans.zones import hourly as zone_hourly
from gridtide.plans.zones import reports as zone_reports
from gridtide.plans.zones import risk
from gridtide.streaming import features, intraday, series, zone_summaries

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Collect the public functions that take ``(spark, input_dir, ...)``, excluding ``read_`` helpers."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS_BY_AREA = {
    "Dashboard": _discover_jobs(
        refresh,
        price_history,
        generation_mix,
        market_prices,
        merge,
        publication,
        backfill,
        history_import,
    ),
    "Landed data": _discover_jobs(quarantine, feeds, weather, realtime, corrections),
    "Audit": _discover_jobs(gaps, reconciliation),
    "Valuation": _discover_jobs(capture, lira),
    "Zone prices": _discover_jobs(zone_hourly, zone_reports, risk),
    "Fundamentals": _discover_jobs(
        fundamentals_study, fundamentals_hourly, fundamentals_reports, backtest
    ),
    "Cross-border": _discover_jobs(
        cross_border_study, alignment, arbitrage, spread_forecast
    ),
    "Day-ahead and intraday": _discover_jobs(intraday_study, day_ahead, spreads),
    "Price forecast": _discover_jobs(forecast_features, forecast_models),
    "Bidding": _discover_jobs(bid_features, bid_model, bid_report, bid_backtest),
    "Streams": _discover_jobs(series, zone_summaries, features, intraday),
}

JOBS = {name: job for jobs in JOBS_BY_AREA.values() for name, job in jobs.items()}
