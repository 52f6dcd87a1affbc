"""Row-based window features for a price series, for use with ``with_row_window_columns``."""

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.numbers import percent_change
from gridtide.operators.frames import last_rows

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
LAGS = (24, 48, 168)


def rolling_columns(price: str, series: WindowSpec) -> dict[str, Column]:
    """Return the 24-row and 168-row moving averages and the 24-row sample standard deviation."""
    day = last_rows(series, HOURS_PER_DAY)
    week = last_rows(series, HOURS_PER_WEEK)
    return {
        "price_ma24h": day.mean(price),
        "price_ma7d": week.mean(price),
        "price_std24h": day.deviation(price),
    }


def lag_columns(
    price: str, series: WindowSpec, lags: Iterable[int] = LAGS
) -> dict[str, Column]:
    """Return ``price_lag<n>``, the price n rows earlier, for each n in ``lags``."""
    return {f"price_lag{lag}": F.lag(price, lag).over(series) for lag in lags}


def return_column(price: str, series: WindowSpec) -> dict[str, Column]:
    """Return ``price_return_pct``, the percent change from the previous row."""
    return {"price_return_pct": percent_change(price, F.lag(price).over(series))}
