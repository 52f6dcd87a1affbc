"""Aggregate expressions shared by the reports. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions import ColumnOrName, as_column
from gridtide.functions.market import is_negative
from gridtide.functions.numbers import clip_lower, clip_upper, percent


def percent_where(condition: Column) -> Column:
    """Return the percentage of rows in a group that match the condition."""
    return percent(F.count_if(condition), F.count("*"))


def mean_where(condition: Column, value: ColumnOrName) -> Column:
    """Return the mean over rows matching the condition, or null if none match."""
    return F.avg(F.when(condition, as_column(value)))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Return the sum over rows matching the condition, or 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0.0))


def variance(value: ColumnOrName) -> Column:
    """Return the population variance; exactly 0 for constant input, despite partial-aggregation rounding error."""
    return F.when(F.min(value) < F.max(value), F.var_pop(value)).otherwise(0.0)


def pearson_from_moments(
    covariance: Column, variance_a: Column, variance_b: Column
) -> Column:
    """Compute Pearson's r from the covariance and variances; null if either variance is 0."""
    return clip_upper(
        clip_lower(F.try_divide(covariance, F.sqrt(variance_a * variance_b)), -1), 1
    )


def correlation(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute Pearson's r for two non-null columns; null for fewer than two rows or if either is constant."""
    return pearson_from_moments(F.covar_pop(a, b), variance(a), variance(b))


_PRICE_STATISTICS = {
    "hours": F.count,
    "readings": F.count,
    "avg_price": F.avg,
    "std_price": F.stddev_samp,
    "min_price": F.min,
    "max_price": F.max,
    "negative_hours": lambda price: F.count_if(is_negative(price)),
    "negative_pct": lambda price: percent(
        F.count_if(is_negative(price)), F.count(price)
    ),
}


def price_statistics(price: ColumnOrName, *names: str) -> list[Column]:
    """Return the requested price aggregates, each aliased to its name, e.g. ``"hours", "avg_price"``."""
    return [_PRICE_STATISTICS[name](price).alias(name) for name in names]


def peak_offpeak_means(price: ColumnOrName, is_peak: Column) -> list[Column]:
    """Return the ``peak_avg_price`` and ``offpeak_avg_price`` aggregates."""
    return [
        mean_where(is_peak, price).alias("peak_avg_price"),
        mean_where(~is_peak, price).alias("offpeak_avg_price"),
    ]


def time_range(ts: ColumnOrName = "ts") -> list[Column]:
    """Return the earliest and latest timestamps as ``first_ts`` and ``last_ts``."""
    return [F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")]
