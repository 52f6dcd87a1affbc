"""Strict numeric parsing, rounding and ratios that return null instead of raising errors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions import ColumnOrName, as_column

NUMBER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite. NaN and infinity yield false and null yields null, so filters drop them all."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite double; null for non-numeric text, units, decimal commas and ``NaN``."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{NUMBER_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def round_to_cents(value: ColumnOrName) -> Column:
    """Round half-even to two decimals."""
    return F.bround(value, 2)


def round_to_integer(value: ColumnOrName) -> Column:
    """Round half-even to an integer."""
    return F.rint(value).try_cast("long")


def round_float_noise(value: ColumnOrName) -> Column:
    """Round to nine decimals to remove floating-point noise.

    The low-order bits of a distributed sum depend on summation order. Round means and differences
    before comparing them with a threshold so that the result is deterministic.
    """
    return F.bround(value, 9)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * as_column(part), total)


def percent_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is 0. A negative base flips the sign."""
    return 100.0 * (F.try_divide(value, previous) - 1.0)


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip a value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, float(lower_bound)).otherwise(value)


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Clip a value to an upper bound. Unlike ``least``, this preserves nulls."""
    return F.when(value > upper_bound, float(upper_bound)).otherwise(value)
