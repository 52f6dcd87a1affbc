"""Value at risk (VaR) of hourly price returns pooled across all zones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.ordered import with_row_window_columns
from gridtide.operators.price_features import return_column
from gridtide.operators.quantiles import RANK_ERROR, approx_value_at_risk, value_at_risk
from gridtide.plans.zones.hourly import read_hourly_prices


def pooled_return_var(
    spark: SparkSession, input_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute exact VaR and conditional VaR over the hourly returns of all zones."""
    return value_at_risk(
        _read_returns(spark, input_dir), [], "price_return_pct", confidence
    )


def pooled_return_var_approx(
    spark: SparkSession,
    input_dir: str,
    confidence: float = 0.95,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate VaR over the hourly returns of all zones (0.1% rank error by default)."""
    return approx_value_at_risk(
        _read_returns(spark, input_dir), "price_return_pct", confidence, rank_error
    )


def _read_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    return with_row_window_columns(
        read_hourly_prices(spark, input_dir),
        ["zone_code"],
        1,
        partial(return_column, "price"),
    )
