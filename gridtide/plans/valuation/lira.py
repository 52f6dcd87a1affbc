"""Daily lira-per-euro exchange rates implied by auction prices quoted in both currencies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint, run_concurrently
from gridtide.functions.clock import MARKET_TIME, date_of
from gridtide.functions.numbers import is_finite, round_to_cents
from gridtide.operators.joins import join_group_aggregates
from gridtide.operators.selection import (
    ROW_ARRIVAL_ORDER,
    first_per_key,
    select_latest_document_rows,
)
from gridtide.plans.dashboard.market_prices import LIRA_PER_EURO
from gridtide.plans.ingest import ingest
from gridtide.sources.clearing import clearing_entries, parse_clearing_documents
from gridtide.workspace import Workspace


def daily_rates(raw_prices: DataFrame) -> DataFrame:
    """Compute ``try_per_eur`` by local ``rate_date`` from the first row per market and hour with both prices positive."""
    is_valid = (
        is_finite("price")
        & is_finite("price_eur")
        & (F.least("price", "price_eur") > 0)
    )
    quotes = first_per_key(
        raw_prices.filter(is_valid),
        ["market_code", "ts"],
        ROW_ARRIVAL_ORDER,
        ["price", "price_eur"],
    )
    rate = F.sum("price") / F.sum("price_eur")
    return quotes.groupBy(date_of("ts", MARKET_TIME).alias("rate_date")).agg(
        rate.alias("try_per_eur")
    )


def convert_lira_to_eur(
    prices: DataFrame, rates: DataFrame, fixed_rate: float = LIRA_PER_EURO
) -> DataFrame:
    """Convert each lira ``price`` at the latest rate as of its local date; ``price_eur`` is null if no rate exists."""
    prices = prices.withColumn("day", date_of("ts", MARKET_TIME))
    # Forward-fill rates over one row per date to avoid running the window over every price row.
    days = (
        prices.select("day")
        .distinct()
        .join(rates.withColumn("day", F.col("rate_date")), "day", "full")
    )
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(Window.orderBy("day"))
        for name in rates.columns
    }
    price, rate = F.col("price"), F.col("try_per_eur")
    return join_group_aggregates(
        prices, checkpoint(days.withColumns(filled_cols)), ["day"], "ts"
    ).select(
        "market_code",
        "ts",
        price.alias("price_try"),
        round_to_cents(price / fixed_rate).alias("fixed_price_eur"),
        "rate_date",
        rate,
        F.try_divide(price, rate).alias("price_eur"),
        (100 * (rate / fixed_rate - 1)).alias("fixed_error_pct"),
    )


def lira_rate_revaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lira_per_euro: float = LIRA_PER_EURO,
) -> DataFrame:
    """Write daily lira exchange rates and revalued clearing prices; return the prices with the fixed-rate error."""
    workspace = Workspace(spark, input_dir, output_dir)
    documents = parse_clearing_documents(workspace.read("clearing_documents"))
    rates, entries = run_concurrently(
        spark,
        lambda: workspace.table("lira_rates").replace(
            daily_rates(workspace.read("day_ahead_prices"))
        ),
        lambda: ingest(workspace, "clearing_documents", documents, clearing_entries),
    )
    prices = checkpoint(select_latest_document_rows(entries, ["market_code", "ts"]))
    revalued = workspace.table("revalued_prices").replace(
        convert_lira_to_eur(prices, rates, lira_per_euro)
    )
    has_same_day_rate = F.col("rate_date").eqNullSafe(date_of("ts", MARKET_TIME))
    workspace.report_problems(
        "prices_without_a_rate_of_their_day", revalued.filter(~has_same_day_rate)
    )
    return revalued
