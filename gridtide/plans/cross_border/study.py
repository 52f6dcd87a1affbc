"""End-to-end cross-border study job and its summary metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint, run_concurrently
from gridtide.functions.aggregates import correlation, percent_where
from gridtide.functions.clock import calendar_columns
from gridtide.operators.couplings import align_hours, get_members_with_prices
from gridtide.operators.selection import between
from gridtide.plans.cross_border import alignment, arbitrage
from gridtide.plans.cross_border.arbitrage import TradingTerms
from gridtide.plans.zones.hourly import hourly_prices
from gridtide.workspace import Workspace


def summarize_key_findings(
    spreads: DataFrame, terms: TradingTerms = TradingTerms(), by_month: bool = False
) -> DataFrame:
    """Aggregate each zone's hub spread and correlation, share of export hours, and arbitrage PnL."""
    theoretical_pnl = F.sum(terms.theoretical.gross_pnl())
    realistic_pnl = F.sum(terms.realistic.gross_pnl())
    month_columns = calendar_columns("year", "month") if by_month else []
    return spreads.groupBy("zone_code", "coupling_code", *month_columns).agg(
        F.count("*").alias("hours"),
        F.avg("spread").alias("avg_spread"),
        correlation("price", "hub_price").alias("hub_corr"),
        percent_where(terms.theoretical.trades()).alias("trade_pct"),
        theoretical_pnl.alias("theoretical_pnl"),
        realistic_pnl.alias("realistic_pnl"),
        arbitrage.profit_reduction_pct(realistic_pnl, theoretical_pnl).alias(
            "reduction_pct"
        ),
    )


def cross_border_monthly_findings(
    spark: SparkSession, input_dir: str, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Return monthly zone-to-hub summary metrics to show whether an arbitrage opportunity persists."""
    return summarize_key_findings(
        arbitrage.read_spreads(spark, input_dir), terms, by_month=True
    )


def cross_border_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    terms: TradingTerms = TradingTerms(),
) -> DataFrame:
    """Write aligned prices, statistics and arbitrage results, and return zone-to-hub summary metrics.

    ``start`` and ``end`` restrict the study to a time range, such as one month.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    zones = workspace.read("bidding_zones")
    hourly = hourly_prices(between(workspace.read("zone_prices"), start, end))
    members = checkpoint(get_members_with_prices(zones, hourly))
    aligned_prices, _ = run_concurrently(
        spark,
        lambda: workspace.table("aligned_prices").replace(align_hours(hourly, members)),
        lambda: workspace.report_problems(
            "zones_without_prices", zones.join(members, "zone_code", "left_anti")
        ),
    )
    spreads = arbitrage.compute_hub_spreads(aligned_prices)
    workspace.publish(
        zone_aligned_hours=lambda: alignment.pivot_hourly_prices(aligned_prices),
        zone_price_statistics=lambda: alignment.zone_statistics(aligned_prices, zones),
        zone_correlation_matrix=lambda: alignment.zone_correlations(
            aligned_prices, members, alignment.get_max_coupling_size(zones)
        ),
        arbitrage_window_stats=lambda: arbitrage.summarize_arbitrage_windows(
            spreads, terms
        ),
        cross_border_pnl=lambda: arbitrage.hourly_pnl(spreads, terms),
        cross_border_daily_pnl=lambda: arbitrage.daily_pnl(spreads, terms),
        cross_border_summary=lambda: arbitrage.compare_scenarios(spreads, terms),
    )
    return summarize_key_findings(spreads, terms)
