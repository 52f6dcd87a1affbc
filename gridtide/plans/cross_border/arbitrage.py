"""Zone-to-hub price spreads, and a backtest of buying in a zone and selling at its hub."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint
from gridtide.functions.aggregates import percent_where
from gridtide.functions.clock import calendar_columns
from gridtide.functions.numbers import round_float_noise
from gridtide.operators.grids import build_date_spine
from gridtide.operators.joins import join_series
from gridtide.operators.ordered import with_global_row_numbers, with_running_totals
from gridtide.plans.cross_border.alignment import read_aligned_prices


@dataclass(frozen=True)
class Scenario:
    """A backtest scenario that trades ``mw`` whenever the zone is cheaper than its hub by more than ``cost`` EUR/MWh."""

    cost: float
    mw: float

    def trades(self) -> Column:
        """Return a boolean column that is true when the hour's spread triggers a trade."""
        return F.col("spread") < -self.cost

    def gross_pnl(self) -> Column:
        """Return the hourly gross PnL. The cost is only a trade threshold and is not subtracted."""
        return F.when(self.trades(), -F.col("spread") * self.mw).otherwise(0.0)

    def net_pnl(self) -> Column:
        """Return the hourly PnL net of the cost on every MW traded."""
        return F.when(
            self.trades(), (-F.col("spread") - self.cost) * self.mw
        ).otherwise(0.0)


@dataclass(frozen=True)
class TradingTerms:
    """Costs in EUR/MWh, position size, and the fraction of the position that cross-border capacity allows."""

    transmission_cost: float = 5.0
    auction_cost: float = 25.0
    capacity_mw: float = 100.0
    utilization: float = 0.30

    @property
    def theoretical(self) -> Scenario:
        """Scenario with the full position and transmission cost only."""
        return Scenario(self.transmission_cost, self.capacity_mw)

    @property
    def realistic(self) -> Scenario:
        """Scenario with the position scaled by ``utilization`` and the capacity auction cost added."""
        return Scenario(
            self.transmission_cost + self.auction_cost,
            self.capacity_mw * self.utilization,
        )


def compute_hub_spreads(aligned: DataFrame) -> DataFrame:
    """Compute each non-hub zone's hourly price minus its hub's. Couplings without hub prices produce no rows."""
    spread = round_float_noise(F.col("price") - F.col("hub_price"))
    return aligned.filter("zone_code != hub_code").select(
        "zone_code",
        "coupling_code",
        "ts",
        "hub_code",
        "price",
        "hub_price",
        spread.alias("spread"),
    )


def with_arbitrage_state(
    spreads: DataFrame, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Add ``state``: the trade direction in which the spread exceeds the transmission cost, if any."""
    spread = F.col("spread")
    cost = terms.transmission_cost
    state = (
        F.when(spread > cost, "from_hub")
        .when(spread < -cost, "to_hub")
        .otherwise("none")
    )
    return spreads.withColumn("state", state)


def summarize_arbitrage_windows(
    spreads: DataFrame, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Compute each zone's mean spread, maximum absolute spread and percentage of hours in each arbitrage state."""
    state = F.col("state")
    return (
        with_arbitrage_state(spreads, terms)
        .groupBy("zone_code", "hub_code")
        .agg(
            F.count("*").alias("hours"),
            F.avg("spread").alias("avg_spread"),
            F.max(F.abs("spread")).alias("max_abs_spread"),
            percent_where(state == "from_hub").alias("from_hub_pct"),
            percent_where(state == "to_hub").alias("to_hub_pct"),
            percent_where(state == "none").alias("idle_pct"),
        )
    )


def hourly_pnl(spreads: DataFrame, terms: TradingTerms = TradingTerms()) -> DataFrame:
    """Compute hourly gross PnL for both scenarios, with running totals per zone."""
    pnl = spreads.select(
        "zone_code",
        "ts",
        "spread",
        terms.theoretical.gross_pnl().alias("theoretical_pnl"),
        terms.realistic.gross_pnl().alias("realistic_pnl"),
    )
    return with_running_totals(
        pnl,
        ["zone_code"],
        {"theoretical_cum": "theoretical_pnl", "realistic_cum": "realistic_pnl"},
    )


def daily_pnl(spreads: DataFrame, terms: TradingTerms = TradingTerms()) -> DataFrame:
    """Aggregate hours, trades and realistic PnL by zone and UTC date, zero-filling gaps in each zone's date range."""
    daily_totals = checkpoint(
        spreads.groupBy("zone_code", *calendar_columns("date")).agg(
            F.count("*").alias("hours"),
            F.count_if(terms.realistic.trades()).alias("trades"),
            F.sum(terms.realistic.gross_pnl()).alias("realistic_pnl"),
        )
    )
    return join_series(
        build_date_spine(daily_totals, ["zone_code"]),
        daily_totals,
        ["zone_code", "date"],
        "left",
    ).fillna(0)


def profit_reduction_pct(realistic: Column, theoretical: Column) -> Column:
    """Return the percentage reduction from theoretical to realistic PnL."""
    return 100.0 * (1.0 - F.try_divide(realistic, theoretical))


def compare_scenarios(
    spreads: DataFrame, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Return one row per zone and scenario with the trade count, total PnL and mean PnL over days with data."""
    scenarios = {"theoretical": terms.theoretical, "realistic": terms.realistic}
    daily_totals = spreads.groupBy("zone_code", *calendar_columns("date")).agg(
        *(
            F.count_if(scenario.trades()).alias(f"{name}_trades")
            for name, scenario in scenarios.items()
        ),
        *(
            F.sum(scenario.gross_pnl()).alias(name)
            for name, scenario in scenarios.items()
        ),
    )

    def summarize_scenario(name: str, reduction: Column) -> Column:
        return F.struct(
            F.lit(name).alias("scenario"),
            F.sum(f"{name}_trades").alias("trades"),
            F.count("*").alias("days"),
            F.sum(name).alias("total_pnl"),
            F.avg(name).alias("daily_avg_pnl"),
            reduction.alias("reduction_pct"),
        )

    summaries = F.array(
        summarize_scenario("theoretical", F.lit(None).cast("double")),
        summarize_scenario(
            "realistic", profit_reduction_pct(F.sum("realistic"), F.sum("theoretical"))
        ),
    )
    return (
        daily_totals.groupBy("zone_code")
        .agg(summaries.alias("outcomes"))
        .select("zone_code", F.inline_outer("outcomes"))
    )


def build_trade_ledger(
    spreads: DataFrame, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Number the realistic scenario's trades chronologically across all zones, and add the cumulative net PnL."""
    scenario = terms.realistic
    trades = spreads.filter(scenario.trades()).select(
        "zone_code", "ts", "spread", scenario.net_pnl().alias("net_pnl")
    )
    ledger, _ = with_global_row_numbers(
        trades, ["ts", "zone_code"], "trade_no", {"book_pnl": "net_pnl"}
    )
    return ledger.select("trade_no", *trades.columns, "book_pnl")


def read_spreads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the landed prices and compute their hub spreads."""
    aligned, _ = read_aligned_prices(spark, input_dir)
    return compute_hub_spreads(aligned)


def hub_spread_states(
    spark: SparkSession, input_dir: str, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Classify each zone and hour by whether its hub spread exceeds the transmission cost, and in which direction."""
    return with_arbitrage_state(read_spreads(spark, input_dir), terms).drop(
        "coupling_code"
    )


def arbitrage_window_stats(
    spark: SparkSession, input_dir: str, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Report how often each zone's hub spread exceeds the transmission cost in each direction."""
    return summarize_arbitrage_windows(read_spreads(spark, input_dir), terms)


def cross_border_pnl(
    spark: SparkSession, input_dir: str, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Backtest buying in a zone and selling at its hub each hour, under the theoretical and realistic scenarios."""
    return hourly_pnl(read_spreads(spark, input_dir), terms)


def cross_border_daily_pnl(
    spark: SparkSession, input_dir: str, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Aggregate realistic cross-border PnL by day, including days without trades."""
    return daily_pnl(read_spreads(spark, input_dir), terms)


def cross_border_summary(
    spark: SparkSession, input_dir: str, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Compare theoretical and realistic cross-border trading per zone."""
    return compare_scenarios(read_spreads(spark, input_dir), terms)


def cross_border_net_ledger(
    spark: SparkSession, input_dir: str, terms: TradingTerms = TradingTerms()
) -> DataFrame:
    """Build a numbered ledger of all realistic cross-border trades, net of costs."""
    return build_trade_ledger(read_spreads(spark, input_dir), terms)
