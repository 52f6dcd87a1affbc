"""Market couplings: groups of one to six bidding zones that trade with each other. Rank 1 is the hub."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.cluster import checkpoint
from gridtide.operators.joins import join_group_aggregates

HUB_RANK = 1

# Ranks that get a column in the wide tables, regardless of which zones have data.
COLUMN_RANKS = range(1, 7)


def get_members_with_prices(zones: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the listed zones that have prices, checkpointed to avoid recomputation.

    Each row includes its coupling's ``hub_code``, the number of ``zones`` with prices in the coupling,
    and a zero-based ``zone_index`` among those zones, ordered by rank.
    """
    rank_window = Window.partitionBy("coupling_code").orderBy("zone_rank")
    coupling_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    members = zones.join(
        prices.select("zone_code").distinct(), "zone_code", "left_semi"
    ).select(
        "zone_code",
        "coupling_code",
        "zone_rank",
        _value_at_rank(HUB_RANK, "zone_code").over(coupling_window).alias("hub_code"),
        F.count("*").over(coupling_window).alias("zones"),
        (F.row_number().over(rank_window) - 1).alias("zone_index"),
    )
    return checkpoint(members)


def align_hours(hourly_prices: DataFrame, members: DataFrame) -> DataFrame:
    """Filter member prices to the hours shared by all zones in their coupling and add ``hub_price``."""
    window = Window.partitionBy("coupling_code", "ts")
    return (
        join_group_aggregates(hourly_prices, members, ["zone_code"], "ts")
        .withColumns(
            {
                "present": F.count("*").over(window),
                "hub_price": _value_at_rank(HUB_RANK, "price").over(window),
            }
        )
        .filter("present = zones")
        .drop("present", "zones")
    )


def pivot_prices_by_rank(price_col: str = "price") -> list[Column]:
    """Return aggregate expressions that pivot prices by zone rank into ``price_1`` to ``price_6``."""
    return [
        _value_at_rank(rank, price_col).alias(f"price_{rank}") for rank in COLUMN_RANKS
    ]


def _value_at_rank(rank: int, value_col: str) -> Column:
    return F.max(F.when(F.col("zone_rank") == rank, F.col(value_col)))
