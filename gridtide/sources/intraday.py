"""Hourly intraday contracts, named with a two-letter prefix and the local delivery hour, e.g. ``PH25040100``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions import ColumnOrName
from gridtide.functions.clock import MARKET_TIME, parse_local_timestamp


def delivery_start(contract_name: ColumnOrName, time_zone: str = MARKET_TIME) -> Column:
    """Parse characters 3 to 10 of a contract name as a yyMMddHH timestamp; return null if invalid."""
    return parse_local_timestamp(
        F.substring(contract_name, 3, 8), r"\d{8}", "yyMMddHH", time_zone
    )
