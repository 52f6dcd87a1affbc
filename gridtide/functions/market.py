"""Market conventions: price flags, price regimes and gas plant margins."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions import ColumnOrName, as_column

# Prices above this threshold (EUR/MWh) are spikes.
SPIKE_PRICE = 200.0

# Bin edges (EUR/MWh) and labels for the price regimes; upper edges are inclusive.
REGIME_EDGES = [-999, 0, 50, 100, 200, 9999]
REGIME_LABELS = [
    "Negative",
    "Low (<50)",
    "Medium (50-100)",
    "High (100-200)",
    "Extreme (>200)",
]


@dataclass(frozen=True)
class GasPlant:
    """Combined-cycle plant parameters: gas price in EUR per thermal MWh, and efficiency."""

    gas_price: float = 35.0
    efficiency: float = 0.5

    def spark_spread(self, price: ColumnOrName) -> Column:
        """Return the power price minus the fuel cost per MWh generated."""
        return as_column(price) - self.gas_price / self.efficiency


def is_negative(price: ColumnOrName) -> Column:
    """Return whether a price is strictly below 0."""
    return as_column(price) < 0


def is_spike(price: ColumnOrName, threshold: float = SPIKE_PRICE) -> Column:
    """Return whether a price is above the spike threshold."""
    return as_column(price) > threshold


def sign_label(value: ColumnOrName) -> Column:
    """Label a value as 'positive', 'negative' or 'zero'."""
    value = as_column(value)
    return (
        F.when(value > 0, "positive")
        .when(value < 0, "negative")
        .when(value == 0, "zero")
    )


def regime_number(price: ColumnOrName) -> Column:
    """Bucket a price into a regime from 1 (negative) to 5 (extreme); null if out of range."""
    price = as_column(price)
    regime = F.when(price <= REGIME_EDGES[0], None)
    for number, upper_edge in enumerate(REGIME_EDGES[1:], start=1):
        regime = regime.when(price <= upper_edge, number)
    return regime


def regime_label(regime: ColumnOrName) -> Column:
    """Map a regime number to its dashboard label."""
    return F.get(F.lit(REGIME_LABELS), as_column(regime) - 1)
