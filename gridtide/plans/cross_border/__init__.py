"""Price spreads between coupled zones, and backtests of zone-to-hub arbitrage."""
