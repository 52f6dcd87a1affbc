"""Day-ahead price and intraday spread analysis. Calendar columns use local market time."""
