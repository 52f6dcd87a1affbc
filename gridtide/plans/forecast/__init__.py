"""Hub price forecasting from calendar features, market fundamentals and lagged prices."""
