"""Electricity-market analytics on Spark: ingestion, dashboards, studies, forecasts and bids."""

__version__ = "0.1.0"
