"""Valuation of generation output and lira-denominated prices in euros."""
