"""Data quality checks across feeds: gap detection and reconciliation."""
