"""Validation and loading of landed data: quarantine, feed checks, quarterly loads and price corrections."""
