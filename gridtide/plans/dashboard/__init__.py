"""Daily refresh pipeline that publishes the six dashboard tables."""
