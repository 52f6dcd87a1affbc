"""Hourly next-day bid recommendations based on prices, weather, generation and demand."""
