"""Skyledger turns hourly weather forecasts for many locations into daily summaries on Spark."""
