"""Aggregations of hourly readings to one row per location and day."""
