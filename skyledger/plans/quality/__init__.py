"""Data quality checks and profiling for the feed."""
