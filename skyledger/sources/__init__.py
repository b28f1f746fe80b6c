"""Data sources: Parquet tables, requests, the forecast service and its JSON payloads."""
