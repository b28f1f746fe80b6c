"""Ingestion from requests to typed hourly rows: validation, fetching, decoding and fetch planning."""
