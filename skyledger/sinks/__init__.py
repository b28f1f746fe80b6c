"""Output sinks: keyed Parquet tables, CSV exports and relational databases."""
