-- Follows a double and is false for NaN. It goes by way of text, because DuckDB can drop a test
-- with isnan or = when a Parquet file's statistics, which ignore NaN, seem to decide it.
::VARCHAR NOT LIKE '%nan'
