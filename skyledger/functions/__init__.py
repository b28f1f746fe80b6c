"""Column expression helpers. Each takes a column name or SQL expression and ignores the session time zone."""
