"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. NaN and NULL are treated as distinct."""
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorted by the non-float columns. These are cast to strings so they compare exactly."""
    exact_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    columns = {
        name: pc.cast(table[name], pa.string()) if name in exact_cols else table[name]
        for name in table.schema.names
    }
    return (
        pa.table(columns)
        .sort_by([(name, "ascending") for name in exact_cols])
        .to_pandas()
    )
