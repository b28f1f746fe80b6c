"""Tests for the shared SQL statements."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skyledger.statements import load_statement
from tests.comparing import run_sql


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("name", ["clean_readings", "clean_sun", "clean_stored"])
def test_cleaning_removes_all_nans(samples, name, size):
    float_columns = [
        column
        for column in run_sql(load_statement(name), samples / size).columns
        if column.type == pa.float64()
    ]
    assert float_columns
    assert not any(pc.any(pc.is_nan(column)).as_py() for column in float_columns)
