"""Missing value handling. The feed uses both NULL and NaN, which are normalised to NULL for downstream code."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_if_nan(value: str) -> Column:
    """Convert NaN to NULL. A single NaN would otherwise propagate through an average."""
    return F.expr(f"nanvl({value}, NULL)")


def clip_and_fill(
    value: str, lower: float, upper: float, otherwise: float = 0
) -> Column:
    """Fill missing values with ``otherwise`` and clip to the bounds, so the result is a safe model input."""
    return F.expr(
        f"least(greatest(coalesce(nanvl({value}, NULL), {otherwise}D), {lower}D), {upper}D)"
    )


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the given columns, defaulting to all double columns."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: null_if_nan(name) for name in columns})
