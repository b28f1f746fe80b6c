"""Joins that maintain parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows to broadcast: about 60 MB for rows with a few numeric columns.
BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, such as its own aggregates.

    Adaptive query execution splits a skewed key across tasks, but only if both sides were shuffled for
    the join itself and nothing downstream relies on that partitioning. An extra join key derived from the
    others ensures both conditions and, unlike salting, does not replicate rows for non-skewed keys.
    """
    key_hash = F.hash(*keys)
    return (
        df.withColumn("route", key_hash)
        .join(lookup_df.withColumn("route", key_hash), [*keys, "route"], how)
        .drop("route")
    )
