"""Deduplication and latest-version selection for rows that the feed delivers repeatedly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import MICROS, DayBasis, date_for_basis
from skyledger.schema import DAY_KEY, HOUR_KEY

POLL_ORDER = ("fetched_at", "fetch_id")
RUN_ORDER = ("fetched_at", "response_id")
VERSION_KEY = (*HOUR_KEY, "fetch_id")

# SQL for the lead time in microseconds: how long before its time a row was fetched.
LEAD_MICROS = f"(time * {MICROS} - unix_micros(fetched_at))"


def is_forecast() -> Column:
    """Return whether a row was fetched before its ``time``."""
    return F.expr(f"{LEAD_MICROS} > 0")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed key
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire row with the greatest ``order_by`` values for each key."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order_by], 1, "recency"
    ).drop("recency")


def latest_per_key_with_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_col: str
) -> DataFrame:
    """Like ``latest_per_key``, but ``min_col`` takes its minimum over all rows of the key."""
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, min_col)
    ]
    latest_version = F.expr(
        f"max(struct({', '.join([*order_by, *value_cols])})) AS version"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_version, F.min(min_col).alias(min_col))
        .select(*keys, "version.*", min_col)
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], skew_threshold: int = 100_000
) -> DataFrame:
    """Keep one arbitrary row per key, with all its columns.

    ``dropDuplicates`` would first hold each task's entire input in a hash table. Here rows stream into the
    shuffle and are deduplicated in its sorted partitions. Only if a key is skewed by more than ``skew_threshold``
    rows are they also deduplicated before the shuffle, so that its duplicates do not all land in one task.
    """
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(*keys), 1024)).count()
    is_skewed = bucket_counts.agg(
        F.max("count") > F.lit(skew_threshold) + F.sum("count") * 2 / 1024
    ).first()[0]
    partitioned = df if is_skewed else df.repartition(*keys)
    return top_n_per_key(partitioned, keys, [F.lit(0)], 1, "copy_number").drop(
        "copy_number"
    )


def deduplicate_versions(readings: DataFrame) -> DataFrame:
    """Keep one row per location, time and poll, dropping duplicates but preserving revisions."""
    return readings.dropDuplicates(list(VERSION_KEY))


def current_hours(readings: DataFrame, basis: DayBasis = DayBasis.UTC) -> DataFrame:
    """Return the latest version of each hourly reading, with its ``date``."""
    return latest_per_key(readings, HOUR_KEY, POLL_ORDER).withColumn(
        "date", date_for_basis(basis)
    )


def latest_sun_times(sun_times: DataFrame, basis: DayBasis = DayBasis.UTC) -> DataFrame:
    """Return the latest sun times per location and ``date``. A clock change gives a date two ``time`` values."""
    return latest_per_key(
        sun_times.withColumn("date", date_for_basis(basis)),
        DAY_KEY,
        (*POLL_ORDER, "time"),
    )
