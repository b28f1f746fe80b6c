"""Incremental table loads from the polled feed."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null
from skyledger.functions.times import month_bounds, utc_date
from skyledger.operators.revisions import (
    POLL_ORDER,
    current_hours,
    latest_sun_times,
    latest_per_key_with_min,
)
from skyledger.operators.summary import (
    join_sun_times,
    filter_utc_dates,
    summarise,
    parse_sun_times,
)
from skyledger.plans.daily.summaries import summarise_polls
from skyledger.schema import (
    DAY_KEY,
    HOUR_KEY,
    NUMERIC_COLUMNS,
    VALUE_COLUMNS,
    VARIABLES_SCHEMA,
)
from skyledger.sinks.table import KeyedTable, day_table, hour_table
from skyledger.sources.tables import load, load_tables
from skyledger.workspace import new_workspace_path, pinned

CURRENT_HOURS_SCHEMA = (
    "location_id bigint, time bigint, fetch_id bigint, fetched_at timestamp, first_fetched_at timestamp, "
    f"utc_offset_seconds int, {VARIABLES_SCHEMA}"
)

# Differences between stored and new values within this tolerance are floating-point noise.
CHANGE_TOLERANCE = 1e-6


def merge_polls(readings: DataFrame, table: KeyedTable) -> None:
    """Merge readings into the current hourly table. The merge is idempotent and independent of load order."""
    updates = nan_to_null(readings).withColumn("first_fetched_at", F.col("fetched_at"))
    table.merge(
        updates,
        lambda df: latest_per_key_with_min(
            df, table.grouping(df), POLL_ORDER, "first_fetched_at"
        ),
    )


def hourly_current_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_month: datetime.date = datetime.date(2024, 12, 1),
) -> DataFrame:
    """Build the current hourly table in three loads: ``first_month``, later polls, then a backfill of earlier polls."""
    readings = load(spark, data_dir, "hourly_readings")
    table = hour_table(
        spark,
        output or new_workspace_path(spark, "current-hours"),
        CURRENT_HOURS_SCHEMA,
    )
    start, end = month_bounds(first_month)
    fetched_at = F.col("fetched_at")
    for period_filter in (
        (fetched_at >= start) & (fetched_at < end),
        fetched_at >= end,
        fetched_at < start,
    ):
        merge_polls(readings.filter(period_filter), table)
    return table.read()


def summarise_updated_days(
    readings: DataFrame, sun_times: DataFrame, since: datetime.datetime
) -> DataFrame:
    """Summarise each day that has a row fetched at or after ``since``, using all of that day's rows."""
    fetch_times = readings.select(*HOUR_KEY, "fetched_at").unionByName(
        sun_times.select(*HOUR_KEY, "fetched_at")
    )
    updates = fetch_times.filter(F.col("fetched_at") >= since)
    updated_keys = pinned(
        updates.select("location_id", utc_date("time").alias("date")).distinct()
    )
    dates = updated_keys.agg(F.collect_set("date")).first()[0]
    readings = filter_utc_dates(readings, dates)
    sun_times = filter_utc_dates(sun_times, dates)
    # Filter only the sun times, as the later join drops hours without one. Joining the raw readings to the
    # updated keys would cause skew by shuffling every duplicate of a row to the same task.
    updated_sun_times = latest_sun_times(sun_times).join(
        updated_keys, list(DAY_KEY), "left_semi"
    )
    return summarise(
        join_sun_times(current_hours(readings), updated_sun_times, ["location_id"]),
        ["location_id"],
    )


def with_upsert_actions(
    after: DataFrame, batch: DataFrame, before: DataFrame
) -> DataFrame:
    """Label each post-upsert row with the ``action`` the batch applied: inserted, replaced or kept."""
    join_keys = list(DAY_KEY)
    existing_keys = before.selectExpr(*join_keys, "'replaced' AS action")
    actions = (
        batch.select(*join_keys)
        .join(existing_keys, join_keys, "left")
        .fillna("inserted", "action")
    )
    return (
        after.join(actions, join_keys, "left")
        .fillna("kept", "action")
        .selectExpr(*join_keys, "action", *VALUE_COLUMNS)
    )


def summary_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime.datetime = datetime.datetime(2024, 12, 20, tzinfo=datetime.UTC),
) -> DataFrame:
    """Recompute only the days updated by recent polls, and upsert them into a copy of the weather table."""
    readings, sun_times, stored = load_tables(
        spark, data_dir, "hourly_readings", "daily_sun", "stored_weather"
    )
    table = day_table(spark, output or new_workspace_path(spark, "weather"))
    table.create_if_absent(stored)
    batch = table.upsert(
        parse_sun_times(summarise_updated_days(readings, sun_times, since))
    )
    return with_upsert_actions(table.read(), batch, stored)


def compare_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Summarise the differences between stored and incoming values of matching days, per numeric column."""

    def pack_numeric_columns(df: DataFrame, alias: str) -> DataFrame:
        values_sql = ", ".join(f"nanvl({column}, NULL)" for column in NUMERIC_COLUMNS)
        return df.selectExpr(*DAY_KEY, f"array({values_sql}) AS {alias}")

    joined = pack_numeric_columns(stored, "old").join(
        pack_numeric_columns(incoming, "new"), list(DAY_KEY)
    )
    value_diffs = joined.selectExpr(
        "new", "posexplode(old) AS (slot, before)"
    ).selectExpr(
        "slot", "before", "new[slot] AS after", "abs(new[slot] - before) AS change"
    )
    change_stats = value_diffs.groupBy("slot").agg(
        F.expr("count(*) AS pairs"),
        F.expr("count_if(before IS NOT NULL AND after IS NULL) AS erased"),
        F.expr("count_if(before IS NULL AND after IS NOT NULL) AS filled"),
        F.expr(f"count_if(change > {CHANGE_TOLERANCE}) AS changed"),
        F.expr("avg(change) AS mean_abs_change"),
        F.expr("max(change) AS max_abs_change"),
    )
    column_lookup = stored.sparkSession.tvf.posexplode(
        F.lit(list(NUMERIC_COLUMNS))
    ).toDF("slot", "column_name")
    return (
        column_lookup.join(change_stats, "slot", "left")
        .fillna(0, ["pairs", "erased", "filled", "changed"])
        .withColumn("unchanged", F.expr("pairs - erased - filled - changed"))
        .select(
            "column_name",
            "erased",
            "filled",
            "changed",
            "unchanged",
            "mean_abs_change",
            "max_abs_change",
        )
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh from the polls, reporting the stored values it would change, set to NULL or fill."""
    readings, sun_times, stored = load_tables(
        spark, data_dir, "hourly_readings", "daily_sun", "stored_weather"
    )
    return compare_days(stored, summarise_polls(readings, sun_times))
