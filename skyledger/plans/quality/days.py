"""Data quality checks for days that the summary silently drops or computes from incomplete data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null
from skyledger.functions.times import DAY, HOUR, DayBasis, date_for_basis, utc_date
from skyledger.operators.revisions import current_hours, latest_sun_times
from skyledger.operators.summary import join_sun_times, is_daylight
from skyledger.schema import DAILY_VARIABLES, DAY_KEY, HOUR_KEY, REQUIRED_VARIABLES
from skyledger.sources.tables import load, load_tables


def daylight_lost_to_utc(readings: DataFrame, sun_times: DataFrame) -> DataFrame:
    """Count daylight hours per location for each day basis, and those missed only on the UTC basis."""
    hours = current_hours(readings)
    for basis in DayBasis:
        with_date = hours.withColumn("date", date_for_basis(basis))
        joined = join_sun_times(
            with_date, latest_sun_times(sun_times, basis), ["location_id"], "left"
        )
        hours = joined.withColumn(f"lit_{basis}", is_daylight()).drop(*DAILY_VARIABLES)
    return (
        hours.groupBy("location_id")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("count_if(lit_utc) AS lit_utc"),
            F.expr("count_if(lit_local) AS lit_local"),
            F.expr("count_if(lit_local AND NOT lit_utc) AS lost_hours"),
        )
        .withColumn("lost_share", F.try_divide("lost_hours", "lit_local"))
    )


def day_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daylight hours each location loses when days are split at UTC midnight."""
    return daylight_lost_to_utc(
        *load_tables(spark, data_dir, "hourly_readings", "daily_sun")
    )


def completeness(readings: DataFrame, sun_times: DataFrame) -> DataFrame:
    """Return record counts and the first failed completeness check for each day in either table."""
    has_required_values = " AND ".join(
        f"nanvl({name}, NULL) IS NOT NULL" for name in REQUIRED_VARIABLES
    )
    group_keys = ["location_id", utc_date("time").alias("date")]
    hourly_counts = (
        readings.groupBy(*HOUR_KEY)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(
                f"max(struct(fetched_at, fetch_id, {has_required_values} AS is_full)) AS newest"
            ),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(rows) AS delivered_rows"),
            F.expr("count(*) AS hours"),
            F.expr("count_if(newest.is_full) AS full_hours"),
        )
    )
    sun_counts = sun_times.groupBy(*group_keys).agg(
        F.expr("count(DISTINCT time) AS sun_times")
    )
    status = F.expr("""
        CASE WHEN hours = 0 THEN 'no_hours'
             WHEN sun_times = 0 THEN 'no_sun'
             WHEN hours < 24 THEN 'short'
             WHEN full_hours < hours THEN 'holes'
             ELSE 'complete' END""")
    return (
        hourly_counts.join(sun_counts, list(DAY_KEY), "full")
        .fillna(0)
        .withColumn("status", status)
    )


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day has sun times, all hourly readings and all required values."""
    return completeness(*load_tables(spark, data_dir, "hourly_readings", "daily_sun"))


def sun_issues(sun_times: DataFrame, tolerance_seconds: int = 600) -> DataFrame:
    """Find latest sun records that would empty or distort daylight statistics, labelling polar days and nights separately."""
    issue_sql = f"""
        CASE WHEN sunrise IS NULL AND sunset IS NULL AND daylight_duration = 0 THEN 'polar_night'
             WHEN sunrise IS NULL AND sunset IS NULL AND daylight_duration = {DAY} THEN 'polar_day'
             WHEN sunrise IS NULL OR sunset IS NULL THEN 'missing_bound'
             WHEN sunset <= sunrise THEN 'not_ordered'
             WHEN daylight_duration IS NULL THEN 'missing_duration'
             WHEN abs(sunset - sunrise - daylight_duration) > {tolerance_seconds} THEN 'duration_mismatch'
        END"""
    classified = nan_to_null(latest_sun_times(sun_times)).selectExpr(
        *DAY_KEY,
        "fetch_id",
        f"{issue_sql} AS issue",
        "sunset - sunrise AS span_seconds",
        f"daylight_duration / {HOUR} AS daylight_hours",
    )
    return classified.filter("issue IS NOT NULL")


def sun_times_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days whose sun times are missing, out of order or inconsistent with the daylight duration."""
    return sun_issues(load(spark, data_dir, "daily_sun"))
