"""The daily summary of the polled feed and its component aggregations."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, DayBasis, epoch_to_timestamp, utc_date
from skyledger.functions.units import metric_column, metric_name, to_metric
from skyledger.operators import summary
from skyledger.operators.joins import BROADCAST_ROWS
from skyledger.operators.revisions import current_hours, latest_sun_times
from skyledger.operators.timeline import filter_within_ranges
from skyledger.schema import (
    MEAN_VARIABLES,
    DAY_KEY,
    LAST_READING_VARIABLES,
    TOTAL_VARIABLES,
)
from skyledger.sources.requests import accepted_requests
from skyledger.sources.tables import load, load_tables

_LOCATION_KEY = ["location_id"]


def summarise_polls(
    readings: DataFrame, sun_times: DataFrame, basis: DayBasis = DayBasis.UTC
) -> DataFrame:
    """Summarise each location and date that has both hourly readings and sun times, using their latest versions."""
    return summary.summarise(
        _join_hours_with_sun(readings, sun_times, basis), _LOCATION_KEY
    )


def summarise_period(
    readings: DataFrame,
    sun_times: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    basis: DayBasis = DayBasis.UTC,
    with_fetched_at: bool = False,
) -> DataFrame:
    """Summarise the days from ``start_date`` to ``end_date`` inclusive, reading only the rows around that range.

    If ``with_fetched_at`` is set, include each day's latest ``fetched_at``, which the weather table
    uses to resolve conflicts between runs.
    """
    hours = _join_hours_with_sun(
        summary.prefilter_date_range(readings, start_date, end_date),
        summary.prefilter_date_range(sun_times, start_date, end_date),
        basis,
    )
    extra_aggregates = (
        [F.expr("max(fetched_at) AS fetched_at")] if with_fetched_at else []
    )
    days = summary.summarise(hours, _LOCATION_KEY, extra_aggregates)
    return days.filter(F.col("date").between(start_date, end_date))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary per location and UTC date, in metric units."""
    return summarise_polls(
        *load_tables(spark, data_dir, "hourly_readings", "daily_sun")
    )


def daily_summary_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise by local date, so readings join to the same day's sun times in every time zone."""
    return summarise_polls(
        *load_tables(spark, data_dir, "hourly_readings", "daily_sun"), DayBasis.LOCAL
    )


def summarise_requested_days(
    readings: DataFrame, sun_times: DataFrame, requests: DataFrame
) -> DataFrame:
    """Summarise the polled days that fall within any accepted request's date range for their location."""
    ranges = accepted_requests(requests).selectExpr(
        "location_id", "start_day AS range_start", "end_day AS range_end"
    )
    readings, sun_times = _prefilter_by_ranges(ranges, readings, sun_times)
    days = filter_within_ranges(latest_sun_times(sun_times), ranges, _LOCATION_KEY)
    return summary.summarise(
        summary.join_sun_times(current_hours(readings), days, _LOCATION_KEY),
        _LOCATION_KEY,
    )


def date_range_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the requested days that are already covered by polls and so do not need to be fetched."""
    return summarise_requested_days(
        *load_tables(
            spark, data_dir, "hourly_readings", "daily_sun", "forecast_requests"
        )
    )


def summarise_day_ahead(readings: DataFrame, sun_times: DataFrame) -> DataFrame:
    """Summarise each day from the rows fetched before it began, adding the hour count and latest fetch time."""
    fetched_before_day = f"unix_seconds(fetched_at) < floor(time / {DAY}) * {DAY}"
    hours = _join_hours_with_sun(
        readings.filter(fetched_before_day), sun_times.filter(fetched_before_day)
    )
    return summary.summarise(
        hours,
        _LOCATION_KEY,
        [F.expr("count(*) AS hours"), F.expr("max(fetched_at) AS known_at")],
    )


def day_ahead_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time summary as of the start of each day, for backtesting without look-ahead bias."""
    return summarise_day_ahead(
        *load_tables(spark, data_dir, "hourly_readings", "daily_sun")
    )


def get_metric_hours_with_sun(readings: DataFrame, sun_times: DataFrame) -> DataFrame:
    """Return the latest version of each hourly reading in metric units, left-joined to its date's sun times."""
    variables = (
        *LAST_READING_VARIABLES,
        "dew_point_2m",
        "visibility",
        "relative_humidity_2m",
    )
    columns = {
        "sunrise_at": epoch_to_timestamp("sunrise"),
        "sunset_at": epoch_to_timestamp("sunset"),
        "is_daylight": summary.is_daylight(),
        **{metric_name(variable): metric_column(variable) for variable in variables},
    }
    hours = summary.join_sun_times(
        current_hours(readings), latest_sun_times(sun_times), _LOCATION_KEY, "left"
    )
    return hours.withColumns({"hour_at": epoch_to_timestamp("time"), **columns}).select(
        "location_id", "hour_at", "date", *columns
    )


def hourly_metric_daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's underlying hourly readings in metric units, with sun times and a daylight flag."""
    return get_metric_hours_with_sun(
        *load_tables(spark, data_dir, "hourly_readings", "daily_sun")
    )


def aggregate_daily_stats(hours: DataFrame) -> DataFrame:
    """Aggregate current ``hours`` into a row count, means and totals per location and date."""
    by_day = to_metric(hours, MEAN_VARIABLES + TOTAL_VARIABLES).groupBy(*DAY_KEY)
    return by_day.agg(F.expr("count(*) AS hours"), *summary.whole_day_statistics())


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whole-day means and totals, including days the summary drops because they have no sun times."""
    return aggregate_daily_stats(
        current_hours(load(spark, data_dir, "hourly_readings"))
    )


def aggregate_daylight_stats(
    readings: DataFrame, sun_times: DataFrame, basis: DayBasis = DayBasis.UTC
) -> DataFrame:
    """Aggregate daylight readings into a daily count, means and totals. Days without any are omitted."""
    hours = to_metric(
        _join_hours_with_sun(readings, sun_times, basis),
        MEAN_VARIABLES + TOTAL_VARIABLES,
    )
    daylight_hours = hours.withColumn("is_daylight", summary.is_daylight()).filter(
        "is_daylight"
    )
    return daylight_hours.groupBy(*DAY_KEY).agg(
        F.expr("count(*) AS daylight_readings"), *summary.daylight_statistics()
    )


def daylight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daylight means and totals, with the number of readings they are based on."""
    return aggregate_daylight_stats(
        *load_tables(spark, data_dir, "hourly_readings", "daily_sun")
    )


def get_last_daily_readings(hours: DataFrame) -> DataFrame:
    """Return each variable's last value and the last reading time per day, from current ``hours``."""
    by_day = to_metric(hours, LAST_READING_VARIABLES).groupBy(*DAY_KEY)
    return by_day.agg(F.expr("max(time) AS last_time"), *summary.latest_readings())


def last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's last readings, including days that have no sun times."""
    return get_last_daily_readings(
        current_hours(load(spark, data_dir, "hourly_readings"))
    )


def _prefilter_by_ranges(ranges: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to the overall date bounds of ``ranges`` before any shuffle.

    Per-location bounds are also applied if there are few enough locations to broadcast them.
    """
    bounds = ranges.groupBy(*_LOCATION_KEY).agg(
        F.min("range_start").alias("first"), F.max("range_end").alias("last")
    )
    location_count, start_date, end_date = bounds.selectExpr(
        "count(*)", "min(first)", "max(last)"
    ).first()
    filtered_dfs = [
        (
            summary.prefilter_date_range(df, start_date, end_date)
            if location_count
            else df.filter("false")
        )
        for df in dfs
    ]
    if location_count > BROADCAST_ROWS:
        return filtered_dfs
    in_bounds = (F.col("location_id") == F.col("owner")) & utc_date("time").between(
        F.col("first"), F.col("last")
    )
    bounds = F.broadcast(bounds.withColumnRenamed("location_id", "owner"))
    return [df.join(bounds, in_bounds, "left_semi") for df in filtered_dfs]


def _join_hours_with_sun(
    readings: DataFrame, sun_times: DataFrame, basis: DayBasis = DayBasis.UTC
) -> DataFrame:
    return summary.join_sun_times(
        current_hours(readings, basis),
        latest_sun_times(sun_times, basis),
        _LOCATION_KEY,
    )
