"""The daily summary: whole-day statistics, daylight statistics, last readings and sun times.

All four parts come from a single hash aggregation. Operators take the ``keys`` that identify a
series, excluding the date; with no keys they summarise a single location.
"""

import datetime
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.missing import null_if_nan
from skyledger.functions.times import (
    DAY,
    HOUR,
    timestamp_to_iso,
    epoch_to_iso,
    parse_timestamp,
)
from skyledger.functions.units import metric_name, to_metric
from skyledger.schema import (
    MEAN_VARIABLES,
    DAILY_VARIABLES,
    DAY_KEY,
    LAST_READING_VARIABLES,
    REQUIRED_VARIABLES,
    SUN_TIME_COLUMNS,
    TOTAL_VARIABLES,
    mean_name,
    total_name,
)


def is_daylight() -> Column:
    """Return whether ``time`` is between sunrise and sunset, inclusive. False if either bound is NULL."""
    return F.expr("coalesce(time >= sunrise AND time <= sunset, false)")


def whole_day_statistics() -> list[Column]:
    """Return aggregates over hourly readings in metric units. With no values, means are NULL and totals are 0."""
    means = [f"avg({name}) AS {mean_name(name)}" for name in MEAN_VARIABLES]
    totals = [
        f"coalesce(sum({name}), 0D) AS {total_name(name)}" for name in TOTAL_VARIABLES
    ]
    return [F.expr(aggregate) for aggregate in means + totals]


def daylight_statistics() -> list[Column]:
    """Return aggregates over the hours flagged ``is_daylight``. With no such hours, means and totals are NULL."""
    daylight_filter = "FILTER (WHERE is_daylight)"
    means = [
        f"avg({name}) {daylight_filter} AS {mean_name(name, 'daylight')}"
        for name in MEAN_VARIABLES
    ]
    totals = [
        f"sum(coalesce({name}, 0D)) {daylight_filter} AS {total_name(name, 'daylight')}"
        for name in TOTAL_VARIABLES
    ]
    return [F.expr(aggregate) for aggregate in means + totals]


def latest_readings(order_by: str = "time") -> list[Column]:
    """Return aggregates for each variable's latest non-NULL value. The values may come from different hours."""
    return [
        F.expr(
            f"max_by({name}, if({name} IS NULL, NULL, {order_by})) AS {metric_name(name)}"
        )
        for name in LAST_READING_VARIABLES
    ]


def sun_columns() -> dict[str, Column]:
    """Return the sun time output columns. ``daylight_hours`` is the reported duration, not sunset minus sunrise."""
    return {
        "daylight_hours": null_if_nan("daylight_duration") / HOUR,
        "sunrise_iso": epoch_to_iso("sunrise"),
        "sunset_iso": epoch_to_iso("sunset"),
    }


def join_sun_times(
    hours: DataFrame, sun_times: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each hour to the sun times of its ``date``. ``sun_times`` must have one row per key and date."""
    return hours.join(
        sun_times.select(*keys, "date", *DAILY_VARIABLES), [*keys, "date"], how
    )


def summarise(
    hours: DataFrame, keys: Sequence[str], extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate raw hourly readings, with their ``date`` and sun times, to one row per key and date.

    The result has the keys, the date, any ``extra_aggregates`` and then the 38 summary columns.
    """
    sun_aggregates = [F.expr(f"max({name}) AS {name}") for name in DAILY_VARIABLES]
    return (
        to_metric(hours, REQUIRED_VARIABLES)
        .withColumn("is_daylight", is_daylight())
        .groupBy(*keys, "date")
        .agg(
            *extra_aggregates,
            *whole_day_statistics(),
            *daylight_statistics(),
            *latest_readings(),
            *sun_aggregates,
        )
        .withColumns(sun_columns())
        .drop(*DAILY_VARIABLES)
    )


def prefilter_date_range(
    readings: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Keep the rows that could fall within the date range under either day basis.

    Filtering on raw ``time`` allows predicate pushdown to the Parquet statistics; a filter on the
    derived date would not be pushed down.
    """
    return readings.filter(
        f"time >= {(_epoch_day(start_date) - 1) * DAY} AND time < {(_epoch_day(end_date) + 2) * DAY}"
    )


def filter_utc_dates(
    readings: DataFrame, dates: Collection[datetime.date]
) -> DataFrame:
    """Keep only the rows on the given UTC dates. Per-year bounds on raw ``time`` allow predicate pushdown."""
    if not dates:
        return readings.filter("false")
    days_by_year = (
        [_epoch_day(date) for date in year_dates]
        for _, year_dates in groupby(sorted(dates), lambda date: date.year)
    )
    range_filter = " OR ".join(
        f"(time >= {days[0] * DAY} AND time < {(days[-1] + 1) * DAY})"
        for days in days_by_year
    )
    return readings.filter(
        f"({range_filter}) AND floor(time / {DAY}) IN ({', '.join(str(_epoch_day(d)) for d in dates)})"
    )


def _epoch_day(date: datetime.date) -> int:
    return (date - datetime.date(1970, 1, 1)).days


def parse_sun_times(summary: DataFrame) -> DataFrame:
    """Parse a summary's sun times into timestamps for storage."""
    return summary.withColumns(
        {name: parse_timestamp(name) for name in SUN_TIME_COLUMNS}
    )


def format_sun_times(summary: DataFrame) -> DataFrame:
    """Format a stored summary's sun times as UTC ISO strings for export."""
    return summary.withColumns(
        {name: timestamp_to_iso(name) for name in SUN_TIME_COLUMNS}
    )


def daily_temperatures(summary: DataFrame) -> DataFrame:
    """Select each stored day's mean temperature as ``temperature_c``, dropping days where it is missing."""
    return summary.select(
        *DAY_KEY, null_if_nan(mean_name("temperature_2m")).alias("temperature_c")
    ).dropna()
