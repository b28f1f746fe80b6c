"""Tests for the daily summary against manually calculated expected values."""

import math

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import DayBasis, epoch_to_iso, utc_date
from skyledger.operators.summary import join_sun_times, summarise
from skyledger.plans.daily.summaries import (
    summarise_day_ahead,
    summarise_period,
    summarise_polls,
)
from skyledger.schema import DAYLIGHT_COLUMNS, VALUE_COLUMNS
from tests.builders import (
    DAY,
    HOUR,
    NAN,
    at,
    day,
    epoch,
    frame,
    reading,
    request,
    collect_sorted,
)

OTHER_TEMPERATURES = (
    "dew_point_2m",
    "apparent_temperature",
    "temperature_80m",
    "temperature_120m",
    "soil_temperature_0cm",
    "soil_temperature_6cm",
)

# Time, temperature (Fahrenheit), humidity (%), wind speed (knots), visibility (feet), rain (inches).
HOURS = [
    ("07-01 12:00", 32, 10, 0, 0, 0),
    ("07-02 00:00", 32, 80, 0, 1000, 0.1),
    ("07-02 06:00", 50, 60, 10, 2000, 0.2),
    ("07-02 18:00", 68, 40, 20, 3000, 0.3),
    ("07-02 23:00", NAN, 100, 2, 6000, 0.4),
    ("07-03 02:00", 41, 50, 5, 500, 0.5),
    ("07-04 12:00", NAN, NAN, NAN, NAN, NAN),
    ("07-05 12:00", 59, 30, 1, 100, 1.0),
]

# Expected for 2 July (readings at sunrise and sunset), 3 July (no daylight readings) and 4 July (all values missing).
EXPECTED = {
    "avg_temperature_2m_24h": (10, 5, None),
    "avg_relative_humidity_2m_24h": (70, 50, None),
    "avg_dew_point_2m_24h": (15, 10, None),
    "avg_apparent_temperature_24h": (20, 15, None),
    "avg_temperature_80m_24h": (25, 20, None),
    "avg_temperature_120m_24h": (30, 25, None),
    "avg_wind_speed_10m_24h": (4.115552, 2.57222, None),
    "avg_wind_speed_80m_24h": (8.231104, 5.14444, None),
    "avg_visibility_24h": (914.4, 152.4, None),
    "total_rain_24h": (25.4, 12.7, 0),
    "total_showers_24h": (50.8, 25.4, 0),
    "total_snowfall_24h": (76.2, 38.1, 0),
    "avg_temperature_2m_daylight": (15, None, None),
    "avg_relative_humidity_2m_daylight": (50, None, None),
    "avg_wind_speed_10m_daylight": (7.71666, None, None),
    "avg_visibility_daylight": (762, None, None),
    "total_rain_daylight": (12.7, None, 0),
    "temperature_2m_celsius": (20, 5, None),
    "soil_temperature_0cm_celsius": (45, 30, None),
    "soil_temperature_6cm_celsius": (50, 35, None),
    "rain_mm": (10.16, 12.7, None),
    "wind_speed_10m_m_per_s": (1.028888, 2.57222, None),
    "daylight_hours": (12.5, 12.5, 12.5),
    "sunrise_iso": (
        "2025-07-02T06:00:00Z",
        "2025-07-03T06:00:00Z",
        "2025-07-04T06:00:00Z",
    ),
    "sunset_iso": (
        "2025-07-02T18:00:00Z",
        "2025-07-03T18:00:00Z",
        "2025-07-04T18:00:00Z",
    ),
}


def week_hours(missing_value=None) -> list[dict]:
    rows = []
    for time, temperature, humidity, wind_speed, visibility, rain in HOURS:
        values = {
            "temperature_2m": temperature,
            "relative_humidity_2m": humidity,
            "wind_speed_10m": wind_speed,
            "wind_speed_80m": 2 * wind_speed,
            "visibility": visibility,
            "rain": rain,
            "showers": 2 * rain,
            "snowfall": 3 * rain,
            **{
                name: temperature + 9 * step
                for step, name in enumerate(OTHER_TEMPERATURES, start=1)
            },
        }
        row_values = {
            name: missing_value if math.isnan(value) else value
            for name, value in values.items()
        }
        rows.append(reading(epoch(f"2025-{time}"), **row_values))
    return rows


def week_sun() -> list[dict]:
    midnights = [epoch(f"2025-07-0{day_of_month}") for day_of_month in (1, 2, 3, 4, 6)]
    return [
        reading(t, sunrise=t + 6 * HOUR, sunset=t + 18 * HOUR, daylight_duration=45000)
        for t in midnights
    ]


def week_summary(hourly_rows, sun_rows):
    input_dfs = frame("hourly_readings", hourly_rows), frame("daily_sun", sun_rows)
    return summarise_period(*input_dfs, day("2025-07-02"), day("2025-07-06"))


@pytest.mark.parametrize("missing", [None, NAN])
def test_computes_daily_averages_totals_and_latest_readings(missing):
    daily_rows = (
        week_summary(week_hours(missing)[::-1], week_sun()).orderBy("date").collect()
    )
    assert [str(row.date) for row in daily_rows] == [
        "2025-07-02",
        "2025-07-03",
        "2025-07-04",
    ]
    for column, expected in EXPECTED.items():
        assert tuple(row[column] for row in daily_rows) == pytest.approx(
            expected
        ), column


def test_null_sunrise_keeps_row_with_null_daylight_columns():
    sun_rows = [row | {"sunrise": None} for row in week_sun()]
    first_row = week_summary(week_hours(), sun_rows).orderBy("date").first()
    assert first_row.avg_temperature_2m_24h == pytest.approx(10)
    assert [first_row[name] for name in (*DAYLIGHT_COLUMNS, "sunrise_iso")] == [
        None
    ] * 13


def test_summary_without_grouping_keys_has_only_date_and_value_columns():
    hourly_df = frame("hourly_readings", week_hours()).withColumn(
        "date", utc_date("time")
    )
    sun_df = frame("daily_sun", week_sun()).withColumn("date", utc_date("time"))
    summary_df = summarise(join_sun_times(hourly_df, sun_df, []), [])
    assert summary_df.columns == ["date", *VALUE_COLUMNS]
    assert (len(summary_df.columns), summary_df.count()) == (39, 4)


@pytest.mark.parametrize(
    ("offset", "sun_hours", "basis", "mean", "lit_hours", "last", "sunrise"),
    [
        (7, (5, 22), "utc", 5.5, 2, 6, "2025-07-02T22:00:00Z"),
        (7, (5, 22), "local", 13.5, 18, 23, "2025-07-01T22:00:00Z"),
        (7, (10, 17), "utc", None, None, 6, "2025-07-03T03:00:00Z"),
        (7, (10, 17), "local", 13.5, 8, 23, "2025-07-02T03:00:00Z"),
        (-5, (5, 22), "utc", 11.5, 14, 18, "2025-07-02T10:00:00Z"),
        (-5, (5, 22), "local", 13.5, 18, 23, "2025-07-02T10:00:00Z"),
    ],
)
def test_day_basis_determines_joined_sun_times(
    offset, sun_hours, basis, mean, lit_hours, last, sunrise
):
    """Each input reading has a Celsius temperature equal to its local hour and one inch of rain."""
    tz = {"utc_offset_seconds": offset * HOUR}
    midnights = [
        epoch("2025-07-01") - offset * HOUR + day_index * DAY for day_index in range(3)
    ]
    readings = [
        reading(t + h * HOUR, temperature_2m=32 + 1.8 * h, rain=1, **tz)
        for t in midnights
        for h in range(24)
    ]
    sun_rows = [
        reading(
            t, sunrise=t + sun_hours[0] * HOUR, sunset=t + sun_hours[1] * HOUR, **tz
        )
        for t in midnights
    ]
    input_dfs = frame("hourly_readings", readings), frame("daily_sun", sun_rows)
    (row,) = summarise_period(
        *input_dfs, day("2025-07-02"), day("2025-07-02"), DayBasis(basis)
    ).collect()
    assert (row.avg_temperature_2m_24h, row.total_rain_24h) == pytest.approx(
        (11.5, 609.6)
    )
    assert (
        row.avg_temperature_2m_daylight,
        row.temperature_2m_celsius,
    ) == pytest.approx((mean, last))
    assert row.total_rain_daylight == pytest.approx(lit_hours and lit_hours * 25.4)
    assert row.sunrise_iso == sunrise


def test_latest_poll_replaces_entire_hourly_record_and_duplicates_are_dropped():
    noon = epoch("2025-07-02 12:00")
    hourly_rows = [
        reading(
            noon, fetch_id=9, fetched_at=at("2025-07-01"), temperature_2m=50, rain=5
        ),
        reading(
            noon, fetch_id=2, fetched_at=at("2025-07-02"), temperature_2m=59, rain=3
        ),
        *[reading(noon, fetch_id=3, fetched_at=at("2025-07-02"), rain=1)] * 2,
    ]
    sun_rows = [row | {"fetched_at": at("2025-07-01")} for row in week_sun()] * 2
    input_dfs = frame("hourly_readings", hourly_rows), frame("daily_sun", sun_rows)
    columns = "avg_temperature_2m_24h", "total_rain_24h"
    assert collect_sorted(summarise_polls(*input_dfs), *columns) == [(None, 25.4)]
    assert collect_sorted(summarise_day_ahead(*input_dfs), *columns) == [(10, 127)]


def test_epoch_to_iso_ignores_session_timezone_dst_transitions():
    iso_strings = [
        "1969-12-31T23:59:59Z",
        "2024-03-10T02:30:00Z",
        "2024-11-03T08:30:00Z",
        "2024-11-03T09:30:00Z",
    ]
    epoch_df = frame(
        "time bigint",
        [{"time": epoch(iso_string[:-1])} for iso_string in iso_strings]
        + [{"time": 2**62}],
    )
    formatted_df = epoch_df.select(
        epoch_to_iso("time").alias("text"), F.col("time")
    ).orderBy("time")
    assert [row.text for row in formatted_df.collect()] == [*iso_strings, None]
