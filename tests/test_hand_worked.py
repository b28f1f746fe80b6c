"""Boundary-condition tests for the reports, using small inputs and hand-calculated expected values."""

import datetime

import pytest
from pytest import approx

from skyledger.catalogue import jobs
from skyledger.schema import REQUIRED_VARIABLES
from tests.builders import (
    DAY,
    HOUR,
    NAN,
    at,
    content,
    day,
    epoch,
    reading,
    request,
    response,
    collect_sorted,
    stored_day,
    write_tables,
)

MEAN = "avg_temperature_2m_24h"
KNOT = 0.514444
START = epoch("2025-07-01")
JULY = [None, *(datetime.date(2025, 7, day_of_month) for day_of_month in range(1, 32))]


@pytest.fixture
def report(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns the selected columns as sorted tuples."""

    def run_job(job_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted(
            jobs()[job_name](spark, str(write_tables(tmp_path, **tables))),
            *columns.split(),
        )

    return run_job


def hour_row(hour_offset: int, **values) -> dict:
    return reading(START + hour_offset * HOUR, **values)


def sun_row(
    day_offset: int,
    sunrise_secs: int | None = None,
    sunset_secs: int | None = None,
    **values,
) -> dict:
    """Build a daily_sun row `day_offset` days after START, given sunrise and sunset in seconds after midnight."""
    midnight = START + day_offset * DAY
    bounds = {
        name: midnight + secs
        for name, secs in (("sunrise", sunrise_secs), ("sunset", sunset_secs))
        if secs is not None
    }
    return reading(midnight, **bounds, **values)


def test_daily_extremes_break_ties_by_earliest_hour(report):
    readings = [
        hour_row(n, temperature_2m=f, wind_speed_10m=NAN)
        for n, f in enumerate([NAN, 50, 32, 50, 32])
    ]
    stale_reading = hour_row(0, fetch_id=0, temperature_2m=99)
    columns = "hours min_temperature_c coldest_time max_temperature_c warmest_time windiest_time"
    assert report(
        "daily_extremes", columns, hourly_readings=[*readings, stale_reading]
    ) == [(5, 0, START + 2 * HOUR, 10, START + HOUR, None)]


def test_wind_is_vector_averaged_and_weather_code_ties_break_by_severity(report):
    winds = [(10, 360, 3), (10, 0, 3), (40, 270, 61), (99, None, 61), (None, 90, 95)]
    readings = [
        hour_row(n, wind_speed_10m=v, wind_direction_10m=d, weather_code=code)
        for n, (v, d, code) in enumerate(winds)
    ]
    columns = "wind_east_10m wind_north_10m wind_east_80m evapotranspiration_mm usual_code worst_code"
    assert report("daily_wind_and_conditions", columns, hourly_readings=readings) == [
        (approx(40 * KNOT / 3), approx(-20 * KNOT / 3), None, 0, 61, 95)
    ]


def test_night_summary_excludes_bounds_and_nights_over_24_hours(report):
    noon = 12 * HOUR
    sun_rows = [
        sun_row(0, 0, noon),
        sun_row(1, noon, noon),
        sun_row(2, noon + 1, noon + 2),
    ]
    readings = [
        hour_row(n, temperature_2m=f, rain=1)
        for n, f in [(12, 0), (13, 50), (35, 32), (36, 0), (48, 0)]
    ]
    columns = "date night_hours readings avg_temperature_c min_temperature_c rain_mm"
    assert report(
        "night_summary", columns, hourly_readings=readings, daily_sun=sun_rows
    ) == [(JULY[1], 24, 2, 5, 0, 50.8)]


def test_date_range_trim_keeps_only_accepted_ranges_per_location(report):
    readings = [
        hour_row(24 * n + hour, location_id=loc_id, rain=1)
        for n in range(9)
        for hour in (0, 23)
        for loc_id in (1, 2)
    ]
    ranges = [
        ("2025-07-02", "2025-07-03"),
        ("2025-7-3", "2025-7-4"),
        ("2025-07-07", "2025-07-07"),
        ("2025-07-09", ""),
    ]
    requests = [
        request(n, start_date=start, end_date=end)
        for n, (start, end) in enumerate(ranges)
    ]
    tables = {
        "hourly_readings": readings,
        "daily_sun": readings,
        "forecast_requests": requests,
    }
    assert report("date_range_trim", "location_id date total_rain_24h", **tables) == [
        (1, JULY[n], 50.8) for n in (2, 3, 4, 7)
    ]


def test_daylight_bounds_are_inclusive_and_both_required(report):
    readings = [hour_row(n, visibility=1000) for n in (5, 6, 18, 19, 36, 60)]
    tables = {
        "hourly_readings": readings,
        "daily_sun": [sun_row(0, 6 * HOUR, 18 * HOUR), sun_row(1, 0)],
    }
    actual = report(
        "hourly_metric_daylight", "hour_at is_daylight visibility_m", **tables
    )
    assert [row[1:] for row in actual] == [
        (is_daylight, 304.8) for is_daylight in (False, True, True, False, False, False)
    ]


def test_request_fulfilment_assigns_each_status(report):
    attempts = [
        (2, "{"),
        (3, content(days=2)),
        (3, content(days=2)),
        (4, content(days=2)),
        (4, content("2025-07-03")),
    ]
    responses = [
        response(n, body, request_id=req_id)
        for n, (req_id, body) in enumerate(attempts)
    ]
    tables = {
        "forecast_requests": [request(n) for n in range(1, 5)],
        "forecast_responses": responses * 2,
    }
    assert report(
        "request_fulfilment",
        "request_id calls runs days_delivered status wait_seconds",
        **tables,
    ) == [
        (1, 0, 0, 0, "unanswered", None),
        (2, 1, 0, 0, "failed", None),
        (3, 2, 2, 1, "partial", 4 * DAY),
        (4, 2, 2, 2, "complete", 4 * DAY),
    ]


def test_backfill_plan_finds_gaps_at_leap_day_and_year_boundaries(report):
    stored_rows = [
        stored_day(1, date)
        for date in ("2023-12-31", "2024-02-28", "2024-03-01", "2024-12-31")
    ]
    tables = {
        "locations": [{"location_id": 1}, {"location_id": 2}],
        "stored_weather": [*stored_rows, stored_day(3, "2024-05-05")],
    }
    assert report(
        "backfill_plan", "location_id start_date days load_end", **tables
    ) == [
        (1, day("2024-01-01"), 58, day("2024-02-28")),
        (1, day("2024-02-29"), 1, day("2024-03-01")),
        (1, day("2024-03-02"), 304, day("2024-12-31")),
        (2, day("2024-01-01"), 366, day("2025-01-01")),
    ]


def test_utc_day_boundary_loses_daylight_hours_east_of_utc(report):
    offset = {"utc_offset_seconds": 7 * HOUR}
    sun_rows = [
        reading(
            START + n * HOUR,
            sunrise=START + (n + 6) * HOUR,
            sunset=START + (n + 18) * HOUR,
        )
        for n in (-7, 17)
    ]
    tables = {
        "hourly_readings": [hour_row(n, **offset) for n in range(24)],
        "daily_sun": [row | offset for row in sun_rows],
    }
    columns = "hours lit_utc lit_local lost_hours lost_share"
    assert report("day_boundary_audit", columns, **tables) == [
        (24, 1, 13, 12, approx(12 / 13))
    ]


def test_day_completeness_assigns_each_status(report):
    readings = [
        hour_row(n, **dict.fromkeys(REQUIRED_VARIABLES, 1))
        for n in [24, 24, *range(49, 120)]
    ]
    readings.append(hour_row(80, fetch_id=2, rain=NAN))
    tables = {
        "hourly_readings": readings,
        "daily_sun": [sun_row(n) for n in (0, 2, 3, 4)] + [hour_row(97)],
    }
    assert report(
        "day_completeness",
        "date delivered_rows hours full_hours sun_times status",
        **tables,
    ) == [
        (JULY[1], 0, 0, 0, 1, "no_hours"),
        (JULY[2], 2, 1, 1, 0, "no_sun"),
        (JULY[3], 23, 23, 23, 1, "short"),
        (JULY[4], 25, 24, 23, 1, "holes"),
        (JULY[5], 24, 24, 24, 2, "complete"),
    ]


def test_sun_times_audit_tolerates_duration_mismatch_up_to_ten_minutes(report):
    cases = [
        (0, 3600, 3000),
        (0, 3601, 3000),
        (None, None, 0),
        (None, None, DAY),
        (None, 9, 0),
        (9, 9, 0),
        (0, 9, NAN),
    ]
    sun_rows = [
        sun_row(n, sunrise, sunset, daylight_duration=secs)
        for n, (sunrise, sunset, secs) in enumerate(cases)
    ]
    issues = [
        "duration_mismatch",
        "polar_night",
        "polar_day",
        "missing_bound",
        "not_ordered",
        "missing_duration",
    ]
    assert report("sun_times_audit", "date issue", daily_sun=sun_rows) == list(
        zip(JULY[2:], issues)
    )


def test_spike_requires_four_readings_and_deviation_over_ten_degrees(report):
    series = [
        {21: 50, 23: 52, 24: 61.5, 27: 50},
        {21: 50, 23: 52, 24: 61, 27: 50},
        {21: 0, 24: 99, 25: 0, 28: 0},
    ]
    readings = [
        hour_row(n, location_id=loc_id, temperature_2m=f)
        for loc_id, temps in enumerate(series, 1)
        for n, f in temps.items()
    ]
    columns = "location_id time median_f deviation_f readings"
    assert report("temperature_spikes", columns, hourly_readings=readings) == [
        (1, START + DAY, 51, 10.5, 4)
    ]


def test_variable_profile_counts_duplicates_and_distinguishes_null_from_nan(report):
    readings = [hour_row(0, rain=1, showers=NAN)] * 2 + [
        hour_row(1, rain=4, showers=2),
        hour_row(2, rain=NAN),
        hour_row(3),
    ]
    columns = "variable_name null_count nan_count value_count mean_value stddev_value"
    actual = {
        name: stats
        for name, *stats in report(
            "variable_profile", columns, hourly_readings=readings
        )
    }
    assert len(actual) == 18
    assert actual["rain"] == [1, 1, 3, 2, approx(3**0.5)]
    assert (actual["showers"], actual["snowfall"]) == (
        [2, 2, 1, 2, None],
        [5, 0, 0, None, None],
    )


def test_local_hour_wraps_at_midnight_and_inversion_excludes_equal_temperatures(report):
    common_values = {"utc_offset_seconds": -1800, "temperature_2m": 50}
    readings = [
        hour_row(24 * n, temperature_80m=f, **common_values)
        for n, f in enumerate([51, 50, NAN])
    ] + [hour_row(1)]
    columns = "local_hour readings avg_temperature_c inversion_share"
    assert report("diurnal_cycle", columns, hourly_readings=readings) == [
        (23, 3, 10, 0.5)
    ]


def test_wind_rose_sector_lower_bound_is_inclusive(report):
    winds = [
        (0, 337.5),
        (10, 360),
        (20, 22.5),
        (5, 337.4),
        (-1, 90),
        (5, 361),
        (NAN, 90),
    ]
    readings = [
        hour_row(n, wind_speed_80m=knots, wind_direction_80m=degrees)
        for n, (knots, degrees) in enumerate(winds)
    ]
    assert report(
        "wind_rose",
        "height_m sector light moderate strong share",
        hourly_readings=readings,
    ) == [
        (80, "N", 1, 1, 0, 0.5),
        (80, "NE", 0, 0, 1, 0.25),
        (80, "NW", 1, 0, 0, 0.25),
    ]


def test_rollup_distinguishes_unknown_district_from_total(report):
    values = [(1, "2024-01-31", 2), (1, "2024-02-01", 4), (9, "2024-02-01", NAN)]
    tables = {
        "locations": [{"location_id": 1, "district": "Vale"}],
        "stored_weather": [
            stored_day(loc_id, date, total_rain_24h=value, **{MEAN: value})
            for loc_id, date, value in values
        ],
    }
    actual = report(
        "district_period_rollup",
        "period scope district days locations avg_temperature_c rain_mm",
        **tables,
    )
    assert len(actual) == 11
    assert actual[:3] == [
        ("2024", "all", "", 3, 2, 3, 6),
        ("2024", "district", "", 1, 1, None, 0),
        ("2024", "district", "Vale", 2, 1, 3, 6),
    ]


def test_wettest_days_tied_to_four_decimals_rank_by_date_and_location(report):
    values = [
        (2, "2024-05-01", 0.3, NAN),
        (1, "2024-05-02", 0.1, 0.20004),
        (1, "2024-05-01", None, 0.3),
    ]
    values += [(2, "2024-06-01", 9, 0), (2, "2024-06-02", 0, 0)]
    tables = {
        "locations": [{"location_id": n, "district": "Vale"} for n in (1, 2)],
        "stored_weather": [
            stored_day(n, date, total_rain_24h=a, total_showers_24h=b)
            for n, date, a, b in values
        ],
    }
    actual = report("wettest_days", "day_rank location_id date", **tables)
    assert actual == [
        (rank, values[n][0], day(values[n][1]))
        for rank, n in enumerate([3, 2, 0, 1], start=1)
    ]


def test_rolling_windows_use_calendar_days_and_leap_day_compares_to_prior_year_feb_28(
    report,
):
    values = {
        "2023-02-28": 1,
        "2024-01-30": 100,
        "2024-01-31": 2,
        "2024-02-22": 4,
        "2024-02-23": 6,
        "2024-02-29": 8,
    }
    stored_rows = [
        stored_day(1, date, total_rain_24h=value, **{MEAN: value})
        for date, value in values.items()
    ]
    columns = "date temperature_7d temperature_30d rain_7d rain_30d days_30d change_1d change_1y"
    assert report("rolling_weather", columns, stored_weather=stored_rows)[-1] == (
        day("2024-02-29"),
        7,
        5,
        14,
        20,
        4,
        None,
        7,
    )


def test_anomalies_use_discrete_deciles_across_years_and_exclusive_thresholds(report):
    stored_rows = [
        stored_day(1, f"{2020 + n % 2}-03-{n:02}", **{MEAN: n}) for n in range(1, 22)
    ]
    stored_rows += [
        stored_day(1, "2020-04-01", **{MEAN: 99}),
        stored_day(1, "2020-03-30", **{MEAN: NAN}),
    ]
    actual = report(
        "temperature_anomalies",
        "temperature_c peers anomaly_c p10_c p90_c band",
        stored_weather=stored_rows,
    )
    bands = ["cold"] * 2 + ["usual"] * 17 + ["warm"] * 2
    assert actual == [
        *((n, 21, n - 11, 3, 19, band) for n, band in enumerate(bands, 1)),
        (99, 1, 0, 99, 99, None),
    ]


def test_degree_day_running_totals_reset_each_year(report):
    values = {"2023-12-31": 8, "2024-01-01": 15, "2024-01-02": 20, "2024-02-01": NAN}
    values |= {"2024-03-01": 18, "2024-03-02": 17}
    stored_rows = [
        stored_day(1, date, **{MEAN: value}) for date, value in values.items()
    ]
    assert report(
        "degree_days",
        "month_start days heating cooling heating_ytd cooling_ytd",
        stored_weather=stored_rows,
    ) == [
        (day("2023-12-01"), 1, 10, 0, 10, 0),
        (day("2024-01-01"), 2, 3, 2, 3, 2),
        (day("2024-03-01"), 2, 1, 0, 4, 2),
    ]


def test_grid_node_on_antimeridian_weights_locations_from_both_sides(report):
    locations = [
        {"location_id": n, "latitude": 0, "longitude": lon}
        for n, lon in enumerate([179.98, -179.96])
    ]
    stored_rows = [
        stored_day(n, "2024-01-01", total_rain_24h=mm, **{MEAN: c})
        for n, (mm, c) in enumerate([(NAN, 10), (3, 20)])
    ]
    columns = "node_row node_col locations temperature_c rain_mm"
    assert report(
        "grid_daily_weather", columns, locations=locations, stored_weather=stored_rows
    ) == [(0, -360, 2, approx(12), approx(3))]


def forecast_row(lead_hours: float, **values) -> dict:
    """Build a version of the reading at START that was fetched `lead_hours` earlier."""
    fetched_at = at("2025-07-01") - datetime.timedelta(hours=lead_hours)
    return hour_row(
        0, fetch_id=int(fetched_at.timestamp()), fetched_at=fetched_at, **values
    )


def test_lead_time_is_floored_to_days_and_zero_lead_row_is_an_observation(report):
    versions = [
        forecast_row(n, temperature_2m=f, rain=1)
        for n, f in [(24, 68), (23.9, 59), (1, 23)]
    ]
    readings = [*versions * 2, forecast_row(0, temperature_2m=50, rain=NAN)]
    assert report(
        "forecast_error_by_lead",
        "variable_name lead_days pairs bias mae rmse",
        hourly_readings=readings,
    ) == [
        ("temperature_2m", 0, 2, -5, 10, approx(125**0.5)),
        ("temperature_2m", 1, 1, 10, 10, 10),
    ]


def test_each_horizon_uses_latest_forecast_with_sufficient_lead_time(report):
    versions = [(0, 0, 1), (5, 0, 0), (6, 1, 0), (24, 0, 0), (72, NAN, 1), (73, 1, 1)]
    readings = [
        forecast_row(n, rain=rain, showers=showers) for n, rain, showers in versions
    ]
    columns = "horizon_hours hits misses detection_rate false_alarm_ratio"
    assert report("rain_forecast_skill", columns, hourly_readings=readings) == [
        (6, 1, 0, 1, 0),
        (24, 0, 1, 0, None),
        (72, 0, 0, None, None),
    ]


def test_upsert_change_report_counts_each_change_type(report):
    pairs = [(10, None), (NAN, 50), (12, 50), (10.0000005, 50), (None, NAN)]
    readings = [
        hour_row(24 * n, temperature_2m=new)
        for n, (_, new) in enumerate([*pairs, (None, 50)])
    ]
    stored_rows = [
        stored_day(1, str(JULY[n]), **{MEAN: old})
        for n, (old, _) in enumerate(pairs, start=1)
    ]
    columns = (
        "column_name erased filled changed unchanged mean_abs_change max_abs_change"
    )
    actual = report(
        "upsert_change_report",
        columns,
        hourly_readings=readings,
        daily_sun=readings,
        stored_weather=stored_rows,
    )
    assert len(actual) == 36
    assert (MEAN, 1, 1, 1, 2, approx(1.00000025), 2) in actual
