"""Tests for validating requests and building service calls from them."""

import json

from skyledger.sources.requests import (
    read_settings,
    build_service_calls,
    validate_requests,
)
from tests.builders import frame, request, collect_sorted

VALIDATION_CASES = [
    ({}, None),
    ({"start_date": "2025-7-2", "end_date": "2025-10-01"}, None),
    ({"start_date": "2025-07-03"}, None),
    ({"start_date": "0001-1-1", "end_date": "9999-12-31"}, None),
    ({"timeformat": None, "latitude": 999.0, "hourly": None, "save_choice": "9"}, None),
    ({"start_date": "2025-02-30"}, "bad_start"),
    ({"start_date": "1900-02-29"}, "bad_start"),
    ({"start_date": "02.07.2025", "end_date": None}, "bad_start"),
    ({"start_date": "0000-07-02"}, "bad_start"),
    ({"start_date": " 2025-07-02"}, "bad_start"),
    ({"end_date": "2025-07-03\n"}, "bad_end"),
    ({"end_date": "2025-07-03T00:00"}, "bad_end"),
    ({"end_date": "2025-07"}, "bad_end"),
    ({"end_date": "2025-07-01", "wind_speed_unit": "ms"}, "reversed"),
    ({"temperature_unit": "Fahrenheit", "timeformat": "iso8601"}, "bad_units"),
    ({"precipitation_unit": None}, "bad_units"),
    ({"timeformat": ""}, "bad_timeformat"),
]


def test_rejection_reason_is_first_failed_check():
    requests_df = frame(
        "forecast_requests",
        [request(i, **overrides) for i, (overrides, _) in enumerate(VALIDATION_CASES)],
    )
    expected = [(i, reason) for i, (_, reason) in enumerate(VALIDATION_CASES)]
    assert (
        collect_sorted(validate_requests(requests_df), "request_id", "reason")
        == expected
    )


def test_service_calls_pad_date_range_by_one_day_and_concatenate_variables():
    requests = [
        request(
            1,
            start_date="2024-3-1",
            end_date="2024-3-1",
            daily=["a", None, " b,c", "a"],
            timeformat=None,
        ),
        request(2, start_date="2025-01-01", end_date="2025-12-31", daily=[]),
        request(3, daily=None),
        request(4, end_date="never"),
    ]
    calls_df = build_service_calls(frame("forecast_requests", requests))
    assert collect_sorted(
        calls_df, "request_id", "start_date", "end_date", "daily", "timeformat"
    ) == [
        (1, "2024-02-29", "2024-03-02", "a, b,c,a", "unixtime"),
        (2, "2024-12-31", "2026-01-01", "", "unixtime"),
        (3, "2025-07-01", "2025-07-04", None, "unixtime"),
    ]


def test_settings_accept_variables_as_list_or_string(spark, tmp_path):
    base_settings = {
        name: value
        for name, value in request().items()
        if name not in ("submitted_at", "location_id")
    }
    entries = [
        base_settings | {"daily": "sunrise,sunset"},
        base_settings | {"daily": ["sunrise", "sunset"], "latitude": 1},
    ]
    (tmp_path / "settings.json").write_text(json.dumps(entries, indent=2))
    requests_df = read_settings(
        spark, str(tmp_path / "settings.json"), start_date=None, end_date="2025-07-09"
    )
    calls = build_service_calls(requests_df).collect()
    assert [(call.daily, call.start_date, call.end_date) for call in calls] == [
        ("sunrise,sunset", "2025-07-01", "2025-07-10")
    ] * 2
    assert (
        len({call.location_id for call in calls})
        == len({call.request_id for call in calls})
        == 2
    )
