"""Tests for decoding response bodies. The malformed bodies are synthetic."""

import json
from skyledger.plans.ingest.bodies import (
    body_hours,
    profile_payload_variables,
    validate_and_quarantine_responses,
)
from skyledger.sinks.quarantine import Quarantine
from skyledger.sources import payloads
from tests.builders import (
    HOUR,
    content,
    epoch,
    frame,
    request,
    response,
    collect_sorted,
)

VALID_BODY = json.dumps(content(days=1))
MIDNIGHT = epoch("2025-07-01")


def changed(series: str, **overrides) -> dict:
    body = content(days=1)
    body[series] |= overrides
    return body


def body_without(series: str, name: str) -> dict:
    body = content(days=1)
    del body[series][name]
    return body


def two_day_body(second_day_epoch: int) -> dict:
    return changed(
        "daily",
        time=[MIDNIGHT, second_day_epoch],
        sunrise=[1, 2],
        sunset=[3, 4],
        daylight_duration=[5, 6],
    )


BODIES_BY_REASON = {
    None: [
        VALID_BODY,
        f"\n {VALID_BODY}\t\r\n",
        content(days=0),
        content(days=1, value=None),
        content(days=1) | {"seal": "x", "items": [1], "utc_offset_seconds": "east"},
        changed(
            "hourly",
            weather_code=["fog"] * 24,
            note="text",
            nothing=None,
            nested={"a": [1]},
        ),
        changed("hourly", rain=[1e-30, 10**40, 3, -0.0] * 6),
        two_day_body(MIDNIGHT - 1),
    ],
    "not_json": [
        None,
        "",
        "null",
        "[]",
        "7",
        '"text"',
        "<html></html>",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        f"{VALID_BODY} x",
        f"{VALID_BODY}}}",
        f"{VALID_BODY}]}}",
        f"{VALID_BODY}{VALID_BODY}",
        f"{VALID_BODY},{VALID_BODY}",
        f'{VALID_BODY},{{"seal":0}}]}}',
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("50.0", "NaN"),
        VALID_BODY.replace("50.0]", "50.0,]"),
    ],
    "missing_series": [
        "{}",
        '{"error": true}',
        content(days=1) | {"daily": None},
        content(days=1) | {"hourly": []},
        content(days=1) | {"hourly": json.dumps(content(days=1)["hourly"])},
        VALID_BODY.replace('"daily"', '"Daily"'),
    ],
    "missing_variable": [
        body_without("hourly", "rain"),
        body_without("daily", "time"),
        content(days=1) | {"daily": {}},
        changed("hourly", rain=None, showers=[1]),
        changed("hourly", rain=5),
        changed("hourly", rain=json.dumps([1] * 24)),
        VALID_BODY.replace('"rain"', '"Rain"'),
    ],
    "unequal_lengths": [
        changed("hourly", rain=[1] * 23),
        changed("hourly", rain=["x"]),
        changed("hourly", weather_code=[]),
        changed("daily", moonrise=[1, 2]),
    ],
    "bad_value": [
        *(
            changed("hourly", rain=[1] * 23 + [invalid_value])
            for invalid_value in ("1", "", "NaN", True, [1], {})
        ),
        changed("daily", time=["2025-07-01"]),
        changed("hourly", time=[None] * 23 + ["x"]),
    ],
    "bad_key": [
        changed("hourly", time=[*range(23), None]),
        changed("hourly", time=[*range(23), 5.0]),
        changed("hourly", time=[*range(23), 5], weather_code=["fog"] * 24),
        changed("daily", time=[None]),
        two_day_body(MIDNIGHT + 23 * HOUR),
    ],
}


def test_rejection_reason_is_first_failed_check():
    cases = [
        (reason, body) for reason, bodies in BODIES_BY_REASON.items() for body in bodies
    ]
    responses_df = frame(
        "forecast_responses", [response(i, body) for i, (_, body) in enumerate(cases)]
    )
    expected = [(i, reason) for i, (reason, _) in enumerate(cases)]
    assert (
        collect_sorted(payloads.decode_responses(responses_df), "response_id", "reason")
        == expected
    )


def test_rejected_responses_are_quarantined_once_with_body_and_reason(spark, tmp_path):
    responses = [
        response(1, VALID_BODY, http_status=399),
        response(2, VALID_BODY, http_status=400),
        response(3, VALID_BODY, http_status=None),
        *[response(4, "<html>")] * 2,
    ]
    quarantine = Quarantine(spark, str(tmp_path))
    for _ in range(2):
        validation_df = validate_and_quarantine_responses(
            frame("forecast_responses", responses), quarantine
        )
    assert collect_sorted(
        validation_df.filter("accepted"), "response_id", "hour_count", "day_count"
    ) == [(1, 24, 1)]
    assert collect_sorted(
        quarantine.responses.read(), "response_id", "reason", "body"
    ) == [
        (2, "http_error", VALID_BODY),
        (3, "http_error", VALID_BODY),
        (4, "not_json", "<html>"),
    ]


def test_nulls_keep_position_and_non_numeric_optional_values_become_null():
    body = changed("hourly", rain=[None, 1.5, 2] * 8, weather_code=[3, "61", True] * 8)
    hourly_df = body_hours(
        frame("forecast_requests", [request()]),
        frame("forecast_responses", [response(1, body)]),
    )
    rows = collect_sorted(
        hourly_df, "time", "rain", "weather_code", "evapotranspiration"
    )
    assert [row[1:] for row in rows] == [
        (None, 3, None),
        (1.5, None, None),
        (2, None, None),
    ] * 8


def test_unknown_variables_and_units_are_discovered():
    body = {
        "hourly": {"a.b c": [1, None, "2", [3]], "scalar": 1},
        "hourly_units": {"a.b c": "µg"},
        "daily": {"x": []},
    }
    responses_df = frame(
        "forecast_responses",
        [response(1, body, http_status=500), response(2, json.dumps(body) + "!")],
    )
    columns = (
        "series",
        "variable_name",
        "unit",
        "responses",
        "elements",
        "null_elements",
        "other_elements",
    )
    assert collect_sorted(profile_payload_variables(responses_df), *columns) == [
        ("daily", "x", "", 1, 0, 0, 0),
        ("hourly", "a.b c", "µg", 1, 4, 1, 2),
    ]


def test_duplicate_json_keys_use_last_value():
    rain_json = json.dumps([2] * 24)
    duplicate_key_body = VALID_BODY.replace("{", '{"note": 1, "note": 2, ', 1)
    reasons = {
        duplicate_key_body: None,
        VALID_BODY.replace('"hourly": {', '"hourly": {"remark": "text", '): None,
        duplicate_key_body.replace(
            '"hourly": {', '"hourly": {"remark": "text", '
        ): None,
        VALID_BODY.replace('"hourly": {', '"hourly": 5, "hourly": {'): None,
        VALID_BODY.replace('"hourly": {', '"hourly": {"rain": [1], '): None,
        VALID_BODY.replace('"hourly": {', f'"hourly": {{"rain": {rain_json}, '): None,
        VALID_BODY.replace('}, "daily"', ', "rain": [1]}, "daily"'): "unequal_lengths",
        VALID_BODY.replace(
            '}, "daily"', ', "rain": null}, "daily"'
        ): "missing_variable",
    }
    responses_df = frame(
        "forecast_responses", [response(i, body) for i, body in enumerate(reasons)]
    )
    decoded_df = payloads.decode_responses(responses_df)
    assert collect_sorted(decoded_df, "response_id", "reason") == list(
        enumerate(reasons.values())
    )
    assert collect_sorted(payloads.unnest_hours(decoded_df), "rain") == [(50,)] * 6 * 24
    rain_profile_df = profile_payload_variables(responses_df).filter(
        "variable_name = 'rain'"
    )
    assert collect_sorted(rain_profile_df, "responses", "elements") == [(7, 6 * 24 + 1)]
