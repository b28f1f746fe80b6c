"""Tests for fetching from the forecast service. The transport is stubbed, so no test opens a connection."""

import io
import json
import urllib.error
import urllib.parse
import urllib.request
import uuid
from pathlib import Path

import pytest

from skyledger.plans.ingest.fetch import fetch, summarise_fetch_outcomes, fetch_recovery
from skyledger.sources.service import HttpService, LandingZone, http_get
from tests.builders import (
    at,
    content,
    frame,
    request,
    response,
    collect_sorted,
    write_tables,
)
from tests.comparing import assert_same_rows


def logging_service(log_dir: Path) -> HttpService:
    """Build a stub that logs calls and echoes their parameters in a valid body. Latitude 1 times out; 2 returns 429."""
    log_dir.mkdir()
    valid_body = content()

    def transport(url, timeout):
        (log_dir / uuid.uuid4().hex).write_text(url)
        params = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        if params["latitude"] == "1.0":
            raise TimeoutError
        return (
            (429, "later")
            if params["latitude"] == "2.0"
            else (200, json.dumps(valid_body | {"asked": params}))
        )

    return HttpService(
        "https://forecast.invalid/v1?plan=free", connections=2, transport=transport
    )


def sample_requests():
    valid = request(1, daily=["sunrise", "sunset"], hourly=["rain"], timezone=None)
    return frame(
        "forecast_requests",
        [
            valid,
            request(2, latitude=1),
            request(3, latitude=2),
            request(4, end_date=""),
        ],
    )


def test_fetch_sends_all_accepted_requests_and_isolates_failures(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    fetch(sample_requests(), logging_service(tmp_path / "calls"), landing)
    assert collect_sorted(
        summarise_fetch_outcomes(sample_requests(), landing.read()),
        "request_id",
        "http_status",
        "outcome",
    ) == [
        (1, 200, "landed"),
        (2, None, "no_answer"),
        (3, 429, "http_error"),
    ]
    assert json.loads(landing.read().filter("request_id = 1").first().body)[
        "asked"
    ] == {
        "plan": "free",
        "latitude": "48.5",
        "longitude": "9.25",
        "daily": "sunrise,sunset",
        "hourly": "rain",
        "start_date": "2025-07-01",
        "end_date": "2025-07-04",
        "temperature_unit": "fahrenheit",
        "wind_speed_unit": "kn",
        "precipitation_unit": "inch",
        "timeformat": "unixtime",
    }


def test_fetch_skips_landed_requests_and_retries_failures_only_when_enabled(
    spark, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    service = logging_service(tmp_path / "calls")
    cumulative_calls = []
    for retry_failed in (False, False, True):
        fetch(sample_requests(), service, landing, retry_failed)
        cumulative_calls.append(len(list((tmp_path / "calls").iterdir())))
    assert cumulative_calls == [3, 3, 5]
    assert landing.read().select("response_id").distinct().count() == 5


def test_fetch_retries_malformed_body_despite_status_200(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    requests_df = frame("forecast_requests", [request()])
    for body in ("<html>", json.dumps(content()), "never asked for"):
        service = HttpService(
            "https://forecast.invalid",
            1,
            transport=lambda url, timeout, body=body: (200, body),
        )
        fetch(requests_df, service, landing, retry_failed=True)
    assert collect_sorted(landing.read_with_reasons(), "reason") == [
        (None,),
        ("not_json",),
    ]


def test_interrupted_fetch_keeps_completed_batches_and_resumes_remaining_requests(
    spark, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    service = logging_service(tmp_path / "calls")
    requests_df = frame(
        "forecast_requests", [request(request_id) for request_id in range(12)]
    )

    def fail_after_first_batch(calls):
        if not landing.is_empty():
            raise OSError("power cut")
        return service(calls)

    with pytest.raises(OSError, match="power cut"):
        fetch(requests_df, fail_after_first_batch, landing, wave_calls=6)
    assert 0 < landing.read().count() < 12
    fetch(requests_df, service, landing)
    assert landing.read().count() == len(list((tmp_path / "calls").iterdir())) == 12


def test_recovery_stops_at_first_usable_response_or_fifth_attempt_and_is_idempotent(
    spark, tmp_path
):
    attempts = [(1, None, None), (1, 200, "{"), (1, 200, content()), (1, 200, "{")]
    attempts += [*[(2, 200, "")] * 5, (2, 200, content())]
    rows = [
        response(n, body, request_id=req_id, http_status=status)
        for n, (req_id, status, body) in enumerate(attempts)
    ]
    write_tables(
        tmp_path,
        forecast_requests=[request(n) for n in (1, 2, 3)],
        forecast_responses=rows * 2,
    )
    for _ in range(2):
        outcomes_df = fetch_recovery(spark, str(tmp_path), f"{tmp_path}/landing")
        assert collect_sorted(
            outcomes_df,
            "request_id",
            "attempts",
            "broken_bodies",
            "outcome",
            "response_id",
        ) == [
            (1, 3, 1, "usable", 2),
            (2, 5, 5, "failed", 8),
            (3, 0, 0, "unanswered", None),
        ]
    assert LandingZone(spark, f"{tmp_path}/landing").read().count() == 8


def test_landing_zone_preserves_raw_bodies(spark, tmp_path):
    bodies = [None, "", " \r\n", '{"a": "\\u00b0"', "°F \x00   🌧", '"', "\\"]
    rows = [
        response(n, body, fetched_at=at("2024-03-10 02:30:00.123456"))
        for n, body in enumerate(bodies)
    ]
    landing = LandingZone(spark, str(tmp_path))
    landing.append(frame("forecast_responses", rows))
    assert_same_rows(landing.read(), frame("forecast_responses", rows))


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "Unavailable", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://forecast.invalid", 1) == (503, "später")
