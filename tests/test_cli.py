"""End-to-end CLI tests, from arguments to saved output, with stubbed service responses."""

import functools
import json

import pytest
from pyspark.errors import AnalysisException

from skyledger import cli
from skyledger.sinks.table import day_table
from skyledger.sources.service import HttpService
from tests.builders import (
    content,
    day,
    epoch,
    reading,
    request,
    collect_sorted,
    write_tables,
)

ENDPOINT_ARGS = ["--endpoint", "https://forecast.invalid"]
TWO_DAYS = [(day("2025-07-02"), 10), (day("2025-07-03"), 10)]


@pytest.fixture(autouse=True)
def offline_service(monkeypatch):
    body = json.dumps(content())
    monkeypatch.setattr(
        cli,
        "HttpService",
        functools.partial(HttpService, transport=lambda url, timeout: (200, body)),
    )


@pytest.fixture
def get(tmp_path):
    settings = {
        name: value for name, value in request().items() if name != "submitted_at"
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    return [
        "get",
        "--settings",
        f"{tmp_path}/settings.json",
        "--output",
        f"{tmp_path}/out",
        *ENDPOINT_ARGS,
    ]


def collect_temperatures(daily_df):
    return collect_sorted(daily_df, "date", "avg_temperature_2m_24h")


def test_get_fails_with_reason_for_unserved_request(get, capsys):
    assert (
        cli.main(
            [*get, "--save", "table", "--start", "2025-07-05", "--end", "2025-07-02"]
        )
        == 1
    )
    assert "1 request(s) not served: reversed" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "source"),
    [("refresh", "--responses"), ("backlog", "--responses"), ("watch", "--landing")],
)
def test_fetched_responses_are_loaded_into_table(spark, tmp_path, command, source):
    request_args = [
        "--requests",
        f"{write_tables(tmp_path, forecast_requests=[request()])}/forecast_requests.parquet",
    ]
    assert (
        cli.main(
            ["fetch", *request_args, *ENDPOINT_ARGS, "--landing", f"{tmp_path}/landing"]
        )
        == 0
    )
    assert (
        cli.main(
            [
                command,
                *request_args,
                source,
                f"{tmp_path}/landing",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert (
        collect_temperatures(day_table(spark, f"{tmp_path}/out/weather").read())
        == TWO_DAYS
    )


def test_missing_input_path_raises(tmp_path):
    missing_path = f"{tmp_path}/absent.parquet"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cli.main(
            [
                "refresh",
                "--requests",
                missing_path,
                "--responses",
                missing_path,
                "--output",
                str(tmp_path),
            ]
        )


def test_wrong_input_table_raises(tmp_path):
    locations_path = f"{write_tables(tmp_path)}/locations.parquet"
    with pytest.raises(ValueError, match="is no forecast_requests table"):
        cli.main(
            [
                "refresh",
                "--requests",
                locations_path,
                "--responses",
                locations_path,
                "--output",
                str(tmp_path),
            ]
        )


def test_publish_exports_summarised_period_as_plain_parquet(spark, tmp_path):
    rows = [
        reading(epoch(f"2025-07-0{day_of_month}"), temperature_2m=50)
        for day_of_month in range(1, 5)
    ]
    data_args = [
        "--data",
        str(write_tables(tmp_path, hourly_readings=rows, daily_sun=rows)),
    ]
    cli.main(
        [
            "summarise",
            *data_args,
            "--output",
            f"{tmp_path}/out",
            "--start",
            "2025-07-02",
            "--end",
            "2025-07-03",
        ]
    )
    cli.main(["publish", "--output", f"{tmp_path}/out", "--to", f"{tmp_path}/public"])
    assert collect_temperatures(spark.read.parquet(f"{tmp_path}/public")) == TWO_DAYS


def test_listed_job_can_be_run_and_saved(spark, tmp_path, capsys):
    cli.main(["jobs"])
    assert "\nrequest_validation " in capsys.readouterr().out
    write_tables(tmp_path, forecast_requests=[request()])
    cli.main(
        [
            "run",
            "request_validation",
            "--data",
            str(tmp_path),
            "--save-as",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/result"), "request_id", "accepted"
    ) == [(1, True)]
