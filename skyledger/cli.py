"""Command-line interface. Job exceptions propagate, so the process exits with a non-zero status on failure."""

import argparse
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalogue import jobs
from skyledger.functions.times import DayBasis
from skyledger.operators.summary import parse_sun_times
from skyledger.plans.daily.summaries import summarise_period
from skyledger.plans.ingest.fetch import fetch
from skyledger.plans.loads.backlog import BacklogLoader
from skyledger.plans.loads.on_demand import process_requests
from skyledger.plans.loads.publication import publish
from skyledger.plans.loads.refresh import (
    CSV_CHOICES,
    WeatherTable,
    day_exports,
    refresh,
)
from skyledger.sinks.database import Database, DatabaseTable
from skyledger.sinks.quarantine import Quarantine
from skyledger.sinks.table import WeatherDays
from skyledger.sinks.versions import VersionedFolder
from skyledger.sources.requests import read_settings
from skyledger.sources.service import HttpService, LandingZone
from skyledger.sources.tables import load_tables, read_table
from skyledger.streaming.responses import ContinuousRefresh
from skyledger.streaming.running import process_available_data

SAVE_CHOICES = {"nowhere": "0", "csv": "1", "table": "2", "both": "3"}

_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with the input tables, each as NAME.parquet",
    },
    "--requests": {"required": True, "help": "Parquet path of the requests"},
    "--responses": {
        "required": True,
        "help": "the responses: a path ending in .parquet, or a landing folder",
    },
    "--landing": {"required": True, "help": "folder of landed responses"},
    "--output": {
        "required": True,
        "help": "folder for the weather table, exports, quarantine and progress",
    },
    "--endpoint": {"required": True, "help": "URL of the forecast service"},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most calls to the service at a time",
    },
    "--database": {
        "type": Path,
        "help": "JSON file with a JDBC url and properties; holds the table instead",
    },
    "--day-basis": {
        "type": DayBasis,
        "choices": list(DayBasis),
        "default": DayBasis.UTC,
        "help": "where days end",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Daily weather summaries on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    get_parser = add_command(
        "get",
        _get,
        "--endpoint",
        "--output",
        "--connections",
        "--database",
        "--day-basis",
    )
    get_parser.add_argument(
        "--settings", required=True, help="JSON file with one request or a list of them"
    )
    get_parser.add_argument(
        "--start", help="first date, in place of the one in the settings"
    )
    get_parser.add_argument(
        "--end", help="last date, in place of the one in the settings"
    )
    get_parser.add_argument(
        "--save", choices=SAVE_CHOICES, required=True, help="where the days go"
    )
    get_parser.add_argument("--csv-name", help="name of the CSV export")

    fetch_parser = add_command(
        "fetch", _fetch, "--requests", "--endpoint", "--landing", "--connections"
    )
    fetch_parser.add_argument(
        "--retry-failed",
        action="store_true",
        help="call again where no usable body has come",
    )

    add_command(
        "refresh",
        _refresh,
        "--requests",
        "--responses",
        "--output",
        "--database",
        "--day-basis",
    )
    add_command("backlog", _backlog, "--requests", "--responses", "--output")

    watch_parser = add_command("watch", _watch, "--requests", "--landing", "--output")
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )

    summarise_parser = add_command(
        "summarise", _summarise, "--data", "--output", "--database", "--day-basis"
    )
    summarise_parser.add_argument(
        "--start", type=datetime.date.fromisoformat, required=True, help="first date"
    )
    summarise_parser.add_argument(
        "--end", type=datetime.date.fromisoformat, required=True, help="last date"
    )

    run_parser = add_command("run", _run, "--data")
    run_parser.add_argument(
        "job",
        choices=sorted(jobs()),
        metavar="JOB",
        help="a name from the command 'jobs'",
    )
    run_parser.add_argument(
        "--save-as",
        metavar="PATH",
        help="new Parquet folder for the result; without it, show some rows",
    )

    add_command("jobs", _jobs)
    publish_parser = add_command("publish", _publish, "--output")
    publish_parser.add_argument(
        "--to", required=True, metavar="PATH", help="folder that other tools read"
    )
    add_command("superseded", _superseded).add_argument("path", help="a table's folder")
    return parser


def _get(arguments: argparse.Namespace) -> int:
    """Fetch, summarise and save the forecasts requested in a settings file. Prints the CSV export directories."""
    requests_df = read_settings(
        _spark(),
        arguments.settings,
        start_date=arguments.start,
        end_date=arguments.end,
        save_choice=SAVE_CHOICES[arguments.save],
        csv_name=arguments.csv_name,
    )
    failed_df = process_requests(
        requests_df,
        _create_service(arguments),
        arguments.output,
        _table(arguments),
        arguments.day_basis,
    )
    if SAVE_CHOICES[arguments.save] in CSV_CHOICES:
        for export_dir in day_exports(
            _spark(), f"{arguments.output}/exports"
        ).files.paths():
            print(export_dir)
    failure_counts = failed_df.groupBy("reason").count().collect()
    for reason, count in failure_counts:
        print(f"{count} request(s) not served: {reason}", file=sys.stderr)
    return 1 if failure_counts else 0


def _fetch(arguments: argparse.Namespace) -> None:
    """Call the service for each new request and write the responses to the landing zone."""
    fetch(
        _requests(arguments),
        _create_service(arguments),
        LandingZone(_spark(), arguments.landing),
        arguments.retry_failed,
    )


def _refresh(arguments: argparse.Namespace) -> None:
    """Summarise responses and upsert the daily summaries into the weather table."""
    quarantine = Quarantine(_spark(), f"{arguments.output}/quarantine")
    refresh(
        _requests(arguments),
        _responses(arguments),
        _table(arguments),
        quarantine,
        arguments.day_basis,
    )


def _backlog(arguments: argparse.Namespace) -> None:
    """Backfill responses in monthly batches, resuming where the previous run stopped."""
    output_dir = arguments.output
    table = WeatherDays(_spark(), f"{output_dir}/weather")
    quarantine = Quarantine(_spark(), f"{output_dir}/quarantine")
    loader = BacklogLoader(
        _requests(arguments),
        _responses(arguments),
        table,
        f"{output_dir}/ledger",
        quarantine,
    )
    loader.run()
    loader.record().orderBy("batch_month", ascending=False).show()


def _watch(arguments: argparse.Namespace) -> None:
    """Update the weather table as responses arrive in the landing zone."""
    job = ContinuousRefresh(_spark(), arguments.output, lambda: _requests(arguments))
    responses_df = LandingZone(_spark(), arguments.landing).stream()
    checkpoint_dir = f"{arguments.output}/progress"
    if arguments.every:
        writer = job.writer(responses_df).option("checkpointLocation", checkpoint_dir)
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        process_available_data(job, responses_df, progress=checkpoint_dir)


def _summarise(arguments: argparse.Namespace) -> None:
    """Summarise a date range of the polled feed and upsert it into the weather table."""
    readings_df, sun_df = load_tables(
        _spark(), arguments.data, "hourly_readings", "daily_sun"
    )
    daily_df = summarise_period(
        readings_df,
        sun_df,
        arguments.start,
        arguments.end,
        arguments.day_basis,
        with_fetched_at=True,
    )
    _table(arguments).upsert(parse_sun_times(daily_df))


def _run(arguments: argparse.Namespace) -> None:
    """Run a job or report on a directory of input tables."""
    result_df = jobs()[arguments.job](_spark(), arguments.data)
    if arguments.save_as:
        result_df.write.parquet(arguments.save_as)
    else:
        result_df.show()


def _jobs(arguments: argparse.Namespace) -> None:
    """List the jobs and reports."""
    for name, job in jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the weather table to a fixed path as plain Parquet, writing only the months that have changed."""
    publish(WeatherDays(_spark(), f"{arguments.output}/weather"), arguments.to)


def _superseded(arguments: argparse.Namespace) -> None:
    """List the directories of a table that no longer contain current rows."""
    for path in VersionedFolder(_spark(), arguments.path).superseded():
        print(path)


def _spark() -> SparkSession:
    return SparkSession.builder.appName("skyledger").getOrCreate()


def _create_service(arguments: argparse.Namespace) -> HttpService:
    return HttpService(arguments.endpoint, arguments.connections)


def _requests(arguments: argparse.Namespace) -> DataFrame:
    return read_table(_spark(), arguments.requests, "forecast_requests")


def _responses(arguments: argparse.Namespace) -> DataFrame:
    if arguments.responses.rstrip("/").endswith(".parquet"):
        return read_table(_spark(), arguments.responses, "forecast_responses")
    return LandingZone(_spark(), arguments.responses).read()


def _table(arguments: argparse.Namespace) -> WeatherTable:
    if arguments.database:
        return DatabaseTable(
            _spark(),
            Database(**json.loads(arguments.database.read_text(encoding="utf-8"))),
        )
    return WeatherDays(_spark(), f"{arguments.output}/weather")
