"""Small input tables built in memory. All weather in the tests is made up."""

import datetime
import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schema import DAILY_VARIABLES, HOURLY_VARIABLES, REQUIRED_VARIABLES
from skyledger.sources.tables import SCHEMAS

HOUR = 3600
DAY = 86400
NAN = float("nan")


def at(text: str) -> datetime.datetime:
    """UTC wall-clock text as an instant."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def epoch(text: str) -> int:
    return int(at(text).timestamp())


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def reading(time: int, **values) -> dict:
    """A row of ``hourly_readings`` or ``daily_sun``."""
    return {
        "location_id": 1,
        "time": time,
        "fetch_id": 1,
        "fetched_at": at("2025-08-01"),
        **values,
    }


def request(request_id: int = 1, **values) -> dict:
    """A sound request for 2 and 3 July 2025."""
    return {
        "request_id": request_id,
        "location_id": 1,
        "submitted_at": at("2025-07-01"),
        "latitude": 48.5,
        "longitude": 9.25,
        "daily": list(DAILY_VARIABLES),
        "hourly": list(HOURLY_VARIABLES),
        "timezone": "auto",
        "timeformat": "unixtime",
        "wind_speed_unit": "kn",
        "temperature_unit": "fahrenheit",
        "precipitation_unit": "inch",
        "start_date": "2025-07-02",
        "end_date": "2025-07-03",
        "save_choice": "3",
        **values,
    }


def content(
    first: str = "2025-07-01",
    days: int = 4,
    value: float | None = 50.0,
    offset: int = 0,
) -> dict:
    """A sound body over whole local days, with one value for every required variable."""
    midnights = [epoch(first) - offset + number * DAY for number in range(days)]
    hours = [midnight + hour * HOUR for midnight in midnights for hour in range(24)]
    return {
        "utc_offset_seconds": offset,
        "hourly": {
            "time": hours,
            **{name: [value] * len(hours) for name in REQUIRED_VARIABLES},
        },
        "daily": {
            "time": midnights,
            "sunrise": [midnight + 6 * HOUR for midnight in midnights],
            "sunset": [midnight + 18 * HOUR for midnight in midnights],
            "daylight_duration": [12.0 * HOUR] * days,
        },
    }


def response(response_id: int = 1, body: dict | str | None = None, **values) -> dict:
    """A row of ``forecast_responses``; a dict as ``body`` is written as JSON."""
    return {
        "response_id": response_id,
        "request_id": 1,
        "fetched_at": at("2025-07-05"),
        "http_status": 200,
        "elapsed_ms": 40,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **values,
    }


def stored_day(location_id: int | None, date: str, **values) -> dict:
    """A row of ``stored_weather``."""
    return {"location_id": location_id, "date": day(date), **values}


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Rows under the schema of a named input table, or under schema text. Absent members are NULL."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def frame(schema: str, rows: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write a folder with all input tables; those not given are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """The given columns of a result, as sorted tuples."""
    return [tuple(row) for row in result.select(*columns).orderBy(*columns).collect()]


@contextmanager
def setting(name: str, value: str) -> Iterator[None]:
    """Change a session setting for the length of a block."""
    conf = SparkSession.active().conf
    before = conf.get(name)
    conf.set(name, value)
    try:
        yield
    finally:
        conf.set(name, before)
