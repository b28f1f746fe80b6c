"""Validate weather requests for a location and date range, and build their service parameters."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import parse_date
from skyledger.schema import columns_ddl

# The only units and time format that the summary can convert.
EXPECTED_UNITS = {
    "temperature_unit": "fahrenheit",
    "wind_speed_unit": "kn",
    "precipitation_unit": "inch",
}
TIME_FORMAT = "unixtime"

# The query parameters of the forecast service.
PARAMETERS = (
    "latitude",
    "longitude",
    "daily",
    "hourly",
    "timezone",
    "start_date",
    "end_date",
    "temperature_unit",
    "wind_speed_unit",
    "precipitation_unit",
    "timeformat",
)

# The service returns local days, so pad both ends of the range to fully cover the first and last UTC dates.
PADDING_DAYS = 1


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``start_day``, ``end_day`` and a rejection ``reason``, which is NULL for valid requests."""
    units_match = " AND ".join(
        f"{name} <=> '{unit}'" for name, unit in EXPECTED_UNITS.items()
    )
    reason = F.expr(f"""
        CASE WHEN start_day IS NULL THEN 'bad_start'
             WHEN end_day IS NULL THEN 'bad_end'
             WHEN end_day < start_day THEN 'reversed'
             WHEN NOT ({units_match}) THEN 'bad_units'
             WHEN timeformat <> '{TIME_FORMAT}' THEN 'bad_timeformat'
        END""")
    parsed_df = requests_df.withColumns(
        {"start_day": parse_date("start_date"), "end_day": parse_date("end_date")}
    )
    return parsed_df.withColumn("reason", reason)


def accepted_requests(requests_df: DataFrame) -> DataFrame:
    """Return the valid requests, with their date range parsed into ``start_day`` and ``end_day``."""
    return validate_requests(requests_df).filter("reason IS NULL").drop("reason")


def rejected_requests(requests_df: DataFrame) -> DataFrame:
    """Return the invalid requests as submitted, each with its rejection ``reason``."""
    return (
        validate_requests(requests_df)
        .filter("reason IS NOT NULL")
        .drop("start_day", "end_day")
    )


def padded_range(start_column: str, end_column: str) -> dict[str, Column]:
    """Return ``load_start`` and ``load_end``, the padded bounds to fetch to fully cover a date range."""
    return {
        "load_start": F.date_sub(start_column, PADDING_DAYS),
        "load_end": F.date_add(end_column, PADDING_DAYS),
    }


def build_service_calls(requests_df: DataFrame) -> DataFrame:
    """Build the service parameters for each valid request. Variable lists may be arrays or comma-separated."""
    padded_df = accepted_requests(requests_df).withColumns(
        padded_range("start_day", "end_day")
    )
    variable_lists = {
        name: F.when(F.isnotnull(name), F.concat_ws(",", name))
        for name in ("daily", "hourly")
    }
    return padded_df.withColumns(
        {
            **variable_lists,
            "start_date": F.col("load_start").cast("string"),
            "end_date": F.col("load_end").cast("string"),
            "timeformat": F.lit(TIME_FORMAT),
        }
    ).select("request_id", "location_id", *PARAMETERS)


def read_settings(spark: SparkSession, path: str, **overrides: str | None) -> DataFrame:
    """Read JSON settings files, each containing an object or an array of objects, as new requests.

    Field names match the columns of ``forecast_requests``, and ``overrides`` replace their values in
    every request. A missing ``location_id`` is derived from the coordinates.
    """
    coordinates = ("latitude", "longitude")
    string_columns = [
        name
        for name in (*PARAMETERS, "save_choice", "csv_name")
        if name not in coordinates
    ]
    schema = f"location_id bigint, {columns_ddl(coordinates, 'double')}, {columns_ddl(string_columns, 'string')}"
    settings_df = (
        spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
        .withColumns(
            {
                name: F.lit(value)
                for name, value in overrides.items()
                if value is not None
            }
        )
        .withColumn(
            "location_id",
            F.coalesce("location_id", F.xxhash64("latitude", "longitude")),
        )
        .distinct()
    )
    variable_lists = {
        name: F.when(
            F.isnotnull(name),
            F.coalesce(F.from_json(name, "array<string>"), F.array(name)),
        )
        for name in ("daily", "hourly")
    }
    requests_df = settings_df.withColumn("submitted_at", F.lit(datetime.now(UTC)))
    return requests_df.withColumns(
        {"request_id": F.xxhash64(*requests_df.columns), **variable_lists}
    )
