"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.schema import VARIABLES_SCHEMA, WEATHER_SCHEMA
from skyledger.sinks.files import literal

_POLL_SCHEMA = "location_id bigint, time bigint, fetch_id bigint, fetched_at timestamp, utc_offset_seconds int"

SCHEMAS = {
    "locations": (
        "location_id bigint, location_name string, district string, latitude double, longitude double, "
        "elevation double"
    ),
    "forecast_requests": (
        "request_id bigint, location_id bigint, submitted_at timestamp, latitude double, longitude double, "
        "daily array<string>, hourly array<string>, timezone string, timeformat string, wind_speed_unit string, "
        "temperature_unit string, precipitation_unit string, start_date string, end_date string, "
        "save_choice string, csv_name string"
    ),
    "forecast_responses": (
        "response_id bigint, request_id bigint, fetched_at timestamp, http_status int, elapsed_ms int, body string"
    ),
    "hourly_readings": f"{_POLL_SCHEMA}, {VARIABLES_SCHEMA}",
    "daily_sun": f"{_POLL_SCHEMA}, sunrise bigint, sunset bigint, daylight_duration double",
    "stored_weather": WEATHER_SCHEMA,
    "variable_limits": "variable_name string, unit string, min_valid double, max_valid double",
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet path with the named table's schema. Raises on missing columns, which Spark would read as NULL."""
    if missing_columns := set(StructType.fromDDL(SCHEMAS[table_name]).names) - set(
        spark.read.parquet(path).columns
    ):
        raise ValueError(
            f"{path} is no {table_name} table: it lacks {', '.join(sorted(missing_columns))}"
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        literal(f"{data_dir}/{table_name}.parquet")
    )


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [load(spark, data_dir, table_name) for table_name in table_names]
