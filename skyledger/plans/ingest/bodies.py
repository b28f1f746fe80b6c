"""Validate landed response bodies, flatten their hourly and daily arrays, and profile their variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.operators.summary import sun_columns
from skyledger.schema import VARIABLES_SCHEMA
from skyledger.sinks.quarantine import Quarantine
from skyledger.sinks.table import KeyedTable
from skyledger.sources import payloads
from skyledger.sources.requests import accepted_requests
from skyledger.sources.service import LandingZone
from skyledger.sources.tables import load, load_tables
from skyledger.workspace import new_workspace_path, pinned

BODY_HOURS_SCHEMA = f"response_id bigint, location_id bigint, time bigint, date date, utc_offset_seconds int, {VARIABLES_SCHEMA}"


def validate_and_quarantine_responses(
    responses: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Quarantine invalid responses and return the validation result for every response."""
    array_sizes = {
        "hour_count": F.expr("array_size(hourly['time'])"),
        "day_count": F.expr("array_size(daily['time'])"),
    }
    decoded = (
        payloads.decode_responses(responses)
        .withColumns(array_sizes)
        .drop("hourly", "daily")
    )
    validation_results = pinned(decoded.distinct())
    quarantine.responses.insert_new(validation_results.filter("reason IS NOT NULL"))
    return validation_results.selectExpr(
        "response_id",
        "request_id",
        "reason IS NULL AS accepted",
        "reason",
        *array_sizes,
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation status and rejection reason, quarantining invalid responses."""
    quarantine = Quarantine(spark, new_workspace_path(spark, "quarantine"))
    return validate_and_quarantine_responses(
        load(spark, data_dir, "forecast_responses"), quarantine
    )


def body_hours(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Extract hourly rows in raw units from valid responses to accepted requests, including padding."""
    # Deduplicate and join before unnesting: a response body is cheaper to shuffle than its hourly rows.
    decoded = payloads.decode_responses(
        _with_location_id(payloads.deduplicate_responses(responses), requests)
    )
    return payloads.unnest_hours(decoded).withColumn("date", utc_date("time"))


def hourly_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON files and flatten their hourly arrays into an hourly table."""
    requests, responses = load_tables(
        spark, data_dir, "forecast_requests", "forecast_responses"
    )
    base_path = new_workspace_path(spark, "body-hours")
    landing = LandingZone(spark, f"{base_path}/landing")
    landing.append(responses)
    table = KeyedTable(
        spark,
        f"{base_path}/hours",
        BODY_HOURS_SCHEMA,
        ["response_id", "time"],
        F.trunc("date", "month"),
    )
    table.replace(body_hours(requests, landing.read()))
    return table.read()


def extract_sun_times(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Extract daily sun times, with UTC and local dates, from valid responses to accepted requests."""
    date_columns = {
        "date": utc_date("time"),
        "local_date": utc_date("double(time) + utc_offset_seconds"),
    }
    return (
        _with_location_id(
            payloads.unnest_days(payloads.decode_responses(responses)).distinct(),
            requests,
        )
        .withColumns({**date_columns, **sun_columns()})
        .select(
            "response_id",
            "location_id",
            *date_columns,
            "sunrise_iso",
            "sunset_iso",
            "daylight_hours",
        )
    )


def sun_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the responses' daily arrays into rows of sun times."""
    return extract_sun_times(
        *load_tables(spark, data_dir, "forecast_requests", "forecast_responses")
    )


def profile_payload_variables(responses: DataFrame) -> DataFrame:
    """Profile the arrays in the JSON bodies by series, variable name and declared unit, including unknown variables."""
    series_sql = ", ".join(
        f"""struct(
            '{name}' AS series,
            try_variant_get(content, '$.{name}', 'map<string, variant>') AS members,
            try_variant_get(content, '$.{name}_units', 'map<string, variant>') AS units)"""
        for name in ("hourly", "daily")
    )
    arrays = (
        payloads.deduplicate_responses(responses)
        .withColumn("content", payloads.parse_body_variant(responses.sparkSession))
        .selectExpr("fetched_at", f"inline(array({series_sql}))")
        .selectExpr(
            "fetched_at",
            "series",
            "units",
            "explode(members) AS (variable_name, member)",
        )
        .withColumns(
            {
                "kind": F.schema_of_variant("member"),
                "unit": F.expr("units[variable_name]"),
            }
        )
        .withColumn("items", F.expr("try_cast(member AS array<variant>)"))
        .filter("items IS NOT NULL")
    )
    invalid_count_sql = (
        f"size(filter(items, item -> {payloads.is_invalid_element('item')}))"
    )
    return arrays.groupBy(
        "series",
        "variable_name",
        F.expr("if(schema_of_variant(unit) = 'STRING', string(unit), '') AS unit"),
    ).agg(
        F.expr("count(*) AS responses"),
        F.expr("sum(size(items)) AS elements"),
        F.expr(
            "sum(size(filter(items, item -> is_variant_null(item)))) AS null_elements"
        ),
        F.expr(
            f"sum(if(kind RLIKE '^ARRAY<(VOID|BIGINT|DECIMAL|DOUBLE)', 0, {invalid_count_sql})) AS other_elements"
        ),
        F.expr("min(fetched_at) AS first_seen"),
        F.expr("max(fetched_at) AS last_seen"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the variables and units the service returns, and when each was first and last seen."""
    return profile_payload_variables(load(spark, data_dir, "forecast_responses"))


def _with_location_id(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the rows that belong to accepted requests and add their ``location_id``."""
    return df.join(
        accepted_requests(requests).select("request_id", "location_id"), "request_id"
    )
