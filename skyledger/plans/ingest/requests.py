"""Fetch planning: validate requests, build service calls, merge date ranges and plan backfills."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.timeline import merge_date_ranges
from skyledger.sources.requests import (
    PADDING_DAYS,
    accepted_requests,
    padded_range,
    build_service_calls,
    validate_requests,
)
from skyledger.sources.tables import load, load_tables


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed date range, acceptance flag and rejection reason, if any."""
    return validate_requests(load(spark, data_dir, "forecast_requests")).selectExpr(
        "request_id",
        "location_id",
        "start_day",
        "end_day",
        "reason IS NULL AS accepted",
        "reason",
    )


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service parameters for each accepted request, with its date range padded."""
    return build_service_calls(load(spark, data_dir, "forecast_requests"))


def merge_requests(requests: DataFrame) -> DataFrame:
    """Merge each location's accepted requests into one padded fetch per contiguous date range."""
    padded_days_expr = f"datediff(range_end, range_start) + {1 + 2 * PADDING_DAYS}"
    ranges = (
        accepted_requests(requests)
        .selectExpr(
            "location_id",
            "start_day AS range_start",
            "end_day AS range_end",
            "1 AS requests",
        )
        .withColumn("separate_days", F.expr(padded_days_expr))
    )
    return (
        merge_date_ranges(ranges, ["location_id"], ["requests", "separate_days"])
        .withColumns(padded_range("range_start", "range_end"))
        .withColumn("days_saved", F.expr(f"separate_days - ({padded_days_expr})"))
        .select(
            "location_id",
            "range_start",
            "range_end",
            "load_start",
            "load_end",
            "requests",
            "days_saved",
        )
    )


def request_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of fetches covering all accepted requests, with the days saved by merging."""
    return merge_requests(load(spark, data_dir, "forecast_requests"))


def find_missing_ranges(
    locations: DataFrame,
    stored: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Return each location's date ranges with no stored rows, from ``start_date`` to ``end_date`` inclusive."""
    # Each date appears once per location, so the array size is bounded by the length of the period.
    stored_dates = (
        stored.filter(F.col("date").between(start_date, end_date))
        .groupBy("location_id")
        .agg(F.expr("sort_array(collect_set(date)) AS held"))
    )
    bounds = F.expr(
        f"concat(array(DATE '{start_date}' - 1), coalesce(held, array()), array(DATE '{end_date}' + 1))"
    )
    gaps_expr = "transform(bounds, (bound, i) -> struct(bound + 1 AS start_date, get(bounds, i + 1) - 1 AS end_date))"
    return (
        locations.join(stored_dates, "location_id", "left")
        .withColumn("bounds", bounds)
        .selectExpr("location_id", "latitude", "longitude", f"inline({gaps_expr})")
        .filter("start_date <= end_date")
        .withColumns(
            {
                "days": F.datediff("end_date", "start_date") + 1,
                **padded_range("start_date", "end_date"),
            }
        )
        .select(
            "location_id",
            "start_date",
            "end_date",
            "days",
            "load_start",
            "load_end",
            "latitude",
            "longitude",
        )
    )


def backfill_plan(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return the padded fetches needed to backfill every location's missing days in ``year``."""
    locations, stored = load_tables(spark, data_dir, "locations", "stored_weather")
    return find_missing_ranges(
        locations, stored, datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    )
