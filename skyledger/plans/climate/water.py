"""Precipitation analytics: dry spells, rain events and soil water balance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import null_if_nan
from skyledger.functions.times import DAY, HOUR
from skyledger.functions.units import INCHES, convert
from skyledger.operators.joins import lookup_join
from skyledger.operators.reservoir import with_opening_level
from skyledger.operators.revisions import current_hours
from skyledger.operators.timeline import find_run_segments
from skyledger.schema import DAY_KEY, HOUR_KEY, TOTAL_VARIABLES, total_name
from skyledger.sources.tables import load

BLOCK_DAYS = 128


def find_dry_spells(
    daily_weather: DataFrame, min_days: int = 5, dry_threshold_mm: float = 1
) -> DataFrame:
    """Find runs of consecutive days with rain, showers and snow each below ``dry_threshold_mm``.

    A missing date or missing total ends a run.
    """
    dry_days = daily_weather.filter(
        " AND ".join(
            f"{total_name(variable)} < {dry_threshold_mm}"
            for variable in TOTAL_VARIABLES
        )
    )
    segments = find_run_segments(
        dry_days.select(
            "location_id",
            F.unix_date("date").alias("day"),
            null_if_nan("avg_temperature_2m_24h").alias("degrees"),
        ),
        ["location_id"],
        "day",
        BLOCK_DAYS,
        continues="current.day - previous.day = 1",
        aggregates=[
            F.expr("sum(degrees) AS degrees"),
            F.expr("count(degrees) AS measured"),
        ],
        min_rows=min_days,
    )
    spells = segments.groupBy(
        "location_id", F.date_from_unix_date("run_start").alias("start_date")
    ).agg(
        F.expr("date_from_unix_date(max(piece_end)) AS end_date"),
        F.expr("int(sum(piece_rows)) AS days"),
        F.expr("try_divide(sum(degrees), sum(measured)) AS avg_temperature_c"),
    )
    latest_dates = daily_weather.groupBy("location_id").agg(
        F.max("date").alias("latest")
    )
    long_spells = lookup_join(
        spells.filter(f"days >= {min_days}"), latest_dates, ["location_id"]
    )
    return long_spells.selectExpr(*spells.columns, "end_date = latest AS ongoing")


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's dry spells of five or more days, flagging those that are ongoing."""
    return find_dry_spells(load(spark, data_dir, "stored_weather"))


def find_rain_events(hours: DataFrame, max_gap_seconds: int = 6 * HOUR) -> DataFrame:
    """Sessionize current wet hours into rain events, splitting on gaps longer than ``max_gap_seconds``."""
    segments = find_run_segments(
        hours.select(
            *HOUR_KEY, _total_water_mm("rain", "showers").alias("water")
        ).filter("water > 0"),
        ["location_id"],
        "time",
        BLOCK_DAYS * DAY,
        continues=f"current.time - previous.time <= {max_gap_seconds}",
        aggregates=[F.expr("sum(water) AS total_mm"), F.expr("max(water) AS peak_mm")],
    )
    events = segments.groupBy("location_id", "run_start").agg(
        F.expr("max(piece_end) AS end_time"),
        F.expr("sum(piece_rows) AS wet_hours"),
        F.expr("sum(total_mm) AS total_mm"),
        F.expr("max(peak_mm) AS peak_mm"),
        F.expr("run_start - max(previous_end) AS pause_seconds"),
    )
    return events.withColumnRenamed("run_start", "start_time")


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rain events with their total, peak and gap since the previous event. Events can span midnight."""
    return find_rain_events(current_hours(load(spark, data_dir, "hourly_readings")))


def simulate_soil_water(
    hours: DataFrame, initial_mm: float = 25, capacity_mm: float = 50
) -> DataFrame:
    """Simulate daily soil water storage with a bucket model.

    Rain and showers add water, evapotranspiration removes it, and any excess over ``capacity_mm`` is runoff.
    """
    days = hours.groupBy(*DAY_KEY).agg(
        F.sum(_total_water_mm("rain", "showers")).alias("inflow_mm"),
        F.sum(_total_water_mm("evapotranspiration")).alias("demand_mm"),
    )
    unclamped_sql = "(opening + inflow_mm - demand_mm)"
    return with_opening_level(
        days, ["location_id"], "inflow_mm - demand_mm", initial_mm, capacity_mm
    ).selectExpr(
        *days.columns,
        f"least(greatest({unclamped_sql}, 0D), {capacity_mm}D) AS store_mm",
        f"greatest({unclamped_sql} - {capacity_mm}D, 0D) AS runoff_mm",
        f"greatest(0D - {unclamped_sql}, 0D) AS shortfall_mm",
    )


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily soil water balance per location, including runoff and shortfall."""
    return simulate_soil_water(current_hours(load(spark, data_dir, "hourly_readings")))


def _total_water_mm(*variables: str) -> Column:
    """Sum the given water amounts and convert to millimetres, treating missing and negative values as 0."""
    return convert(
        " + ".join(f"greatest(nanvl({name}, NULL), 0D)" for name in variables), INCHES
    )
