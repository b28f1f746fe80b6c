"""Supplementary daily aggregations: extremes, wind and conditions, night statistics and revision history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null
from skyledger.functions.times import DAY, HOUR, utc_date
from skyledger.functions.units import to_metric
from skyledger.operators.revisions import (
    current_hours,
    latest_sun_times,
    deduplicate_versions,
)
from skyledger.operators.timeline import join_intervals, with_adjacent_rows
from skyledger.schema import DAY_KEY, WIND_HEIGHTS
from skyledger.sources.tables import load, load_tables


def compute_daily_extremes(hours: DataFrame) -> DataFrame:
    """Compute daily min/max temperature and max wind speed, with the earliest time each occurred."""

    def time_of_min(value_sql: str) -> Column:
        return F.expr(
            f"(min(struct({value_sql} AS value, time)) FILTER (WHERE {value_sql} IS NOT NULL)).time"
        )

    return (
        to_metric(hours, ["temperature_2m", "wind_speed_10m"])
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.min("temperature_2m").alias("min_temperature_c"),
            time_of_min("temperature_2m").alias("coldest_time"),
            F.max("temperature_2m").alias("max_temperature_c"),
            time_of_min("-temperature_2m").alias("warmest_time"),
            F.max("wind_speed_10m").alias("max_wind_m_per_s"),
            time_of_min("-wind_speed_10m").alias("windiest_time"),
        )
    )


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coldest, warmest and windiest hour per location and date."""
    return compute_daily_extremes(
        current_hours(load(spark, data_dir, "hourly_readings"))
    )


def summarise_wind_and_conditions(hours: DataFrame) -> DataFrame:
    """Compute daily mean wind vectors, total evapotranspiration and the most frequent and most severe weather codes.

    Directions are circular and cannot be averaged directly, so the wind at each height is
    decomposed into eastward and northward components.
    """
    wind_components = [
        F.expr(
            f"avg(-wind_speed_{height}m * {trig_fn}(radians(wind_direction_{height}m))) AS wind_{axis}_{height}m"
        )
        for height in WIND_HEIGHTS
        for axis, trig_fn in (("east", "sin"), ("north", "cos"))
    ]
    cleaned_hours = nan_to_null(hours, ["wind_direction_10m", "wind_direction_80m"])
    return (
        to_metric(
            cleaned_hours, ["wind_speed_10m", "wind_speed_80m", "evapotranspiration"]
        )
        .groupBy(*DAY_KEY)
        .agg(
            *wind_components,
            F.expr("coalesce(sum(evapotranspiration), 0D) AS evapotranspiration_mm"),
            # Deterministic mode() returns the lowest value on ties, so negate to prefer the more severe code.
            F.expr("int(-mode(-bigint(weather_code), true)) AS usual_code"),
            F.expr("max(weather_code) AS worst_code"),
        )
    )


def daily_wind_and_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates for the four variables that are fetched but not included in the summary."""
    return summarise_wind_and_conditions(
        current_hours(load(spark, data_dir, "hourly_readings"))
    )


def summarise_nights(hours: DataFrame, sun_times: DataFrame) -> DataFrame:
    """Aggregate temperature and rain between each date's sunset and the next date's sunrise, both exclusive."""
    next_sunrises = sun_times.selectExpr("location_id", "date - 1 AS date", "sunrise")
    nights = (
        sun_times.select(*DAY_KEY, "sunset")
        .join(next_sunrises, list(DAY_KEY))
        .filter(f"sunrise - sunset BETWEEN 1 AND {DAY}")
        .withColumn("night_hours", F.expr(f"(sunrise - sunset) / {HOUR}"))
    )
    readings = to_metric(hours.drop("date"), ["temperature_2m", "rain"])
    return (
        join_intervals(
            readings, nights, ["location_id"], "(sunset + 1)", "(sunrise - 1)"
        )
        .groupBy(*DAY_KEY, "night_hours")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("avg(temperature_2m) AS avg_temperature_c"),
            F.expr("min(temperature_2m) AS min_temperature_c"),
            F.expr("coalesce(sum(rain), 0D) AS rain_mm"),
        )
    )


def night_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each night, spanning midnight, to complement the daylight statistics."""
    readings, sun_times = load_tables(spark, data_dir, "hourly_readings", "daily_sun")
    return summarise_nights(current_hours(readings), latest_sun_times(sun_times))


def build_revision_history(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Build an SCD Type 2 history of complete days, with one numbered version per poll, valid until the next."""
    versions = (
        to_metric(deduplicate_versions(readings), ["temperature_2m", "rain"])
        .groupBy("location_id", utc_date("time").alias("date"), "fetch_id")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("max(fetched_at) AS valid_from"),
            F.expr("avg(temperature_2m) AS avg_temperature_c"),
            F.expr("coalesce(sum(rain), 0D) AS rain_mm"),
        )
        .filter(f"hours >= {min_hours}")
        .drop("hours")
    )
    block = F.expr(f"floor(unix_seconds(valid_from) / {6 * HOUR})")
    return with_adjacent_rows(
        versions, DAY_KEY, ["valid_from", "fetch_id"], block
    ).selectExpr(
        *DAY_KEY,
        "int(position) AS version_no",
        "fetch_id",
        "valid_from",
        "following.valid_from AS valid_to",
        "avg_temperature_c",
        "rain_mm",
        "avg_temperature_c - previous.avg_temperature_c AS temperature_change",
    )


def daily_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's version history, which an upsert would overwrite."""
    return build_revision_history(load(spark, data_dir, "hourly_readings"))
