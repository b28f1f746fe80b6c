"""Diurnal profiles and wind roses per location. Both expect the latest version of each hourly reading."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.missing import null_if_nan
from skyledger.functions.times import hour_of_day
from skyledger.functions.units import metric_column, to_metric
from skyledger.operators.revisions import current_hours
from skyledger.schema import WIND_HEIGHTS
from skyledger.sources.tables import load

SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
MODERATE_M_PER_S = 3
STRONG_M_PER_S = 8


def diurnal_profile(hours: DataFrame) -> DataFrame:
    """Compute mean temperature, mean wind speed and inversion share (80 m warmer than 2 m) by local hour."""
    is_inversion = null_if_nan("temperature_80m") > null_if_nan("temperature_2m")
    return (
        hours.filter("utc_offset_seconds IS NOT NULL")
        .groupBy(
            "location_id", hour_of_day("time + utc_offset_seconds").alias("local_hour")
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg(metric_column("temperature_2m")).alias("avg_temperature_c"),
            *(
                F.avg(metric_column(f"wind_speed_{height}m")).alias(
                    f"avg_wind_{height}m"
                )
                for height in WIND_HEIGHTS
            ),
            F.avg(is_inversion.cast("double")).alias("inversion_share"),
        )
    )


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly readings and compute each location's diurnal profile by local hour."""
    return diurnal_profile(current_hours(load(spark, data_dir, "hourly_readings")))


def tabulate_winds(hours: DataFrame) -> DataFrame:
    """Count hours of light, moderate and strong wind per location, height and the sector it blows from."""
    stack_args = ", ".join(
        f"{height}, wind_speed_{height}m, wind_direction_{height}m"
        for height in WIND_HEIGHTS
    )
    sector_width = 360 / len(SECTORS)
    sector = F.lit([*SECTORS, SECTORS[0]])[
        F.expr(f"int(floor((direction + {sector_width / 2}D) / {sector_width}D))")
    ]
    location_height_window = Window.partitionBy("location_id", "height_m")
    return (
        to_metric(hours, [f"wind_speed_{height}m" for height in WIND_HEIGHTS])
        .selectExpr(
            "location_id",
            f"stack({len(WIND_HEIGHTS)}, {stack_args}) AS (height_m, speed, direction)",
        )
        .filter("speed >= 0 AND direction >= 0 AND direction <= 360")
        .groupBy("location_id", "height_m", sector.alias("sector"))
        .agg(
            F.expr(f"count_if(speed < {MODERATE_M_PER_S}) AS light"),
            F.expr(
                f"count_if(speed >= {MODERATE_M_PER_S} AND speed < {STRONG_M_PER_S}) AS moderate"
            ),
            F.expr(f"count_if(speed >= {STRONG_M_PER_S}) AS strong"),
            F.expr("avg(speed) AS avg_speed"),
            F.expr("count(*) AS hours"),
        )
        .withColumn(
            "share", F.col("hours") / F.sum("hours").over(location_height_window)
        )
        .drop("hours")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly readings and compute wind frequency and speed by direction, at 10 and 80 metres."""
    return tabulate_winds(current_hours(load(spark, data_dir, "hourly_readings")))
