"""Nearest-neighbour search and spatial outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null
from skyledger.operators.cubes import with_cartesian_position
from skyledger.operators.medians import with_neighbour_median
from skyledger.operators.nearest import with_nearest_neighbours
from skyledger.operators.proximity import build_neighbourhoods
from skyledger.operators.summary import daily_temperatures
from skyledger.sources.tables import load, load_tables


def nearest_neighbours(
    locations: DataFrame, count: int = 3, radius_km: float = 50
) -> DataFrame:
    """Find the exact ``count`` nearest neighbours within ``radius_km``, ranked by distance in whole metres, then id."""
    points = nan_to_null(with_cartesian_position(locations), ["elevation"]).drop(
        "location_name", "district"
    )
    neighbours = with_nearest_neighbours(points, count, radius_km).selectExpr(
        "*", "posexplode(nearest) AS (place, near)"
    )
    return neighbours.selectExpr(
        "location_id",
        "place + 1 AS neighbour_rank",
        "near.other.location_id AS neighbour_id",
        "near.distance_km",
        "near.other.elevation - elevation AS elevation_difference",
    )


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's three nearest neighbours, for use as fallbacks when its data is missing."""
    return nearest_neighbours(load(spark, data_dir, "locations"))


def compare_with_neighbours(
    locations: DataFrame,
    weather: DataFrame,
    radius_km: float = 50,
    min_neighbours: int = 3,
    max_difference: float = 5,
) -> DataFrame:
    """Compare each stored temperature with the exact same-day median of other locations within ``radius_km``."""
    is_outlier = f"neighbours >= {min_neighbours} AND round(abs(difference), 3) > {max_difference}"
    return (
        with_neighbour_median(
            daily_temperatures(weather),
            "temperature_c",
            build_neighbourhoods(locations, radius_km),
        )
        .withColumn("difference", F.expr("temperature_c - neighbour_median"))
        .withColumn("suspect", F.expr(is_outlier))
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored temperatures against nearby locations to catch errors such as a double unit conversion."""
    return compare_with_neighbours(
        *load_tables(spark, data_dir, "locations", "stored_weather")
    )
