"""Interpolation of stored daily weather onto a regular latitude/longitude grid."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km, has_valid_coordinates
from skyledger.functions.missing import nan_to_null
from skyledger.operators.timeline import explode_range
from skyledger.sources.tables import load_tables


def compute_node_weights(
    locations: DataFrame, nodes_per_degree: int, radius_km: float
) -> DataFrame:
    """Compute inverse square distance weights for grid nodes within ``radius_km`` of each location with valid coordinates."""
    angle = 1.001 * radius_km / EARTH_RADIUS_KM
    lat_delta = f"{math.degrees(angle)}D"
    max_row = 90 * nodes_per_degree
    num_cols = 360 * nodes_per_degree
    # Meridians converge, so a circle spans more longitudes near a pole, and all of them if it contains the pole.
    lon_delta = F.expr(
        f"if(abs(latitude) + {lat_delta} >= 90, 180D, degrees(asin({math.sin(angle)}D / cos(radians(latitude)))))"
    )
    grid_rows = explode_range(
        locations.filter(has_valid_coordinates()).withColumn("east_west", lon_delta),
        "node_row",
        f"greatest(ceil((latitude - {lat_delta}) * {nodes_per_degree}), -{max_row})",
        f"least(floor((latitude + {lat_delta}) * {nodes_per_degree}), {max_row})",
    )
    west_col = f"ceil((longitude - east_west) * {nodes_per_degree})"
    east_col = f"least(floor((longitude + east_west) * {nodes_per_degree}), {west_col} + {num_cols - 1})"
    distance = distance_km(
        "latitude",
        "longitude",
        f"node_row / {nodes_per_degree}",
        f"node_col / {nodes_per_degree}",
    )
    return (
        explode_range(grid_rows, "node_col", west_col, east_col)
        .withColumn("distance", distance)
        .filter(f"distance <= {radius_km}")
        .selectExpr(
            "location_id",
            "int(node_row) AS node_row",
            f"int(pmod(node_col + {num_cols // 2}, {num_cols}) - {num_cols // 2}) AS node_col",
            "1 / pow(greatest(distance, 1D), 2) AS weight",
        )
    )


def interpolate_to_grid(
    locations: DataFrame,
    weather: DataFrame,
    nodes_per_degree: int = 2,
    radius_km: float = 50,
) -> DataFrame:
    """Interpolate temperature and rain for each grid node and date with a weather record within ``radius_km``."""

    def weighted_mean(name: str) -> Column:
        mean = f"sum(weight * {name}) / sum(weight) FILTER (WHERE {name} IS NOT NULL)"
        # Clamp the mean so floating-point error cannot push it outside the input range.
        return F.expr(f"least(greatest({mean}, min({name})), max({name}))")

    measures = {"temperature_c": "avg_temperature_2m_24h", "rain_mm": "total_rain_24h"}
    return (
        nan_to_null(weather, measures.values())
        .join(
            compute_node_weights(locations, nodes_per_degree, radius_km), "location_id"
        )
        .groupBy("node_row", "node_col", "date")
        .agg(
            F.count("*").alias("locations"),
            *(weighted_mean(column).alias(name) for name, column in measures.items()),
        )
    )


def grid_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperature and rain onto a half-degree grid."""
    return interpolate_to_grid(
        *load_tables(spark, data_dir, "locations", "stored_weather")
    )
