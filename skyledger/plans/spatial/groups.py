"""Spatial clustering of locations and wet days using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import null_if_nan
from skyledger.operators.components import label_components
from skyledger.operators.cubes import with_cartesian_position
from skyledger.operators.joins import lookup_join
from skyledger.operators.links import count_neighbours, build_spanning_edges
from skyledger.schema import DAY_KEY
from skyledger.sources.tables import load, load_tables
from skyledger.workspace import pinned


def group_nearby_locations(locations: DataFrame, radius_km: float = 5) -> DataFrame:
    """Group locations connected by edges of at most ``radius_km``, using the minimum location id as the group id."""
    points = with_cartesian_position(locations)
    nodes = (
        locations.select("location_id")
        .join(count_neighbours(points, radius_km), "location_id", "left")
        .fillna(0)
    )
    labelled = label_components(
        nodes, "location_id", build_spanning_edges(points, "location_id", radius_km)
    )
    groups = labelled.groupBy("component").agg(
        F.expr("min(location_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return lookup_join(labelled, groups, ["component"]).select(
        "location_id", "group_id", "group_size", "links"
    )


def shared_fetch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of locations that are close enough to share fetches."""
    return group_nearby_locations(load(spark, data_dir, "locations"))


def cluster_wet_days(
    locations: DataFrame,
    weather: DataFrame,
    radius_km: float = 30,
    min_rain_mm: float = 1,
) -> DataFrame:
    """Cluster wet days that are consecutive at one location, or share a date within ``radius_km``."""
    wet_days = weather.select(
        *DAY_KEY, null_if_nan("total_rain_24h").alias("rain")
    ).filter(f"rain >= {min_rain_mm}")
    # Materialize the generated ids so they stay stable across downstream reads and retries.
    nodes = pinned(wet_days.withColumn("source", F.monotonically_increasing_id()))
    spatial_edges = build_spanning_edges(
        nodes.join(with_cartesian_position(locations), "location_id"),
        "source",
        radius_km,
        ["date"],
    )
    temporal_edges = nodes.join(
        nodes.selectExpr("location_id", "date - 1 AS date", "source AS target"),
        list(DAY_KEY),
    )
    edges = spatial_edges.union(temporal_edges.select("source", "target"))
    return (
        label_components(nodes, "source", edges)
        .groupBy("component")
        .agg(
            F.expr("min(date) AS start_date"),
            F.expr("min(struct(date, location_id)).location_id AS first_location_id"),
            F.expr("max(date) AS end_date"),
            F.expr("count(*) AS wet_days"),
            F.expr("count(DISTINCT location_id) AS locations"),
            F.expr("sum(rain) AS total_mm"),
            F.expr("max(rain) AS peak_mm"),
        )
        .drop("component")
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extent and rainfall of rain systems spanning nearby locations and consecutive dates."""
    return cluster_wet_days(
        *load_tables(spark, data_dir, "locations", "stored_weather")
    )
