"""Exact k-nearest-neighbour search at any location density, ordered by distance in whole metres and then by id."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, EARTH_RADIUS_KM, distance_km
from skyledger.operators.cubes import (
    bounding_box,
    containing_cube,
    neighbouring_cubes,
    min_box_distance,
    iter_cube_sides,
)
from skyledger.operators.joins import lookup_join
from skyledger.operators.revisions import top_n_per_key
from skyledger.workspace import pinned

# Exceeds the rounding error between distances computed from latitude/longitude and from Cartesian positions.
_TOLERANCE_KM = 1e-9


def with_nearest_neighbours(
    points: DataFrame, k: int, radius_km: float, listed: int = 128
) -> DataFrame:
    """Add ``nearest``: up to ``k`` other locations within the radius, each with ``distance_km`` and ``other``.

    ``points`` must have positions. Each cube stores its ``listed`` lowest-id members. A location scans the lists
    of nearby cubes and descends into a cube's children only while the remaining members could outrank its k-th
    neighbour, by being closer or by tying with a lower id. It therefore scans only a few lists per level, even
    in a dense cluster.
    """
    # Among locations at the same position, only the k + 1 lowest ids can win a tie.
    eligible = top_n_per_key(points, AXES, ["location_id"], k + 1, "seat").drop("seat")
    nearest_type = f"array<struct<metres: long, id: long, distance_km: double, other: {points.schema.simpleString()}>>"
    frontier = points.withColumns(
        {
            "nearest": F.array().cast(nearest_type),
            "open": neighbouring_cubes(2 * radius_km),
        }
    )
    sides = list(iter_cube_sides(2 * radius_km))
    completed = frontier.filter("false")

    def lower_bound(box_col: str, min_id_col: str) -> Column:
        half_chord = F.least(
            min_box_distance(box_col) / (2 * EARTH_RADIUS_KM), F.lit(1.0)
        )
        km = 2 * EARTH_RADIUS_KM * F.asin(half_chord) - _TOLERANCE_KM
        return F.when(
            km <= radius_km, F.struct(_to_metres(km), F.col(min_id_col).alias("id"))
        )

    def can_improve_top_k(bound: Column) -> Column:
        kth_nearest = F.get("nearest", k - 1)
        return bound["id"].isNotNull() & (
            kth_nearest.isNull()
            | (bound < kth_nearest.dropFields("distance_km", "other"))
        )

    for parent_side, side in pairwise([sides[0], *sides]):
        cubes = _summarise_cubes(eligible, parent_side, side, max(listed, k + 1))
        probes = frontier.withColumn("parent", F.explode("open"))
        matches = lookup_join(probes, cubes, ["parent"]).filter(
            can_improve_top_k(lower_bound("box", "first_id"))
        )
        candidates = F.flatten(
            F.collect_list(
                _top_k_distinct(
                    F.concat("nearest", _members_within_radius(radius_km)), k
                )
            )
        )
        remaining_bounds = F.collect_list(
            F.struct("cube", lower_bound("box", "next_id").alias("bound"))
        )
        # Add a row without members so that locations with no matching cube keep their current neighbours.
        matches = matches.unionByName(frontier, allowMissingColumns=True)
        frontier = matches.groupBy(*points.columns).agg(
            _top_k_distinct(candidates, k).alias("nearest"),
            remaining_bounds.alias("open"),
        )
        frontier = pinned(
            frontier.withColumn(
                "open",
                F.filter("open", lambda entry: can_improve_top_k(entry.bound))["cube"],
            )
        )
        completed = completed.union(frontier.filter("size(open) = 0"))
        frontier = frontier.filter("size(open) > 0")
        if frontier.isEmpty():
            break
    return completed.drop("open")


def _summarise_cubes(
    points: DataFrame, parent_side: float, side: float, max_members: int
) -> DataFrame:
    """Return each cube's ``box``, lowest-id ``members``, minimum id and minimum id not included in ``members``."""
    indexed = points.withColumns(
        {
            "other": F.struct("*"),
            "parent": containing_cube(parent_side),
            "cube": containing_cube(side),
        }
    )
    member_lists = top_n_per_key(
        indexed, ["parent", "cube"], ["location_id"], max_members + 1, "place"
    ).groupBy("parent", "cube")
    member_lists = member_lists.agg(
        F.expr(f"collect_list(if(place <= {max_members}, other, NULL)) AS members"),
        F.expr("min(location_id) AS first_id"),
        F.expr(f"min(if(place > {max_members}, location_id, NULL)) AS next_id"),
    )
    return member_lists.join(
        indexed.groupBy("parent", "cube").agg(bounding_box()), ["parent", "cube"]
    )


def _members_within_radius(radius_km: float) -> Column:
    """Return the ``members`` within the radius as ``nearest`` entries, excluding the location itself."""

    def to_candidate(other: Column) -> Column:
        km = distance_km("latitude", "longitude", other["latitude"], other["longitude"])
        return F.struct(
            other["location_id"].alias("id"),
            km.alias("distance_km"),
            other.alias("other"),
        )

    def is_neighbour(candidate: Column) -> Column:
        return (candidate["id"] != F.col("location_id")) & (
            candidate["distance_km"] <= radius_km
        )

    def add_sort_key(candidate: Column) -> Column:
        return F.struct(
            _to_metres(candidate["distance_km"]),
            *(candidate[n].alias(n) for n in ("id", "distance_km", "other")),
        )

    return F.transform(
        F.filter(
            F.transform(F.coalesce("members", F.array()), to_candidate), is_neighbour
        ),
        add_sort_key,
    )


def _to_metres(km: Column) -> Column:
    return F.floor(km * 1000 + 0.5).alias("metres")


def _top_k_distinct(entries: Column, k: int) -> Column:
    """Return the ``k`` smallest distinct entries. Duplicates arise when a cube and its child list the same location."""

    def deduplicate_and_limit(sorted_entries: Column) -> Column:
        distinct = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["id"].eqNullSafe(
                F.get(sorted_entries, i - 1)["id"]
            ),
        )
        return F.slice(distinct, 1, k)

    return F.transform(F.array(F.sort_array(entries)), deduplicate_and_limit)[0]
