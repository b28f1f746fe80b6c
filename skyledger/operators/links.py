"""Radius graph operations that avoid materialising every pair of neighbouring points."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, chord_km
from skyledger.operators.cubes import (
    bounding_box,
    containing_cube,
    neighbouring_cubes,
    max_box_distance,
    min_box_distance,
    iter_cube_sides,
)
from skyledger.operators.joins import lookup_join
from skyledger.workspace import pinned


def build_spanning_edges(
    points: DataFrame, node_col: str, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return sparse ``source``/``target`` edges with the same connected components as the full radius graph.

    Only points with equal ``keys`` are linked. Every point in a *cell* (a cube with a side of half the radius)
    links to the cell's minimum ``node_col``. Two cells need a single edge if any pair of their points is within
    the radius. If their representative points are not, both cells are subdivided recursively until such a pair
    is found or the bounding boxes are too far apart.
    """
    chord = chord_km(radius_km)
    sides = list(iter_cube_sides(2 * chord))
    boxes_in_range = min_box_distance("a.box", "b.box") <= chord

    def summarise_cubes(parent_side: float, side: float) -> DataFrame:
        representative = F.min(F.struct(F.col(node_col).alias("node"), *AXES)).alias(
            "first"
        )
        by_cube = points.groupBy(
            *keys,
            containing_cube(parent_side).alias("parent"),
            containing_cube(side).alias("cube"),
        )
        return by_cube.agg(bounding_box(), representative).select(
            *keys, "parent", F.struct("cube", "box", "first.*").alias("part")
        )

    def subdivide(pairs: DataFrame, endpoint: str, child_cubes: DataFrame) -> DataFrame:
        joined = lookup_join(
            pairs.withColumn("parent", F.col(f"{endpoint}.cube")),
            child_cubes,
            [*keys, "parent"],
        )
        return (
            joined.withColumn(endpoint, F.col("part"))
            .drop("parent", "part")
            .filter(boxes_in_range)
        )

    cells = pinned(summarise_cubes(*sides[:2]))
    members = points.select(
        *keys, F.col(node_col).alias("source"), containing_cube(sides[1]).alias("cube")
    )
    edges = lookup_join(
        members,
        cells.selectExpr(*keys, "part.cube", "part.node AS target"),
        [*keys, "cube"],
    )
    edges = edges.select("source", "target")

    probes = cells.selectExpr(*keys, "part AS a", "part.*").select(
        *keys, "a", F.explode(neighbouring_cubes(sides[0]))
    )
    pairs = lookup_join(
        probes.withColumnRenamed("col", "parent"), cells, [*keys, "parent"]
    ).filter("a.node < part.node")
    pairs = pairs.selectExpr(
        *keys, "a.node AS source", "part.node AS target", "a", "part AS b"
    ).filter(boxes_in_range)
    points_in_range = (
        F.expr(f"sqrt({' + '.join(f'pow(a.{axis} - b.{axis}, 2)' for axis in AXES)})")
        <= chord
    )
    for parent_side, side in pairwise([*sides[1:], 0]):
        pairs = pinned(pairs)
        new_edges = pairs.filter(points_in_range).select("source", "target").distinct()
        edges, pairs = edges.union(new_edges), lookup_join(
            pairs, new_edges, ["source", "target"], "left_anti"
        )
        if pairs.isEmpty():
            break
        child_cubes = summarise_cubes(parent_side, side)
        pairs = subdivide(subdivide(pairs, "a", child_cubes), "b", child_cubes)
    return edges


def count_neighbours(points: DataFrame, radius_km: float) -> DataFrame:
    """Return the number of neighbours within the radius of each ``location_id``, as ``links``.

    A cube fully inside the radius contributes its size, so only boundary cubes are subdivided. Sizes are
    summed level by level, retaining only a count and the current boundary cubes.
    """
    chord = chord_km(radius_km)
    frontier = points.select(
        "location_id", *AXES, neighbouring_cubes(2 * chord).alias("rim")
    )
    counts = points.selectExpr("location_id", "-1L AS links")
    is_contained = max_box_distance("box") <= chord
    for parent_side, side in pairwise(iter_cube_sides(2 * chord)):
        cubes = points.groupBy(
            containing_cube(parent_side).alias("parent"),
            containing_cube(side).alias("cube"),
        )
        cubes = cubes.agg(bounding_box(), F.count("*").alias("size"))
        frontier = pinned(
            lookup_join(
                frontier.select("location_id", *AXES, F.explode("rim").alias("parent")),
                cubes,
                ["parent"],
            )
            .filter(min_box_distance("box") <= chord)
            .groupBy("location_id", *AXES)
            .agg(
                F.sum(F.when(is_contained, F.col("size"))).alias("links"),
                F.collect_list(F.when(~is_contained, F.col("cube"))).alias("rim"),
            )
        )
        counts = counts.union(frontier.select("location_id", "links"))
        frontier = frontier.filter("size(rim) > 0")
        if frontier.isEmpty():
            break
    return counts.groupBy("location_id").agg(F.sum("links").alias("links"))
