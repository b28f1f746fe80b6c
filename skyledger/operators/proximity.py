"""Grid-based proximity search that avoids all-pairs joins in dense areas."""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, chord_km
from skyledger.operators.cubes import (
    bounding_box,
    containing_cube,
    neighbouring_cubes,
    max_box_distance,
    min_box_distance,
    with_cartesian_position,
)
from skyledger.operators.joins import BROADCAST_ROWS, lookup_join
from skyledger.workspace import pinned

# Side lengths of the nested grid cubes, as multiples of the radius. The first level only indexes the second,
# whose diagonal is shorter than the radius. The final level (0) holds exact positions.
_CELL_SIDES = (2, 1 / 2, 1 / 8, 1 / 32, 1 / 256, 0)


class Neighbourhoods(NamedTuple):
    """Fixed-radius neighbourhoods, represented as grid cells instead of location pairs.

    The cells of a location's neighbourhood are disjoint, and their members are exactly the locations
    within the radius, itself included. Members of one cell are all within the radius of each other.

    ``reach`` has ``location_id``, ``cell`` and the cell's ``size``; ``members`` has the first two.
    """

    reach: DataFrame
    members: DataFrame


def build_neighbourhoods(locations: DataFrame, radius_km: float) -> Neighbourhoods:
    """Find the grid cells that make up the neighbourhood of each location with coordinates.

    Cells fully inside the radius are kept, cells fully outside are dropped, and only boundary cells
    are subdivided. A cluster of any size inside the radius therefore takes only a few rows.
    """
    chord = chord_km(radius_km)
    sides = [chord * factor for factor in _CELL_SIDES]
    levels = (
        F.struct(
            containing_cube(parent_side).alias("parent"),
            containing_cube(side).alias("cube"),
        )
        for parent_side, side in pairwise(sides)
    )
    points = with_cartesian_position(locations).select("location_id", *AXES)
    indexed = points.select("*", F.inline(F.array(*levels)))
    cells = indexed.groupBy("parent", "cube").agg(
        F.count("*").alias("size"), bounding_box()
    )
    # Materialise so that the generated ids stay stable across consumers and retries.
    cells = pinned(cells.withColumn("cell", F.monotonically_increasing_id()))

    probes = points.withColumn("cube", F.explode(neighbouring_cubes(sides[0])))
    reach = probes.selectExpr("*", "true AS on_rim", "0L AS cell", "0L AS size")
    for side in sides[:-1]:
        reach = _split_boundary_cells(
            reach, cells.filter(F.col("parent.side") == side), chord
        )
    reach = pinned(reach.select("location_id", "cell", "size"))
    referenced_cells = cells.join(reach.select("cell").distinct(), "cell", "left_semi")
    return Neighbourhoods(
        reach,
        pinned(
            lookup_join(indexed, referenced_cells, ["cube"]).select(
                "location_id", "cell"
            )
        ),
    )


def _split_boundary_cells(
    reach: DataFrame, cells: DataFrame, chord: float
) -> DataFrame:
    """Replace each boundary cell with its children, dropping those fully outside the radius."""
    on_boundary = F.col("on_rim")
    return (
        reach.join(
            cells.selectExpr("struct(*) AS child"),
            F.expr("on_rim AND cube = child.parent"),
            "left",
        )
        .filter(
            ~on_boundary
            | (F.isnotnull("child") & (min_box_distance("child.box") <= chord))
        )
        .select(
            "location_id",
            *AXES,
            *(
                F.coalesce(f"child.{name}", name).alias(name)
                for name in ("cube", "cell", "size")
            ),
            (on_boundary & (max_box_distance("child.box") > chord)).alias("on_rim"),
        )
    )


def find_nearby_candidates(
    probes: DataFrame,
    points: DataFrame,
    axes: Sequence[str],
    sides: Sequence[float],
    crowd: int,
) -> DataFrame:
    """Join each probe to nearby points, using a smaller search radius in dense areas.

    ``sides`` are the cell sizes of several grids, finest first. A probe uses the finest grid in which
    its own cell holds at least ``crowd`` distinct locations, falling back to the coarsest, and is
    joined to the surrounding block of cells. That block covers every point within half a side; this
    radius is returned as ``searched``. The matched point is returned as the struct ``candidate``.

    Probes with a large radius are sparse, so each point matches a bounded number of them per grid.
    """
    sides_sql = ", ".join(f"{side}D" for side in sides)
    cell_keys = ["grid", *_index_columns(axes)]
    index_exprs = [
        f"floor({axis} / side) AS {index}"
        for axis, index in zip(axes, _index_columns(axes))
    ]

    def assign_grid_cells(df: DataFrame, struct_col: str) -> DataFrame:
        exploded = df.selectExpr(
            *axes,
            f"struct(*) AS {struct_col}",
            f"posexplode(array({sides_sql})) AS (grid, side)",
        )
        return exploded.selectExpr(struct_col, "grid", *index_exprs)

    indexed = assign_grid_cells(points, "candidate")
    # Estimate distinct locations with a 64-bit bitmap, which avoids a second shuffle and never overcounts.
    location_count = F.expr(
        "bit_count(bit_or(shiftleft(1L, hash(candidate.location_id) & 63))) AS locations"
    )
    dense_cells = (
        indexed.groupBy(*cell_keys).agg(location_count).filter(f"locations >= {crowd}")
    )
    probes_with_grid = (
        lookup_join(assign_grid_cells(probes, "probe"), dense_cells, cell_keys, "left")
        .groupBy("probe")
        .agg(
            F.expr(
                f"least(min(grid) FILTER (WHERE locations IS NOT NULL), {len(sides) - 1}) AS grid"
            )
        )
        .selectExpr("probe.*", "grid", f"array({sides_sql})[grid] / 2 AS searched")
    )
    return _join_by_grid(
        pinned(_explode_neighbouring_cells(probes_with_grid, axes, "(2 * searched)")),
        indexed,
        cell_keys,
    ).drop(*cell_keys)


def _join_by_grid(
    probes: DataFrame, points: DataFrame, cell_keys: list[str]
) -> DataFrame:
    """Join probes to points by cell, using a broadcast join for grids with few probes and a shuffle for the rest."""
    probe_counts = sorted(
        (count, grid) for grid, count in probes.groupBy("grid").count().collect()
    )
    num_broadcast = sum(
        total <= BROADCAST_ROWS
        for total in accumulate(count for count, _ in probe_counts)
    )
    grids = [grid for _, grid in probe_counts]
    use_broadcast = F.col("grid").isin(grids[:num_broadcast])
    use_shuffle = F.col("grid").isin(grids[num_broadcast:])
    broadcast_matches = points.filter(use_broadcast).join(
        F.broadcast(probes.filter(use_broadcast)), cell_keys
    )
    return broadcast_matches.unionByName(
        points.filter(use_shuffle).join(probes.filter(use_shuffle), cell_keys)
    )


def _index_columns(axes: Sequence[str]) -> list[str]:
    return [f"{axis}_index" for axis in axes]


def _explode_neighbouring_cells(
    df: DataFrame, axes: Sequence[str], side: str
) -> DataFrame:
    """Replicate each row for the two nearest cells along every axis."""
    for axis, index in zip(axes, _index_columns(axes)):
        lower_index = f"floor({axis} / {side} - 0.5D)"
        df = df.withColumn(
            index, F.expr(f"explode(array({lower_index}, {lower_index} + 1))")
        )
    return df
