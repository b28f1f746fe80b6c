"""Hierarchical cube grids over Cartesian positions, and distances between bounding boxes.

The spatial operators traverse these grids from coarse to fine. When a bounding box determines the result
for all of its points, it is not subdivided, which avoids pairwise comparisons in dense regions.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, cartesian_coordinates, has_valid_coordinates

_MIN_SIDE_KM = 1e-9


def with_cartesian_position(locations: DataFrame) -> DataFrame:
    """Keep locations with valid coordinates and add their Cartesian position as ``x``, ``y`` and ``z``."""
    return locations.filter(has_valid_coordinates()).withColumns(
        cartesian_coordinates()
    )


def iter_cube_sides(side: float) -> Iterator[float]:
    """Yield side lengths, each a quarter of the previous one, ending with 0, where a cube is a single point."""
    while side > _MIN_SIDE_KM:
        yield side
        side /= 4
    yield 0


def containing_cube(side: float) -> Column:
    """Return the key of the cube with the given side length that contains the row's position."""
    return _cube_key(
        side, [f"floor({axis} / {side}D)" if side else axis for axis in AXES]
    )


def neighbouring_cubes(side: float) -> Column:
    """Return the eight cubes nearest to the row's position, which cover all points within ``side / 2`` of it."""
    corners = (
        [
            f"floor({axis} / {side}D - 0.5D) + {n >> bit & 1}"
            for bit, axis in enumerate(AXES)
        ]
        for n in range(8)
    )
    return F.array(*(_cube_key(side, corner) for corner in corners))


def bounding_box() -> Column:
    """Aggregate the rows' positions into an axis-aligned bounding box named ``box``."""
    return F.expr(
        f"struct({', '.join(f'min({a}) AS low_{a}, max({a}) AS high_{a}' for a in AXES)}) AS box"
    )


def min_box_distance(box: str, other: str | None = None) -> Column:
    """Return the minimum Euclidean distance from ``box`` to the ``other`` box, or to the row's position if omitted."""
    return _euclidean_norm(
        f"greatest({box}.low_{a} - {high}, {low} - {box}.high_{a}, 0D)"
        for a, low, high in _axis_bounds(other)
    )


def max_box_distance(box: str, other: str | None = None) -> Column:
    """Return the maximum Euclidean distance from ``box`` to the ``other`` box, or to the row's position if omitted."""
    return _euclidean_norm(
        f"greatest({high} - {box}.low_{a}, {box}.high_{a} - {low})"
        for a, low, high in _axis_bounds(other)
    )


def _cube_key(side: float, indexes: list[str]) -> Column:
    fields = ", ".join(
        f"double({index}) AS {axis}" for axis, index in zip(AXES, indexes)
    )
    return F.expr(f"struct({side}D AS side, {fields})")


def _axis_bounds(box: str | None) -> list[tuple[str, str, str]]:
    return [
        (axis, f"{box}.low_{axis}", f"{box}.high_{axis}") if box else (axis, axis, axis)
        for axis in AXES
    ]


def _euclidean_norm(components: Iterator[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )
