"""Exact median of the values in each location's neighbourhood.

Locations with identical neighbourhoods form a *zone*, which is computed once. For each zone and date,
the three middle values are enough to derive every member's leave-one-out median. Small
neighbourhoods collect and sort their values. Large ones merge per-cell histograms and progressively
refine only the bins that contain the middle ranks, so their values are never collected into an
array.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.proximity import Neighbourhoods
from skyledger.workspace import pinned

_MIDDLE_OFFSETS = range(3)
# Nested bins, coarsest first: all values, whole units, 64ths of a unit, and exact values.
_BINS = ("0D", "double(floor(own))", "double(floor(own * 64))", "own")


def with_neighbour_median(
    days: DataFrame, value: str, circles: Neighbourhoods, listed: int = 64
) -> DataFrame:
    """Add the number of ``neighbours`` that have a row on the same date, and their ``neighbour_median``.

    ``days`` must have one numeric ``value`` per location and date. Rows without neighbours are dropped.
    Neighbourhoods of up to ``listed`` locations collect their values into an array; this threshold bounds
    memory use and does not affect the result.
    """
    zones, location_zones = _build_zones(circles.reach)
    daily_values = days.withColumns(
        {"month": F.trunc("date", "month"), "own": F.col(value)}
    )
    zone_values = daily_values.join(location_zones, "location_id")
    zone_months = zone_values.select("zone", "month", "population").distinct()
    is_small = F.col("population") <= listed

    def get_cell_values(selected_zones: DataFrame) -> DataFrame:
        cells = selected_zones.select(F.explode("cells").alias("cell")).distinct()
        members = lookup_join(circles.members, cells, ["cell"], "left_semi")
        return daily_values.join(members, "location_id").select(
            "cell", "month", "date", "own"
        )

    small_zones = zones.filter(is_small)
    large_zones = zones.filter(~is_small)
    middle_values = _middle_values_from_lists(
        zone_months.filter(is_small), small_zones, get_cell_values(small_zones)
    )
    middle_values = middle_values.unionByName(
        _compute_middle_values(
            zone_months.filter(~is_small),
            large_zones,
            pinned(get_cell_values(large_zones)),
        )
    )

    # Excluding a row's own value shifts every subsequent value down by one rank.
    lower, upper = (
        f"if(middle_{offset} < own, middle_{offset}, middle_{offset + 1})"
        for offset in (0, 1)
    )
    median = (
        f"if(neighbours % 2 = 1, {lower}, ({lower} + {upper}) / 2) AS neighbour_median"
    )
    with_neighbours = lookup_join(
        zone_values, middle_values.filter("neighbours > 0"), ["zone", "date"]
    )
    return with_neighbours.selectExpr(*days.columns, "neighbours", median)


def _build_zones(reach: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each zone's ``cells`` and ``population``, and the location-to-zone mapping.

    A zone is identified by its minimum location id.
    """
    location_cells = pinned(
        reach.groupBy("location_id")
        .agg(
            F.expr("sort_array(collect_list(cell)) AS cells"),
            F.sum("size").alias("population"),
        )
        .withColumn("circle", F.expr("unhex(sha2(to_json(cells), 224))"))
    )
    distinct_zones = location_cells.groupBy("circle", "population").agg(
        F.min("location_id").alias("zone"), F.first("cells").alias("cells")
    )
    zones = pinned(distinct_zones)
    location_zones = lookup_join(
        location_cells, zones.select("circle", "zone"), ["circle"]
    )
    return zones.drop("circle"), location_zones.select(
        "location_id", "zone", "population"
    )


def _middle_values_from_lists(
    zone_months: DataFrame, zones: DataFrame, cell_values: DataFrame
) -> DataFrame:
    """Compute the result of ``_compute_middle_values`` in one pass, for zones whose daily values fit in an array."""
    zone_cells = lookup_join(zone_months, zones, ["zone"]).select(
        "zone", "month", F.explode("cells").alias("cell")
    )
    # Adding zero normalises -0.0 to 0.0, matching the histogram path.
    sorted_values = F.expr("sort_array(collect_list(own + 0D)) AS ranked")
    collected = (
        lookup_join(zone_cells, cell_values, ["cell", "month"])
        .groupBy("zone", "date")
        .agg(sorted_values)
    )
    middle_exprs = (
        f"get(ranked, size(ranked) DIV 2 + {offset} - 1) AS middle_{offset}"
        for offset in _MIDDLE_OFFSETS
    )
    return collected.selectExpr(
        "zone", "date", "size(ranked) - 1L AS neighbours", *middle_exprs
    )


def _compute_middle_values(
    zone_months: DataFrame, zones: DataFrame, cell_values: DataFrame
) -> DataFrame:
    """Return the middle values and neighbour count (value count minus one) per zone and date in the given months."""
    candidate_bins = zone_months.selectExpr(
        "zone", "month", "0D AS outer_bin", "0L AS below", "bigint(NULL) AS total"
    )
    outer_bin_window = Window.partitionBy("zone", "date", "outer_bin")
    rank_columns = {
        "upto": F.col("below") + F.sum("count").over(outer_bin_window.orderBy("bin")),
        "total": F.coalesce("total", F.sum("count").over(outer_bin_window)),
    }
    for outer_bin, inner_bin in pairwise(_BINS):
        bin_exprs = F.expr(f"{outer_bin} AS outer_bin"), F.expr(f"{inner_bin} AS bin")
        histograms = cell_values.groupBy("cell", "month", "date", *bin_exprs).count()
        zone_cells = lookup_join(candidate_bins, zones, ["zone"]).select(
            *candidate_bins.columns, F.explode("cells").alias("cell")
        )
        candidate_bins = (
            lookup_join(
                zone_cells,
                histograms,
                [name for name in zone_cells.columns if name in histograms.columns],
            )
            .groupBy("zone", "date", "outer_bin", "below", "total", "bin")
            .agg(F.sum("count").alias("count"))
            .withColumns(rank_columns)
            .filter(
                f"upto >= total DIV 2 AND upto - count < total DIV 2 + {_MIDDLE_OFFSETS[-1]}"
            )
            .selectExpr(
                "zone",
                "date",
                "bin AS outer_bin",
                "upto - count AS below",
                "total",
                "upto",
            )
        )
    middle_exprs = (
        F.expr(
            f"min(if(upto >= total DIV 2 + {offset}, outer_bin, NULL)) AS middle_{offset}"
        )
        for offset in _MIDDLE_OFFSETS
    )
    return candidate_bins.groupBy("zone", "date").agg(
        F.expr("max(total) - 1 AS neighbours"), *middle_exprs
    )
