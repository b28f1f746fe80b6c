"""Order-dependent work on time series, without ever putting a whole series into one task.

Every operator cuts a series into blocks of time, works inside the blocks in parallel and then mends
the seams from a few rows per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import DAY


def assign_overlapping_blocks(
    rows: DataFrame, position: str, width: int, behind: int, ahead: int
) -> DataFrame:
    """Assign rows to a ``block``, and copy them into the blocks that can see them.

    A window over a block may then look ``behind`` and ``ahead`` as if the series were uncut. Keep
    only the rows marked ``is_home`` afterwards.
    """
    blocks = f"sequence(floor(({position} - {ahead}) / {width}), floor(({position} + {behind}) / {width}))"
    copies = rows.withColumn("block", F.explode(F.expr(blocks)))
    return copies.withColumn("is_home", F.expr(f"block = floor({position} / {width})"))


def with_adjacent_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add each row's ``position`` in its series, from 1, and the ``previous`` and ``following`` row.

    ``order`` must be unique within a series, and ``block`` must never fall along it.
    """
    others = [name for name in rows.columns if name not in (*keys, *order)]
    # Packed and filtered like this, the rows look the same to both sides of the join, which then share one shuffle.
    packed = rows.select(
        *keys, block.alias("block"), F.struct(*order, *others).alias("entry")
    )
    blocked = packed.filter("block IS NOT NULL").repartition(*keys, "block")

    inside = Window.partitionBy(*keys, "block").orderBy(
        *(f"entry.{name}" for name in order)
    )
    local = blocked.withColumns(
        {
            "position": F.row_number().over(inside),
            "previous": F.lag("entry").over(inside),
            "following": F.lead("entry").over(inside),
        }
    )
    across = Window.partitionBy(*keys).orderBy("block")
    ends = blocked.groupBy(*keys, "block").agg(
        F.expr("min(entry) AS head"),
        F.expr("max(entry) AS tail"),
        F.expr("count(*) AS size"),
    )
    seams = ends.select(
        *keys,
        "block",
        (F.sum("size").over(across) - F.col("size")).alias("rows_before"),
        F.lag("tail").over(across).alias("before"),
        F.lead("head").over(across).alias("after"),
    )
    return local.join(seams, [*keys, "block"]).selectExpr(
        *keys,
        "entry.*",
        "rows_before + position AS position",
        "coalesce(previous, before) AS previous",
        "coalesce(following, after) AS following",
    )


def find_run_segments(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    width: int,
    continues: str,
    aggregates: Sequence[Column],
    compared: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Find the runs of a series, as one aggregated piece for each block that a run passes through.

    ``continues`` is SQL that says whether a row extends the run. It sees the ``previous`` and the
    ``current`` row, each with the numeric ``position`` and the ``compared`` columns. Pieces that
    cannot belong to a run of ``min_rows`` are dropped early.

    Group the result by the keys and ``run_start`` to finish the aggregates. Each piece also has
    ``piece_end``, ``piece_rows`` and, if it opens a run, ``previous_end``: where the run before ended.
    """
    breaks = F.expr(f"NOT coalesce({continues}, false)")
    inside = Window.partitionBy(*keys, "block").orderBy(position)
    pieces = (
        rows.withColumns(
            {
                "block": F.expr(f"floor({position} / {width})"),
                "current": F.struct(position, *compared),
            }
        )
        .withColumn("previous", F.lag("current").over(inside))
        .withColumns(
            {
                "piece": F.count_if(breaks).over(inside),
                "opens": breaks,
                "closes": F.lead(breaks).over(inside),
            }
        )
        .withColumn("at_seam", F.expr("piece = 1 OR closes IS NULL"))
        .filter("true" if min_rows == 1 else "at_seam OR NOT (opens AND closes)")
        .groupBy(*keys, "block", "piece")
        .agg(
            F.expr("min(current) AS current"),
            F.expr("max(current) AS tail"),
            F.expr("count(*) AS piece_rows"),
            F.expr(f"min_by(previous.{position}, {position}) AS previous_end"),
            F.expr("any(at_seam) AS at_seam"),
            *aggregates,
        )
        .filter(f"at_seam OR piece_rows >= {min_rows}")
    )
    # Only a block's first and last piece meet those of other blocks; the rest stay with their block.
    across = Window.partitionBy(*keys, "lane").orderBy(f"current.{position}")
    return (
        pieces.withColumn("lane", F.expr("if(at_seam, NULL, block)"))
        .withColumn("previous", F.lag("tail").over(across))
        .withColumn("opens", F.expr("piece > 1") | breaks)
        .withColumns(
            {
                "run_start": F.expr(f"max(if(opens, current.{position}, NULL))").over(
                    across
                ),
                "piece_end": F.col(f"tail.{position}"),
                "previous_end": F.expr(
                    f"if(opens, coalesce(previous_end, previous.{position}), NULL)"
                ),
            }
        )
        .drop(
            "block", "piece", "lane", "at_seam", "opens", "previous", "current", "tail"
        )
    )


def merge_date_ranges(
    ranges: DataFrame, keys: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Merge date ranges (``range_start`` to ``range_end``) that overlap or adjoin, adding up ``totals``."""
    merged = [
        F.expr("max(range_end) AS range_end"),
        *(F.expr(f"sum({name}) AS {name}") for name in totals),
    ]

    def sweep(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
        by_start = Window.partitionBy(*groups).orderBy("range_start")
        return (
            rows.withColumn(
                "covered",
                F.max("range_end").over(
                    by_start.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .withColumn(
                "stretch",
                F.expr("count_if(datediff(range_start, covered) > 1)").over(by_start),
            )
            .groupBy(*groups, "stretch")
            .agg(F.expr("min(range_start) AS range_start"), *merged)
            .select(*keys, "range_start", "range_end", *totals)
        )

    per_start = ranges.groupBy(*keys, "range_start").agg(*merged)
    return sweep(
        sweep(per_start.withColumn("block", F.year("range_start")), [*keys, "block"]),
        keys,
    )


def filter_within_ranges(
    days: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The days whose ``date`` lies in any range of their key, both ends included.

    Ranges are merged and listed under each year they touch, so a day meets few of them however
    many there were.
    """
    years = F.explode(F.expr("sequence(year(range_start), year(range_end))"))
    listed = merge_date_ranges(ranges, keys).withColumn("year", years)
    paired = days.withColumn("year", F.year("date")).join(listed, [*keys, "year"])
    return paired.filter("date >= range_start AND date <= range_end").select(
        *days.columns
    )


def join_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], first: str, last: str
) -> DataFrame:
    """Pair each point with the intervals of its key that hold its ``time``, both ends included.

    An interval is listed under every UTC day it touches, so a point meets only those of its own day.
    """
    days = F.expr(f"sequence(floor({first} / {DAY}), floor({last} / {DAY}))")
    listed = intervals.filter(f"{first} <= {last}").withColumn("day", F.explode(days))
    paired = points.withColumn("day", F.expr(f"floor(time / {DAY})")).join(
        listed, [*keys, "day"]
    )
    return paired.filter(f"time >= {first} AND time <= {last}").drop("day")


def explode_range(
    rows: DataFrame, name: str, first: str, last: str, chunk: int = 4096
) -> DataFrame:
    """Repeat each row for every whole number from ``first`` to ``last``, a chunk at a time."""
    starts = F.expr(f"sequence({first}, {last}, {chunk})")
    chunks = rows.filter(f"{first} <= {last}").withColumn(
        "chunk_start", F.explode(starts)
    )
    numbers = F.expr(f"sequence(chunk_start, least(chunk_start + {chunk - 1}, {last}))")
    return chunks.withColumn(name, F.explode(numbers)).drop("chunk_start")
