"""A running total clamped between 0 and a capacity.

Each step depends on the previous one, but any sequence of steps composes into a single
``clamp(level + shift, low, high)``, which allows a parallel prefix scan. Blocks of days are reduced to
those three numbers in parallel, the short list of blocks is scanned sequentially, and each block is
then replayed from its opening level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_opening_level(
    days: DataFrame,
    keys: Sequence[str],
    delta: str,
    initial: float,
    capacity: float,
    block_days: int = 128,
) -> DataFrame:
    """Add ``opening``: the level before the row's ``delta``. ``days`` must have one row per key and ``date``."""
    value_cols = [name for name in days.columns if name not in (*keys, "date")]
    step_sql = f"struct(date, {delta} AS shift, 0D AS low, {capacity}D AS high, {', '.join(value_cols)})"
    blocks = (
        days.withColumn("block", F.expr(f"floor(unix_date(date) / {block_days})"))
        .filter("block IS NOT NULL")
        .groupBy(*keys, "block")
        .agg(F.expr(f"sort_array(collect_list({step_sql})) AS steps"))
    )
    block_step_sql = f"""struct(
        block,
        aggregate(steps, 0D, (total, step) -> total + step.shift) AS shift,
        aggregate(steps, 0D, (level, step) -> {_next_level_sql("level")}) AS low,
        aggregate(steps, {capacity}D, (level, step) -> {_next_level_sql("level")}) AS high)"""
    series = blocks.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list({block_step_sql})) AS steps")
    )
    opening_levels = _explode_step_levels(series, keys, f"{initial}D").select(
        *keys, "block", "opening"
    )
    return _explode_step_levels(
        blocks.join(opening_levels, [*keys, "block"]), keys, "opening"
    ).select(*days.columns, "opening")


def _next_level_sql(level: str) -> str:
    return f"least(greatest({level} + step.shift, step.low), step.high)"


def _explode_step_levels(
    df: DataFrame, keys: Sequence[str], initial_level: str
) -> DataFrame:
    """Explode ``steps`` into one row per step, with its opening level."""
    merge_sql = f"(levels, step) -> array_append(levels, {_next_level_sql('element_at(levels, -1)')})"
    levels_sql = (
        f"slice(aggregate(steps, array({initial_level}), {merge_sql}), 1, size(steps))"
    )
    exploded = df.selectExpr(
        *keys, f"inline(arrays_zip(steps, {levels_sql})) AS (step, opening)"
    )
    return exploded.select(*keys, "step.*", "opening")
