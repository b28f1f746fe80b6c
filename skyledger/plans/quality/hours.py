"""Data quality checks for the hourly series: out-of-range values, spikes, stuck sensors and gaps.

The DataFrame transformations expect the latest revision of each hour, one row per location and time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null, null_if_nan
from skyledger.functions.times import DAY, HOUR
from skyledger.functions.units import metric_column
from skyledger.operators.revisions import VERSION_KEY, current_hours
from skyledger.operators.timeline import (
    explode_range,
    find_run_segments,
    with_adjacent_rows,
    assign_overlapping_blocks,
)
from skyledger.schema import HOUR_KEY, HOURLY_VARIABLES
from skyledger.sinks.table import KeyedTable, hour_table
from skyledger.sources.tables import SCHEMAS, load, load_tables
from skyledger.workspace import new_workspace_path

BLOCK_SECONDS = 32 * DAY
VIOLATION_SCHEMA = (
    "location_id bigint, time bigint, variable_name string, fetch_id bigint, raw_value double, side string, "
    "limit_value double"
)

Limits = dict[str, tuple[float | None, float | None]]


def read_limits(variable_limits: DataFrame) -> Limits:
    """Return the valid range of each hourly variable. Collects at most 18 rows to the driver."""
    hourly_limits = variable_limits.filter(
        F.col("variable_name").isin(*HOURLY_VARIABLES)
    ).dropDuplicates(["variable_name"])
    bounds_by_name = {
        row.variable_name: (row.min_valid, row.max_valid)
        for row in nan_to_null(hourly_limits).collect()
    }
    return {name: bounds_by_name.get(name, (None, None)) for name in HOURLY_VARIABLES}


def find_limit_violations(hours: DataFrame, limits: Limits) -> DataFrame:
    """Return one row per out-of-range value. Limits are inclusive and missing values are ignored."""
    checks = ", ".join(_violation_sql(name, *bounds) for name, bounds in limits.items())
    check_results = nan_to_null(hours).selectExpr(
        *HOUR_KEY, "fetch_id", f"explode(array({checks})) AS offence"
    )
    return check_results.filter("offence IS NOT NULL").select(
        *HOUR_KEY, "fetch_id", "offence.*"
    )


def nullify_invalid_values(hours: DataFrame, limits: Limits) -> DataFrame:
    """Replace NaN and out-of-range values with NULL, keeping all rows."""
    return nan_to_null(hours).withColumns(
        {
            name: F.expr(
                f"if({name} < {_limit_sql(low)} OR {name} > {_limit_sql(high)}, NULL, {name})"
            )
            for name, (low, high) in limits.items()
        }
    )


def open_limit_tables(spark: SparkSession, path: str) -> tuple[KeyedTable, KeyedTable]:
    """Open the tables of quarantined values and cleaned hourly readings under ``path``."""
    return (
        hour_table(
            spark, f"{path}/quarantine", VIOLATION_SCHEMA, [*HOUR_KEY, "variable_name"]
        ),
        hour_table(spark, f"{path}/cleaned", SCHEMAS["hourly_readings"]),
    )


def limit_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write limit violations and cleaned hourly readings to ``output``, and return the violations."""
    readings, variable_limits = load_tables(
        spark, data_dir, "hourly_readings", "variable_limits"
    )
    limits = read_limits(variable_limits)
    quarantine, cleaned = open_limit_tables(
        spark, output or new_workspace_path(spark, "limits")
    )
    hours = current_hours(readings)
    # Violations are rare. Detecting them in the raw rows means only the keys of the latest revisions are needed.
    quarantine.replace(
        find_limit_violations(readings, limits)
        .distinct()
        .join(hours, list(VERSION_KEY), "left_semi")
    )
    cleaned.replace(nullify_invalid_values(hours, limits))
    return quarantine.read()


def detect_spikes(
    hours: DataFrame,
    radius_seconds: int = 3 * HOUR,
    min_readings: int = 4,
    threshold_f: float = 10,
) -> DataFrame:
    """Find temperatures more than ``threshold_f`` from the rolling median over ``radius_seconds`` on either side."""
    readings = hours.select(
        *HOUR_KEY, null_if_nan("temperature_2m").alias("temperature_f")
    ).dropna()
    window = (
        Window.partitionBy("location_id", "block")
        .orderBy("time")
        .rangeBetween(-radius_seconds, radius_seconds)
    )
    return (
        assign_overlapping_blocks(
            readings, "time", BLOCK_SECONDS, radius_seconds, radius_seconds
        )
        .withColumn(
            "nearby", F.sort_array(F.collect_list("temperature_f").over(window))
        )
        .filter(f"is_home AND size(nearby) >= {min_readings}")
        .withColumn(
            "median_f",
            F.expr(
                "(nearby[int((size(nearby) - 1) / 2)] + nearby[int(size(nearby) / 2)]) / 2"
            ),
        )
        .withColumn("deviation_f", F.expr("temperature_f - median_f"))
        .selectExpr(
            *readings.columns, "median_f", "deviation_f", "size(nearby) AS readings"
        )
        .filter(
            f"abs(deviation_f) > {threshold_f} AND round(abs(deviation_f), 2) > {threshold_f}"
        )
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report individual hours whose temperature deviates sharply from the surrounding hours."""
    return detect_spikes(current_hours(load(spark, data_dir, "hourly_readings")))


def detect_stuck_runs(hours: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with identical temperatures."""
    segments = find_run_segments(
        hours.select(
            *HOUR_KEY, "fetch_id", null_if_nan("temperature_2m").alias("temperature_f")
        ),
        ["location_id"],
        "time",
        BLOCK_SECONDS,
        continues=f"current.time - previous.time = {HOUR} AND current.temperature_f = previous.temperature_f",
        aggregates=[
            F.expr("max(temperature_f) AS temperature_f"),
            F.expr("collect_set(fetch_id) AS fetch_ids"),
        ],
        compared=["temperature_f"],
        min_rows=min_hours,
    )
    return (
        segments.filter("temperature_f IS NOT NULL")
        .selectExpr("*", "posexplode(fetch_ids) AS (slot, fetch_id)")
        .groupBy("location_id", F.col("run_start").alias("start_time"))
        .agg(
            F.expr("max(piece_end) AS end_time"),
            F.expr("sum(if(slot = 0, piece_rows, 0)) AS hours"),
            F.expr("max(temperature_f) AS temperature_f"),
            F.expr("count(DISTINCT fetch_id) AS fetches"),
        )
        .filter(f"hours >= {min_hours}")
    )


def stuck_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs where the feed repeats the same temperature for six hours or more."""
    return detect_stuck_runs(current_hours(load(spark, data_dir, "hourly_readings")))


def resample_temperatures(
    hours: DataFrame, max_gap_seconds: int = 6 * HOUR
) -> DataFrame:
    """Resample temperatures to whole UTC hours between each location's first and last reading.

    Interpolates linearly between readings at most ``max_gap_seconds`` apart, which also aligns time zones
    with half-hour offsets to the grid. Hours in longer gaps get a NULL temperature.
    """
    readings = hours.select(
        "location_id",
        F.col("time").alias("read_at"),
        metric_column("temperature_2m").alias("value"),
    )
    adjacent = with_adjacent_rows(
        readings.dropna(),
        ["location_id"],
        ["read_at"],
        F.expr(f"floor(read_at / {BLOCK_SECONDS})"),
    )
    # Each reading generates the grid hours from its own time (inclusive) to the next reading's (exclusive).
    first_hour = f"ceil(read_at / {HOUR})"
    last_hour = f"floor(coalesce(following.read_at - 1, read_at) / {HOUR})"
    origin = F.expr(f"""
        CASE WHEN time = read_at THEN 'read'
             WHEN following.read_at - read_at <= {max_gap_seconds} THEN 'interpolated'
             ELSE 'gap' END""")
    interp_sql = "value + (following.value - value) * (time - read_at) / (following.read_at - read_at)"
    return (
        explode_range(adjacent, "grid_hour", first_hour, last_hour)
        .withColumn("time", F.col("grid_hour") * HOUR)
        .withColumn("origin", origin)
        .withColumn(
            "temperature_c",
            F.expr(
                f"CASE origin WHEN 'read' THEN value WHEN 'interpolated' THEN {interp_sql} END"
            ),
        )
        .select(*HOUR_KEY, "temperature_c", "origin")
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's temperature to a regular hourly grid, interpolating short gaps."""
    return resample_temperatures(
        current_hours(load(spark, data_dir, "hourly_readings"))
    )


def _limit_sql(limit: float | None) -> str:
    return "double(NULL)" if limit is None else f"double('{limit}')"


def _violation_sql(name: str, low: float | None, high: float | None) -> str:
    """Build a SQL expression that yields a struct describing a variable's limit violation, or NULL if there is none."""
    common_fields = f"'{name}' AS variable_name, double({name}) AS raw_value"
    return f"""
        CASE WHEN {name} < {_limit_sql(low)} THEN struct({common_fields}, 'low' AS side, {_limit_sql(low)} AS limit_value)
             WHEN {name} > {_limit_sql(high)} THEN struct({common_fields}, 'high' AS side, {_limit_sql(high)} AS limit_value)
        END"""
