"""Single-pass profiles of the raw feed, including revisions and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null, null_if_nan
from skyledger.functions.times import timestamp_to_utc_date, utc_date
from skyledger.schema import HOURLY_VARIABLES, REQUIRED_VARIABLES
from skyledger.sources.tables import load

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Sketch sizes. They give a rank error of 0.15%, a standard error of 0.4% on distinct counts, and a
# count error below 0.1% of a week's rows.
_QUANTILE_SKETCH_SIZE = 2000
_DISTINCT_PRECISION = 16
_MAX_TRACKED_LOCATIONS = 3000


def profile_variables(readings: DataFrame) -> DataFrame:
    """Compute NULL, NaN and value counts and summary statistics per fetch date and variable."""
    # Grouping by a variable's index is much faster than grouping by its name.
    indexed_values = F.posexplode(F.array(*HOURLY_VARIABLES)).alias("slot", "delivered")
    return (
        readings.select(
            timestamp_to_utc_date("fetched_at").alias("fetch_date"), indexed_values
        )
        .withColumn("value", null_if_nan("delivered"))
        .groupBy("fetch_date", "slot")
        .agg(
            F.lit(list(HOURLY_VARIABLES))[F.col("slot")].alias("variable_name"),
            F.expr("count(*) - count(delivered) AS null_count"),
            F.expr("count(delivered) - count(value) AS nan_count"),
            F.expr("count(value) AS value_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) AS stddev_value"),
        )
        .drop("slot")
    )


def variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all raw variables by day to help detect outages and drift."""
    return profile_variables(load(spark, data_dir, "hourly_readings"))


def estimate_monthly_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each required variable per UTC month, in raw units."""
    sketches = ", ".join(
        f"'{name}', struct(count({name}) AS size, kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE}) AS sketch)"
        for name in REQUIRED_VARIABLES
    )
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)),
        F.kll_sketch_get_quantile_double("seen.sketch", fractions),
    )
    return (
        nan_to_null(readings, REQUIRED_VARIABLES)
        .groupBy(F.trunc(utc_date("time"), "month").alias("month_start"))
        .agg(F.expr(f"map({sketches}) AS variables"))
        .selectExpr("month_start", "explode(variables) AS (variable_name, seen)")
        .filter("seen.size > 0")
        .select("*", F.explode(estimates).alias("percentile", "estimate"))
        .selectExpr(
            "month_start",
            "variable_name",
            "percentile",
            "seen.size AS value_count",
            "estimate",
        )
    )


def approx_variable_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distribution of each required variable to help set validation limits."""
    return estimate_monthly_quantiles(load(spark, data_dir, "hourly_readings"))


def estimate_distinct_coverage(readings: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct hours and locations per fetch date, per month and overall.

    Only the daily sketches are built from rows; longer periods are unions of those sketches.
    """
    daily_sketches = readings.groupBy(
        timestamp_to_utc_date("fetched_at").alias("day")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("location_id", "time"), _DISTINCT_PRECISION).alias(
            "hours"
        ),
        F.hll_sketch_agg("location_id", _DISTINCT_PRECISION).alias("locations"),
    )
    return (
        daily_sketches.withColumn(
            "period", F.expr("explode(array(string(day), left(string(day), 7), 'all'))")
        )
        .groupBy("period")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("hours")).alias("distinct_hours"),
            F.hll_sketch_estimate(F.hll_union_agg("locations")).alias(
                "distinct_locations"
            ),
        )
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hours fetched to show how much polling is redundant."""
    return estimate_distinct_coverage(load(spark, data_dir, "hourly_readings"))


def estimate_busiest_locations(
    readings: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find locations with an estimated ``min_share`` or more of a week's rows, using a frequent-items sketch."""
    top_k_sql = (
        f"approx_top_k(location_id, {int(2 / min_share)}, {_MAX_TRACKED_LOCATIONS})"
    )
    return (
        readings.groupBy(
            F.trunc(timestamp_to_utc_date("fetched_at"), "week").alias("week_start")
        )
        .agg(F.expr("count(*) AS week_rows"), F.expr(f"{top_k_sql} AS leaders"))
        .selectExpr(
            "week_start",
            "week_rows",
            "inline(leaders) AS (location_id, estimated_rows)",
        )
        .filter(f"estimated_rows >= {min_share}D * week_rows")
        .select("week_start", "location_id", "week_rows", "estimated_rows")
    )


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report locations that account for a disproportionate share of each week's polling."""
    return estimate_busiest_locations(load(spark, data_dir, "hourly_readings"))
