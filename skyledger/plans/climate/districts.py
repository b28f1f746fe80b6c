"""District-level aggregations of stored daily weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null
from skyledger.operators.revisions import top_n_per_key
from skyledger.schema import DAY_KEY, TOTAL_VARIABLES, total_name
from skyledger.sources.tables import load_tables


def roll_up_districts(locations: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation by month, year and all time, per district and overall.

    Daily rows are pre-aggregated by location and month, so the join and the six groupings process
    about 1/30 of the rows. Rows without a known district are assigned to the district ``''``.
    """
    means = {
        "avg_temperature_c": "avg_temperature_2m_24h",
        "avg_daylight_temperature_c": "avg_temperature_2m_daylight",
    }
    totals = {f"{variable}_mm": total_name(variable) for variable in TOTAL_VARIABLES}
    measures = {**means, **totals}
    monthly_stats = (
        nan_to_null(daily_weather, measures.values())
        .groupBy("location_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS days"),
            *(
                F.expr(f"sum({column}) AS {name}_sum")
                for name, column in measures.items()
            ),
            *(
                F.expr(f"count({column}) AS {name}_count")
                for name, column in means.items()
            ),
        )
    )
    return (
        monthly_stats.join(
            locations.selectExpr("location_id", "district AS home"),
            "location_id",
            "left",
        )
        .selectExpr(
            "*",
            "stack(2, 'district', coalesce(home, ''), 'all', '') AS (scope, district)",
        )
        .selectExpr(
            "*",
            "explode(array(left(string(month_start), 7), left(string(month_start), 4), 'all')) AS period",
        )
        .groupBy("scope", "district", "period")
        .agg(
            F.expr("sum(days) AS days"),
            F.expr("count(DISTINCT location_id) AS locations"),
            *(
                F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
                for name in means
            ),
            *(F.expr(f"coalesce(sum({name}_sum), 0D) AS {name}") for name in totals),
        )
    )


def district_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily weather by district and period."""
    return roll_up_districts(
        *load_tables(spark, data_dir, "locations", "stored_weather")
    )


def top_wettest_days(
    locations: DataFrame, daily_weather: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` days by rain plus showers per district and year, breaking ties by earliest date."""
    water_sql = "coalesce(nanvl(total_rain_24h, NULL), 0D) + coalesce(nanvl(total_showers_24h, NULL), 0D)"
    wet_days = daily_weather.selectExpr(
        *DAY_KEY, "year(date) AS year", f"{water_sql} AS water_mm"
    ).filter("water_mm > 0")
    # Round so that sums differing only by floating-point error are treated as ties.
    order_by = [F.round("water_mm", 4).desc(), "date", "location_id"]
    candidates = top_n_per_key(
        wet_days, ["location_id", "year"], order_by, top_n, "local_rank"
    )
    with_district = candidates.join(
        locations.filter("district IS NOT NULL"), "location_id"
    )
    return top_n_per_key(
        with_district, ["district", "year"], order_by, top_n, "day_rank"
    ).select(
        "district",
        "year",
        "day_rank",
        "location_id",
        "location_name",
        "date",
        "water_mm",
    )


def wettest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five wettest stored days per district and year."""
    return top_wettest_days(
        *load_tables(spark, data_dir, "locations", "stored_weather")
    )
