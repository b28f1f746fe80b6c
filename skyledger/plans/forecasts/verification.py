"""Verification of forecasts against subsequently reported outcomes.

A row fetched before its ``time`` is a forecast. An hour's outcome is its latest row, provided that
row was fetched at or after the hour.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import nan_to_null
from skyledger.functions.times import DAY, HOUR, MICROS
from skyledger.functions.units import metric_column, to_metric
from skyledger.operators.joins import lookup_join
from skyledger.operators.revisions import (
    LEAD_MICROS,
    current_hours,
    deduplicate_versions,
    is_forecast,
)
from skyledger.schema import HOUR_KEY
from skyledger.sources.tables import load


def join_forecasts_with_outcomes(
    readings: DataFrame, variables: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join deduplicated forecasts to each variable's ``outcome_*`` value, both in metric units."""
    forecasts = to_metric(
        deduplicate_versions(readings.filter(is_forecast())), variables
    )
    outcomes = current_hours(readings.filter(~is_forecast())).select(
        *HOUR_KEY,
        *(
            metric_column(variable).alias(f"outcome_{variable}")
            for variable in variables
        ),
    )
    return lookup_join(forecasts, outcomes, HOUR_KEY, how)


def compute_errors_by_lead(
    readings: DataFrame,
    variables: Sequence[str] = ("temperature_2m", "wind_speed_10m", "rain"),
) -> DataFrame:
    """Compute bias, MAE and RMSE per location, variable and lead time in whole days."""
    errors = {
        variable: F.expr(f"{variable} - outcome_{variable}") for variable in variables
    }
    return (
        join_forecasts_with_outcomes(readings, variables)
        .withColumns(
            {"lead_days": F.expr(f"int({LEAD_MICROS} DIV {DAY * MICROS})"), **errors}
        )
        .unpivot(
            ["location_id", "lead_days"], list(variables), "variable_name", "error"
        )
        .groupBy("location_id", "variable_name", "lead_days")
        .agg(
            F.expr("count(error) AS pairs"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
        .filter("pairs > 0")
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for temperature, wind and rain forecasts by lead time."""
    return compute_errors_by_lead(load(spark, data_dir, "hourly_readings"))


def compute_wet_hour_skill(
    readings: DataFrame, horizons: Sequence[int] = (6, 24, 72)
) -> DataFrame:
    """Count hits, misses and false alarms for the latest forecast available at each horizon (in hours).

    A single aggregation selects each hour's outcome and its forecast for every horizon, avoiding a self-join.
    """

    def latest_wet_flag_sql(condition: str) -> str:
        return f"max(if({condition}, struct(fetched_at, fetch_id, wet), NULL)).wet"

    predictions_sql = ", ".join(
        f"{horizon}, {latest_wet_flag_sql(f'lead >= {horizon * HOUR * MICROS}')}"
        for horizon in horizons
    )
    count_conditions = {
        "hits": "expected AND occurred",
        "misses": "NOT expected AND occurred",
        "false_alarms": "expected AND NOT occurred",
        "correct_dry": "NOT expected AND NOT occurred",
    }
    is_wet = F.expr(
        "if(rain IS NULL OR showers IS NULL, NULL, rain > 0 OR showers > 0)"
    )
    confusion_counts = (
        nan_to_null(readings, ["rain", "showers"])
        .withColumns({"lead": F.expr(LEAD_MICROS), "wet": is_wet})
        .groupBy(*HOUR_KEY)
        .agg(
            F.expr(f"{latest_wet_flag_sql('lead <= 0')} AS occurred"),
            F.expr(f"map({predictions_sql}) AS calls"),
        )
        .selectExpr("occurred", "explode(calls) AS (horizon_hours, expected)")
        .groupBy("horizon_hours")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    all_horizons = readings.sparkSession.tvf.explode(F.lit(list(horizons))).toDF(
        "horizon_hours"
    )
    return (
        all_horizons.join(confusion_counts, "horizon_hours", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(hits, hits + misses) AS detection_rate",
            "try_divide(false_alarms, hits + false_alarms) AS false_alarm_ratio",
        )
    )


def rain_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wet-hour forecast skill at the 6, 24 and 72 hour horizons."""
    return compute_wet_hour_skill(load(spark, data_dir, "hourly_readings"))
