"""Regression models for bias correction and imputation of hourly temperatures.

Each model is fitted robustly on all rows and applied as a column expression. Inputs are clipped and missing
values filled with neutral defaults, so invalid values in the feed cannot skew a fit or break a prediction.
"""

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import clip_and_fill
from skyledger.functions.times import DAY, MICROS
from skyledger.functions.units import to_metric
from skyledger.operators.joins import lookup_join
from skyledger.operators.moments import fit_linear
from skyledger.operators.revisions import LEAD_MICROS, VERSION_KEY, current_hours
from skyledger.plans.forecasts.verification import join_forecasts_with_outcomes
from skyledger.schema import HOUR_KEY
from skyledger.sources.tables import load
from skyledger.workspace import pinned

TRAINING_END = datetime.datetime(2024, 12, 25, tzinfo=datetime.UTC)

# Clipping bound for air-soil temperature differences, in degrees Celsius. Larger ones add no signal.
_SOIL_CONTRAST_C = 8

# Number of forecast-outcome pairs at which a location's bias is shrunk by half. Errors within a poll
# are correlated, so several polls are needed to distinguish systematic bias from noise.
_SHRINKAGE_PRIOR_PAIRS = 200


class BiasModel(NamedTuple):
    """Expected forecast error, modelled as a ``common`` term plus a per-location ``offset``."""

    common: Column
    offsets: DataFrame

    def correct(self, forecasts: DataFrame) -> DataFrame:
        """Add ``corrected_c`` to forecasts in metric units. Unseen locations use only the common term."""
        with_offsets = lookup_join(
            forecasts.withColumns(_bias_features()),
            self.offsets,
            ["location_id"],
            "left",
        )
        corrected = F.expr("temperature_2m - coalesce(offset, 0D)") - self.common
        return with_offsets.select(*forecasts.columns, corrected.alias("corrected_c"))


def fit_bias_model(readings: DataFrame) -> BiasModel:
    """Fit temperature forecast error as a function of lead time, time of day and location."""
    features = _bias_features()
    pairs = pinned(
        join_forecasts_with_outcomes(readings, ["temperature_2m"])
        .withColumns(
            {"error": F.expr("temperature_2m - outcome_temperature_2m"), **features}
        )
        .filter("error IS NOT NULL")
        .select("location_id", "error", *features)
    )
    common_bias = fit_linear(
        pairs, list(features), "error", penalty=_SHRINKAGE_PRIOR_PAIRS
    )
    offset = (
        F.percentile_approx(F.col("error") - common_bias, 0.5)
        * F.count("*")
        / (F.count("*") + _SHRINKAGE_PRIOR_PAIRS)
    )
    return BiasModel(
        common_bias, pairs.groupBy("location_id").agg(offset.alias("offset"))
    )


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, training_end: datetime.datetime = TRAINING_END
) -> DataFrame:
    """Train on polls before ``training_end`` and return later temperature forecasts, corrected, with their outcomes."""
    readings = load(spark, data_dir, "hourly_readings")
    is_training = F.col("fetched_at") < training_end
    holdout = join_forecasts_with_outcomes(
        readings.filter(~is_training), ["temperature_2m"], "left"
    )
    return (
        fit_bias_model(readings.filter(is_training))
        .correct(holdout.filter("temperature_2m IS NOT NULL"))
        .selectExpr(
            *VERSION_KEY,
            "temperature_2m AS forecast_c",
            "outcome_temperature_2m AS outcome_c",
            "corrected_c",
        )
    )


def impute_temperature_80m(
    hours: DataFrame, training_end: datetime.datetime
) -> DataFrame:
    """Estimate the 80 m temperature where it is missing and, for validation, for all holdout hours.

    Air at 80 m is colder than at the surface by day and warmer on calm nights, when the ground cools
    below the air. The model learns that difference from surface readings before ``training_end``.
    """
    surface_variables = [
        "temperature_2m",
        "soil_temperature_0cm",
        "soil_temperature_6cm",
        "wind_speed_10m",
        "evapotranspiration",
    ]
    calm_factor = 1 / (1 + clip_and_fill("wind_speed_10m", 0, 30, otherwise=3) / 3)
    base_features = {
        "over_ground": clip_and_fill(
            "temperature_2m - soil_temperature_0cm", -_SOIL_CONTRAST_C, _SOIL_CONTRAST_C
        ),
        "over_soil": clip_and_fill(
            "temperature_2m - soil_temperature_6cm", -_SOIL_CONTRAST_C, _SOIL_CONTRAST_C
        ),
        "drying": clip_and_fill("evapotranspiration", 0, 1),
        **_time_of_day_features(),
    }
    features = {
        "calm": calm_factor,
        **base_features,
        **{
            f"calm_{name}": calm_factor * feature
            for name, feature in base_features.items()
        },
    }
    with_features = (
        to_metric(hours, [*surface_variables, "temperature_80m"])
        .filter("temperature_2m IS NOT NULL")
        .withColumns({"rise": F.expr("temperature_80m - temperature_2m"), **features})
    )
    is_training = f"time < {int(training_end.timestamp())}"
    examples = pinned(
        with_features.filter(f"{is_training} AND rise IS NOT NULL").select(
            *features, "rise"
        )
    )
    predicted_delta = fit_linear(examples, list(features), "rise")
    return (
        with_features.filter(f"temperature_80m IS NULL OR NOT {is_training}")
        .withColumn("estimate_c", F.col("temperature_2m") + predicted_delta)
        .selectExpr(
            *HOUR_KEY,
            "temperature_2m AS surface_c",
            "temperature_80m AS actual_c",
            "estimate_c",
        )
    )


def temperature_80m_imputation(
    spark: SparkSession, data_dir: str, training_end: datetime.datetime = TRAINING_END
) -> DataFrame:
    """Estimate the temperature at 80 metres from surface readings."""
    return impute_temperature_80m(
        current_hours(load(spark, data_dir, "hourly_readings")), training_end
    )


def _time_of_day_features() -> dict[str, Column]:
    """Encode local time of day as cyclical cos/sin features. Both are 0 if the UTC offset is unknown."""
    phase_sql = f"2 * pi() * pmod(time + utc_offset_seconds, {DAY}) / {DAY}"
    return {
        f"clock_{trig_fn}": F.expr(f"coalesce({trig_fn}({phase_sql}), 0D)")
        for trig_fn in ("cos", "sin")
    }


def _bias_features() -> dict[str, Column]:
    return {
        "lead_days": clip_and_fill(f"{LEAD_MICROS} / {DAY * MICROS}", 0, 16),
        **_time_of_day_features(),
    }
