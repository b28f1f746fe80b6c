"""Predict next-day rain probability from the stored daily summary."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.missing import clip_and_fill, null_if_nan
from skyledger.operators.moments import weighted_sum
from skyledger.schema import DAY_KEY
from skyledger.sources.tables import load
from skyledger.workspace import pinned

RAIN_THRESHOLD_MM = 1


def build_rain_examples(daily_weather: DataFrame) -> DataFrame:
    """Join the ``rained`` label of each day with a known rain total to the previous day's features."""
    features = _rain_features()
    lagged_features = daily_weather.withColumns(features).selectExpr(
        "location_id", "date + 1 AS date", *features
    )
    labels = daily_weather.select(
        *DAY_KEY, (null_if_nan("total_rain_24h") >= RAIN_THRESHOLD_MM).alias("rained")
    )
    return labels.filter("rained IS NOT NULL").join(lagged_features, list(DAY_KEY))


def fit_rain_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    If all examples have the same label, fall back to the Laplace-smoothed base rate.
    """
    total_count, rainy_count = examples.selectExpr(
        "count(*)", "count_if(rained)"
    ).first()
    if rainy_count in (0, total_count):
        return F.lit((rainy_count + 1) / (total_count + 2))
    feature_names = list(_rain_features())
    training = examples.select(
        F.expr("double(rained) AS label"),
        array_to_vector(F.array(*feature_names)).alias("features"),
    )
    model = LogisticRegression(regParam=5 / total_count, maxIter=30, tol=1e-4).fit(
        training
    )
    return 1 / (
        1
        + F.exp(
            -weighted_sum(feature_names, model.coefficients.toArray(), model.intercept)
        )
    )


def next_day_rain_probability(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime.date = datetime.date(2024, 11, 15),
) -> DataFrame:
    """Predict the rain probability for each day from ``training_end`` onwards, training on earlier days."""
    examples = pinned(build_rain_examples(load(spark, data_dir, "stored_weather")))
    is_training = F.col("date") < training_end
    probability = fit_rain_model(examples.filter(is_training))
    return examples.filter(~is_training).select(
        *DAY_KEY, "rained", probability.alias("probability")
    )


def _rain_features() -> dict[str, Column]:
    """Return the feature expressions for next-day rain, imputing missing inputs with typical values."""
    return {
        "rain": F.log1p(clip_and_fill("total_rain_24h", 0, 200)),
        "showers": F.log1p(clip_and_fill("total_showers_24h", 0, 200)),
        "snow": F.log1p(clip_and_fill("total_snowfall_24h", 0, 200)),
        "any_rain": F.signum(clip_and_fill("total_rain_24h", 0, 1)),
        "still_raining": F.signum(clip_and_fill("rain_mm", 0, 1)),
        "humidity": clip_and_fill("avg_relative_humidity_2m_24h", 0, 100, otherwise=70),
        "daytime_dampness": clip_and_fill(
            "avg_relative_humidity_2m_daylight - avg_relative_humidity_2m_24h", -30, 30
        ),
        "visibility_km": clip_and_fill(
            "avg_visibility_24h / 1000", 0, 50, otherwise=18
        ),
        "daytime_clearing": clip_and_fill(
            "(avg_visibility_daylight - avg_visibility_24h) / 1000", -20, 20
        ),
        "wind": clip_and_fill("avg_wind_speed_10m_24h", 0, 30, otherwise=3),
        "freshening": clip_and_fill(
            "wind_speed_10m_m_per_s - avg_wind_speed_10m_24h", -15, 15
        ),
        "above_freezing": clip_and_fill("avg_temperature_2m_24h", -5, 5, otherwise=5),
    }
