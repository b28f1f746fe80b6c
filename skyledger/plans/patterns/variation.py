"""Principal component analysis and multivariate anomaly detection for daily weather."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.missing import null_if_nan
from skyledger.operators.moments import (
    Moments,
    compute_moments,
    compute_pairwise_moments,
    standardise,
    weighted_sum,
)
from skyledger.schema import MEAN_VARIABLES, DAY_KEY, mean_name
from skyledger.sources.tables import load, load_tables
from skyledger.workspace import pinned

# Features used for anomaly scoring. Skewed features are log-transformed.
ANOMALY_FEATURES = {
    "temperature": "avg_temperature_2m_24h",
    "dew_point_spread": "avg_temperature_2m_24h - avg_dew_point_2m_24h",
    "felt_difference": "avg_apparent_temperature_24h - avg_temperature_2m_24h",
    "rise_to_80m": "avg_temperature_80m_24h - avg_temperature_2m_24h",
    "humidity": "avg_relative_humidity_2m_24h",
    "wind": "log1p(abs(avg_wind_speed_10m_24h))",
    "visibility": "avg_visibility_24h",
    "precipitation": "log1p(abs(total_rain_24h + total_showers_24h + total_snowfall_24h))",
}

# With eight normally distributed features, one day in a thousand exceeds _TYPICAL_DISTANCE.
# Real weather has heavier tails, so the anomaly threshold is set well above it.
_TYPICAL_DISTANCE = 5.1
_ANOMALY_THRESHOLD = 8.0

# Weight of the latitude band's mean as a prior for a location's baseline, in equivalent days of observations.
_BAND_PRIOR_DAYS = 2
_BAND_DEGREES = 10


def compute_principal_components(
    stored: DataFrame, num_components: int = 3, min_days: int = 10
) -> DataFrame:
    """Compute the leading eigenvectors of the correlation matrix of the 24-hour means.

    Each is signed so that its largest loading is positive. Returns no rows if there are too few days or a column is constant.
    """
    columns = [mean_name(variable) for variable in MEAN_VARIABLES]
    z_scores = standardise(
        stored.select(*columns).dropna(), {name: f"{name}_score" for name in columns}
    )
    day_count, _, correlation = compute_moments(z_scores, z_scores.columns)
    rows = []
    if day_count >= min_days and correlation.diagonal().all():
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        for component in range(1, num_components + 1):
            eigenvector, variance_ratio = eigenvectors[:, -component], eigenvalues[
                -component
            ] / len(columns)
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (component, name, day_count, loading, variance_ratio)
                for name, loading in zip(columns, loadings)
            ]
    field_names = ("component", "column_name", "days", "loading", "explained_share")
    schema = pa.schema(
        zip(
            field_names,
            (pa.int32(), pa.string(), pa.int64(), pa.float64(), pa.float64()),
        )
    )
    return stored.sparkSession.createDataFrame(
        pa.Table.from_pylist([dict(zip(field_names, row)) for row in rows], schema)
    )


def daily_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the nine 24-hour means."""
    return compute_principal_components(load(spark, data_dir, "stored_weather"))


def compute_baseline_deviations(locations: DataFrame, stored: DataFrame) -> DataFrame:
    """Subtract the baseline for the location and calendar month from each day's features. Missing features are NULL.

    The baseline is a leave-one-out mean, so a bad value cannot mask itself by shifting it. It shrinks
    towards the latitude band's mean when the location has few other days.
    """
    bands = locations.filter(has_valid_coordinates()).selectExpr(
        "location_id", f"floor(latitude / {_BAND_DEGREES}) AS band"
    )
    features = {name: null_if_nan(expr) for name, expr in ANOMALY_FEATURES.items()}
    days = stored.withColumns({"month": F.month("date"), **features}).select(
        *DAY_KEY, "month", *features
    )
    location_stats = pinned(
        days.groupBy("location_id", "month")
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}_{agg_func}")
                for name in ANOMALY_FEATURES
                for agg_func in ("sum", "count")
            )
        )
        .join(bands, "location_id", "left")
        .withColumn("band", F.expr("coalesce(string(band), 'unplaced')"))
    )
    band_means = location_stats.groupBy("band", "month").agg(
        *(
            F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}_band")
            for name in ANOMALY_FEATURES
        )
    )

    def build_deviation_expr(name: str) -> str:
        smoothed_sum = f"{name}_sum - {name} + {_BAND_PRIOR_DAYS} * {name}_band"
        return f"{name} - ({smoothed_sum}) / ({name}_count - 1 + {_BAND_PRIOR_DAYS}) AS {name}"

    non_null_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in ANOMALY_FEATURES
    )
    # Small enough to broadcast: at most 20 bands with 12 months each.
    baselines = location_stats.join(F.broadcast(band_means), ["band", "month"])
    return days.join(baselines, ["location_id", "month"]).selectExpr(
        *DAY_KEY,
        f"{non_null_count_expr} AS known_traits",
        *map(build_deviation_expr, ANOMALY_FEATURES),
    )


def compute_anomaly_scores(locations: DataFrame, stored: DataFrame) -> DataFrame:
    """Score every stored day by the Mahalanobis distance of its deviations from the baseline.

    The distance is large for an unlikely combination of values, even if each is plausible on its own.
    The covariance is estimated twice, with the second pass excluding the outliers found by the first.
    ``leading_trait`` is the feature with the largest absolute z-score and ``leading_deviation`` is its signed
    z-score. Missing features are imputed with the mean, and a day with no features gets a NULL score.
    """
    features = list(ANOMALY_FEATURES)
    deviations = pinned(compute_baseline_deviations(locations, stored))
    inlier_moments = compute_pairwise_moments(
        deviations.filter(
            _mahalanobis(compute_pairwise_moments(deviations, features))
            <= _TYPICAL_DISTANCE
        ),
        features,
    )
    has_features = F.col("known_traits") > 0
    score_columns = {
        "score": F.when(has_features, _mahalanobis(inlier_moments)),
        "oddest": F.when(has_features, _most_anomalous_feature(inlier_moments)),
    }
    return deviations.withColumns(score_columns).selectExpr(
        *DAY_KEY,
        "known_traits",
        "score",
        f"coalesce(score > {_ANOMALY_THRESHOLD}, false) AS unusual",
        "oddest.trait AS leading_trait",
        "oddest.deviation AS leading_deviation",
    )


def unusual_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored day's multivariate anomaly score relative to its location and season."""
    return compute_anomaly_scores(
        *load_tables(spark, data_dir, "locations", "stored_weather")
    )


def _safe_stddevs(moments: Moments) -> np.ndarray:
    """Return the standard deviations, using 1 for constant features."""
    variance = moments.covariance.diagonal()
    return np.sqrt(np.where(variance > 1e-12, variance, 1.0))


def _most_anomalous_feature(moments: Moments) -> Column:
    struct_exprs = []
    for name, mean, stddev in zip(
        ANOMALY_FEATURES, moments.mean, _safe_stddevs(moments)
    ):
        z_score = f"({name} - {mean}D) / {stddev}D"
        struct_exprs.append(
            f"struct(abs({z_score}) AS size, '{name}' AS trait, {z_score} AS deviation)"
        )
    return F.expr(f"greatest({', '.join(struct_exprs)})")


def _mahalanobis(moments: Moments) -> Column:
    stddevs = _safe_stddevs(moments)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.covariance / np.outer(stddevs, stddevs)
    )
    # Pairwise covariance estimates can produce negative eigenvalues, so clip them at zero. The small ridge
    # term also keeps nearly collinear features from amplifying noise.
    whitening = (eigenvectors / np.sqrt(np.maximum(eigenvalues, 0) + 0.02)).T / stddevs
    centred = [
        f"coalesce({name} - {mean}D, 0D)"
        for name, mean in zip(ANOMALY_FEATURES, moments.mean)
    ]
    return F.sqrt(sum(weighted_sum(centred, row) ** 2 for row in whitening))
