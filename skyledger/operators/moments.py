"""Single-pass means and covariances, and small linear models derived from them."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Row count, column means and population covariance matrix. All zeros for empty input."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: str = "1D"
) -> Moments:
    """Compute the moments of ``columns``, weighting each row by ``weight``.

    Uses plain sums of products, which is several times faster than ``covar_pop`` for every pair.
    First standardise any column whose mean is large relative to its spread. Values must not be missing.
    """
    return _aggregate_moments(
        df, columns, f"try_divide(sum({weight} * {{}}), sum({weight}))"
    )


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments of nullable columns. Each term is averaged over its non-NULL rows, or is 0 if there are none."""
    return _aggregate_moments(df, columns, "avg({})")


def _aggregate_moments(
    df: DataFrame, columns: Sequence[str], mean_template: str
) -> Moments:
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(columns, 2)]
    means_sql = ", ".join(
        f"coalesce({mean_template.format(term)}, 0D)" for term in (*columns, *products)
    )
    count, raw_moments = df.selectExpr(
        "count(*)", f"array({means_sql}) AS means"
    ).first()
    mean, upper_triangle = np.split(np.array(raw_moments), [len(columns)])
    second_moments = np.zeros((len(columns), len(columns)))
    second_moments[np.triu_indices(len(columns))] = upper_triangle
    return Moments(
        count,
        mean,
        second_moments + np.triu(second_moments, 1).T - np.outer(mean, mean),
    )


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], offset: float = 0.0
) -> Column:
    """Return the weighted sum of ``columns`` plus ``offset``."""
    terms = (
        f"{float(weight)}D * {name}"
        for name, weight in zip(columns, weights, strict=True)
    )
    return F.expr(" + ".join([f"{float(offset)}D", *terms]))


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    penalty: float = 1.0,
    iterations: int = 2,
) -> Column:
    """Fit a robust ridge regression on all rows and return its prediction, which is 0 for empty input.

    Each iteration assigns Huber weights by distance from the previous iteration's median residual.
    This caps the influence of outliers, while a large error shared by most rows is still learned.
    """
    prediction = F.lit(0.0)
    for _ in range(iterations):
        residuals = df.withColumn("residual", F.col(target) - prediction)
        q1, median, q3 = _approx_quartiles(residuals, "residual").tolist()
        # For normal errors the interquartile range is 1.35 standard deviations, the usual Huber threshold.
        threshold = max(q3 - q1, 1e-9)
        weighted = residuals.withColumn(
            "weight",
            threshold / F.greatest(F.abs(F.col("residual") - median), F.lit(threshold)),
        )
        count, mean, covariance = compute_moments(
            weighted, [*features, target], "weight"
        )
        ridge = np.eye(len(features)) * penalty / max(count, 1)
        coefficients = np.linalg.solve(
            covariance[:-1, :-1] + ridge, covariance[:-1, -1]
        )
        prediction = weighted_sum(
            features, coefficients, mean[-1] - coefficients @ mean[:-1]
        )
    return prediction


def _approx_quartiles(df: DataFrame, column: str) -> np.ndarray:
    """Estimate quartiles to about two digits from at most 142,000 logarithmic bins, independent of row order."""
    histogram = (
        df.groupBy(F.expr(f"rint(100 * signum({column}) * log1p(abs({column})))"))
        .count()
        .collect()
    )
    bins, counts = np.array(sorted(histogram) or [(0, 1)]).T
    quartiles = bins[
        np.searchsorted(np.cumsum(counts), counts.sum() * np.array([0.25, 0.5, 0.75]))
    ]
    return np.sign(quartiles) * np.expm1(np.abs(quartiles) / 100)


def standardise(df: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
    """Replace columns with their z-scores, renamed according to ``output_names``. A constant column becomes 0."""
    stats = df.selectExpr(
        *(f"array(avg({column}), stddev_pop({column}))" for column in output_names)
    ).first()
    z_scores = {
        output_name: (
            F.expr(f"({column} - {mean}D) / {stddev}D") if stddev else F.lit(0.0)
        )
        for (column, output_name), (mean, stddev) in zip(output_names.items(), stats)
    }
    return df.withColumns(z_scores).drop(*output_names)
