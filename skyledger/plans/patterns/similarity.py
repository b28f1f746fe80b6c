"""Similarity search and clustering of stored days by temperature, humidity, wind and rain."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.moments import standardise
from skyledger.operators.proximity import find_nearby_candidates
from skyledger.operators.revisions import latest_per_key, top_n_per_key
from skyledger.schema import DAY_KEY
from skyledger.sources.tables import load
from skyledger.workspace import pinned

_FEATURE_BY_COLUMN = {
    "avg_temperature_2m_24h": "warmth",
    "avg_relative_humidity_2m_24h": "humidity",
    "avg_wind_speed_10m_24h": "wind",
    "total_rain_24h": "rain",
}
FEATURES = tuple(_FEATURE_BY_COLUMN.values())

# Grid cell sizes for the nearest-neighbour search, in standard deviations. The smallest roughly matches
# the precision of the stored values, and the largest covers all points.
_GRID_CELL_SIZES = (0.001, 0.005, 0.015, 0.04, 0.1, 0.25, 0.6, 1.5, 4.0, 12.0, 1e9)

Centroid = Sequence[float]


def build_day_features(stored: DataFrame) -> DataFrame:
    """Drop days missing any of the four features, and standardise the features to z-scores."""
    return standardise(
        stored.select(*DAY_KEY, *_FEATURE_BY_COLUMN).dropna(), _FEATURE_BY_COLUMN
    )


def find_similar_days(days: DataFrame, k: int = 5) -> DataFrame:
    """For each location's latest day, find the approximate ``k`` nearest neighbours among other locations' days.

    Distances are exact, but a closer day just outside the searched grid cells can be missed.
    """
    # Days with identical features tie, so keeping ``2 * k`` of them, round-robin across locations, is enough for any query.
    per_location = top_n_per_key(days, [*FEATURES, "location_id"], ["date"], k, "turn")
    candidates = pinned(
        top_n_per_key(
            per_location, FEATURES, ["turn", "location_id"], 2 * k, "seat"
        ).drop("turn", "seat")
    )
    query_days = latest_per_key(days, ["location_id"], ["date"])
    pairs = (
        find_nearby_candidates(
            query_days, candidates, FEATURES, _GRID_CELL_SIZES, crowd=k + 1
        )
        .filter("candidate.location_id <> location_id")
        .select(
            "location_id",
            F.col("date").alias("probe_date"),
            F.col("candidate.location_id").alias("match_location_id"),
            F.col("candidate.date").alias("match_date"),
            _euclidean_distance([f"candidate.{name}" for name in FEATURES]).alias(
                "distance"
            ),
        )
    )
    ranked = top_n_per_key(
        pairs,
        ["location_id"],
        ["distance", "match_location_id", "match_date"],
        k,
        "match_rank",
    )
    return ranked.select("location_id", "match_rank", *pairs.columns[1:])


def approx_similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather analogues: the five days at other locations most similar to each location's latest day."""
    return find_similar_days(
        build_day_features(load(spark, data_dir, "stored_weather"))
    )


def cluster_days(days: DataFrame, num_clusters: int = 6, seed: int = 1) -> DataFrame:
    """Cluster days with k-means, returning each day's cluster and its distance from the cluster mean."""
    points = pinned(days.groupBy(*FEATURES).agg(F.expr("double(count(*)) AS weight")))
    centroids = [tuple(row) for row in points.select(*FEATURES).take(num_clusters + 1)]
    if not centroids:
        return days.selectExpr(*DAY_KEY, "0 AS weather_type", "0D AS distance")
    if len(centroids) > num_clusters:
        # With an extreme outlier, an initialisation step may add only one centroid, so allow a step for each.
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters - 1,
            seed=seed,
            weightCol="weight",
            maxIter=40,
            tol=0.01,
        )
        vectors = points.select(
            array_to_vector(F.array(*FEATURES)).alias("features"), "weight"
        )
        centroids = [
            tuple(centroid) for centroid in kmeans.fit(vectors).clusterCenters()
        ]
    centroids, means = _reseed_empty_clusters(points, sorted(centroids), num_clusters)
    clustered = days.withColumn("weather_type", _nearest_centroid(centroids))
    return clustered.select(
        *DAY_KEY,
        "weather_type",
        _centroid_distances(means)[F.col("weather_type")].alias("distance"),
    )


def weather_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored days into six weather types."""
    return cluster_days(build_day_features(load(spark, data_dir, "stored_weather")))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Reseed each empty cluster at the point farthest from any centroid, and return the centroids and cluster means."""
    weighted_mean = F.array(
        *(F.expr(f"sum(weight * {name}) / sum(weight)") for name in FEATURES)
    )
    while True:
        means = dict(
            points.groupBy(_nearest_centroid(centroids)).agg(weighted_mean).collect()
        )
        centroids = [centroids[index] for index in sorted(means)]
        candidates = points.withColumn(
            "gap", F.array_min(_centroid_distances(centroids))
        ).filter("gap > 1e-9")
        farthest_point = (
            None
            if len(centroids) == num_clusters
            else candidates.orderBy(F.desc("gap")).select(*FEATURES).first()
        )
        if farthest_point is None:
            return centroids, [means[index] for index in sorted(means)]
        centroids.append(tuple(farthest_point))


def _euclidean_distance(other: Sequence[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({name} - {value}, 2)' for name, value in zip(FEATURES, other))})"
    )


def _centroid_distances(centroids: Sequence[Centroid]) -> Column:
    return F.array(
        *(
            _euclidean_distance([f"{float(value)}D" for value in centroid])
            for centroid in centroids
        )
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _centroid_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
