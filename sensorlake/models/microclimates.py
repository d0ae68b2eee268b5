"""Clustering of sensors by climate, regardless of zone, so that sensors in similar conditions can be compared."""

import logging
from collections.abc import Callable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
)

from sensorlake.functions.magnitudes import aggregate_without_overflow
from sensorlake.functions.metrics import (
    HUMIDITY,
    SMOKE,
    TEMPERATURE,
    WEATHER_METRICS,
    WIND,
    all_valid,
)
from sensorlake.models.features import feature_vector

log = logging.getLogger(__name__)

MIN_READINGS = 24

_PROFILE_METRICS = {
    "avg_temp_f": TEMPERATURE,
    "avg_humidity_pct": HUMIDITY,
    "avg_wind_mph": WIND,
    "avg_pm25": SMOKE,
}
_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)
# Features with a smaller standard deviation are treated as constant; scaling them would only amplify rounding errors.
_MIN_STDDEV = 1e-9
_MAX_FIT_ATTEMPTS = 10


def build_climate_profiles(readings: DataFrame) -> DataFrame:
    """Average the four weather metrics for each sensor with enough readings in which all four are valid."""
    means = (
        aggregate_without_overflow(avg, metric.name).alias(name)
        for name, metric in _PROFILE_METRICS.items()
    )
    return (
        readings.filter(col("sensor_id").isNotNull() & all_valid(WEATHER_METRICS))
        .groupBy("sensor_id")
        .agg(count("*").alias("readings"), *means)
        .filter(col("readings") >= MIN_READINGS)
        .drop("readings")
    )


def train(climates: DataFrame, path: str, groups: int = 4) -> None:
    """Fit k-means on the standardised climate profiles, and save the centroids and scaling parameters.

    If there are fewer distinct profiles than `groups`, each profile becomes its own cluster.
    """

    def aggregate_features(agg_func: Callable) -> Column:
        return array(
            *(
                coalesce(aggregate_without_overflow(agg_func, name), lit(0))
                for name in _PROFILE_METRICS
            )
        )

    sensor_count, means, stddevs = climates.agg(
        count("*"), aggregate_features(avg), aggregate_features(stddev_pop)
    ).collect()[0]
    feature_exprs = _standardised_feature_exprs(means, stddevs)
    groups = min(
        groups,
        climates.selectExpr(*feature_exprs).toDF(*_PROFILE_METRICS).distinct().count(),
    )
    centroids = [[0.0] * len(_PROFILE_METRICS)]
    if groups > 1:
        total_sum_of_squares = sensor_count * sum(
            stddev > _MIN_STDDEV for stddev in stddevs
        )
        model = _fit_kmeans(
            climates.select(feature_vector(*feature_exprs)),
            groups,
            total_sum_of_squares,
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    columns = {"means": means, "deviations": stddevs, "centres": centroids}
    one_row = climates.sparkSession.range(0, 1, 1, 1)
    one_row.select(
        *(lit(values).alias(name) for name, values in columns.items())
    ).write.parquet(path)


def assign(climates: DataFrame, path: str) -> DataFrame:
    """Add group_no, the 1-based index of each sensor's nearest saved centroid."""
    means, stddevs, centroids = (
        climates.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path).collect()[0]
    )
    feature_exprs = _standardised_feature_exprs(means, stddevs)

    def squared_distance(centroid: list[float]) -> Column:
        return F.expr(
            " + ".join(
                f"pow({expr} - {coordinate!r}d, 2)"
                for expr, coordinate in zip(feature_exprs, centroid)
            )
        )

    distances = array(*map(squared_distance, centroids))
    return climates.withColumn(
        "group_no", array_position(distances, array_min(distances)).cast("int")
    )


def _standardised_feature_exprs(means: list[float], stddevs: list[float]) -> list[str]:
    """Return SQL for each feature's z-score, rounded so that equal climates match regardless of summation order."""
    return [
        (
            f"round(({name} - {mean!r}d) / {stddev!r}d, 9)"
            if stddev > _MIN_STDDEV
            else "0d"
        )
        for name, mean, stddev in zip(_PROFILE_METRICS, means, stddevs)
    ]


def _fit_kmeans(
    profiles: DataFrame, num_clusters: int, total_sum_of_squares: float
) -> KMeansModel:
    """Return the best k-means fit, retrying while a cluster is empty or less than half the variance is explained."""
    attempts = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        # With extreme outliers, an init step may find only one new centroid, and MLlib fails with fewer than `k`.
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=200, tol=1e-3
        ).fit(profiles)
        empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost = model.summary.trainingCost
        attempts.append((empty_clusters, cost, seed, model))
        if not empty_clusters and cost <= total_sum_of_squares / 2:
            break
    else:
        log.warning(
            "the climates form no %d clear groups; the best of %d starts is kept",
            num_clusters,
            _MAX_FIT_ATTEMPTS,
        )
    return min(attempts)[-1]
