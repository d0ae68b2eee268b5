"""A classifier that predicts the source's risk rating from weather metrics, to fill in gaps and flag suspect ratings."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from sensorlake.functions.metrics import WEATHER_METRICS, all_valid
from sensorlake.functions.ratings import (
    RATINGS,
    has_rating,
    severity_to_rating,
    severity,
)
from sensorlake.models.features import Feature, build_binned_examples, feature_vector
from sensorlake.models.store import fit_and_save, load_model
from sensorlake.sources.scratch import ScratchFolder

_FEATURES = (
    Feature("temperature", "temperature_f", bin_width=4),
    Feature("humidity", "humidity_pct", bin_width=4),
    Feature("wind", "wind_speed_mph", bin_width=2),
    Feature("smoke", "log1p(pm25_ugm3)", bin_width=0.4),
)


def train(readings: DataFrame, path: str) -> None:
    """Fit a multinomial logistic regression to all rated readings with valid weather, and save it."""
    labelled = readings.filter(all_valid(WEATHER_METRICS) & has_rating(*RATINGS))
    features = feature_vector(*(feature.name for feature in _FEATURES))
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-5, maxIter=40, tol=1e-3
    )
    with ScratchFolder(readings.sparkSession, "examples") as scratch:
        examples = scratch.store(
            build_binned_examples(labelled, _FEATURES, [severity().alias("label")])
        )
        fit_and_save(estimator, examples.select(features, "label", "weight"), path)


def predict(readings: DataFrame, path: str) -> DataFrame:
    """Return the readings whose four weather metrics are valid, adding predicted_risk from the saved model."""
    valid_readings = readings.filter(all_valid(WEATHER_METRICS))
    model = load_model(LogisticRegressionModel, readings.sparkSession, path)
    if model is None:
        return valid_readings.withColumn("predicted_risk", lit(RATINGS[0]))
    features = feature_vector(*(feature.sql for feature in _FEATURES))
    scored = (
        model.setProbabilityCol("")
        .setRawPredictionCol("")
        .transform(valid_readings.select("*", features))
    )
    return scored.select(
        *readings.columns, severity_to_rating(col("prediction")).alias("predicted_risk")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row per actual rating, with a count column for each predicted rating."""
    counts = [
        count_if(col("predicted_risk") == rating).alias(rating) for rating in RATINGS
    ]
    return (
        predictions.filter(has_rating(*RATINGS))
        .groupBy("wildfire_risk")
        .agg(*counts)
        .orderBy(severity())
    )
