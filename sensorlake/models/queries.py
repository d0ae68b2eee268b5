"""Queries that train and apply the models on the tables in a data directory.

Predictive models are trained on the days before `first_scored_day` and evaluated from that day onwards.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from sensorlake.functions.metrics import WEATHER_METRICS
from sensorlake.models import (
    alert_forecast,
    faults,
    humidity,
    microclimates,
    risk_level,
)
from sensorlake.sources.scratch import materialize, scratch_path
from sensorlake.sources.tables import read_table

FIRST_SCORED_DAY = date(2025, 9, 8)


def risk_level_classifier(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict each holdout reading's risk rating from its weather metrics, and print the confusion matrix."""
    readings = read_table(spark, data_dir, "readings")
    path = scratch_path(spark, "risk-level")
    risk_level.train(readings.filter(col("run_date") < first_scored_day), path)
    predictions = risk_level.predict(
        readings.filter(col("run_date") >= first_scored_day), path
    )
    risk_level.confusion_matrix(predictions).show()
    metrics = [metric.name for metric in WEATHER_METRICS]
    return predictions.select(
        "sensor_id", "timestamp", *metrics, "wildfire_risk", "predicted_risk"
    )


def zone_alert_forecast(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Forecast next-day alerts for each zone, and print the evaluation metrics."""
    zone_days = materialize(
        alert_forecast.build_zone_day_features(read_table(spark, data_dir, "readings"))
    )
    path = scratch_path(spark, "alert-forecast")
    # Labels come from the next day, which must also precede the holdout period to avoid leakage.
    alert_forecast.train(zone_days.filter(date_add("date", 1) < first_scored_day), path)
    forecasts = alert_forecast.forecast(
        zone_days.filter(col("date") >= first_scored_day), path
    )
    alert_forecast.evaluate_forecasts(forecasts).show()
    return forecasts


def humidity_imputation(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Estimate each holdout reading's humidity without using the observed value, and print the error metrics."""
    readings = read_table(spark, data_dir, "readings")
    path = scratch_path(spark, "humidity")
    humidity.train(readings.filter(col("run_date") < first_scored_day), path)
    estimates = humidity.estimate(
        readings.filter(col("run_date") >= first_scored_day), path
    )
    humidity.evaluate_estimates(estimates).show()
    return estimates.select(
        "sensor_id", "timestamp", "temperature_f", "observed_pct", "estimated_pct"
    )


def microclimate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sensors into four groups of similar climate."""
    climates = materialize(
        microclimates.build_climate_profiles(read_table(spark, data_dir, "readings"))
    )
    path = scratch_path(spark, "microclimates")
    microclimates.train(climates, path)
    return microclimates.assign(climates, path)


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn baseline sensor behaviour, and rank each day's sensors by anomaly score."""
    readings = read_table(spark, data_dir, "readings")
    sensors = read_table(spark, data_dir, "sensors")
    signals = materialize(faults.build_sensor_day_signals(readings, sensors))
    path = scratch_path(spark, "faults")
    faults.train(signals, path)
    return faults.score(signals, path)
