"""Alert reports that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.alerts.episodes import build_alert_episodes, compute_risk_transitions
from sensorlake.alerts.spread import danger_areas, trace_waves
from sensorlake.alerts.witnesses import corroborate
from sensorlake.sources.tables import read_table


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alert readings into episodes per sensor."""
    return build_alert_episodes(read_table(spark, data_dir, "readings"))


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-zone transition probabilities between consecutive risk ratings."""
    return compute_risk_transitions(read_table(spark, data_dir, "readings"))


def corroborated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, count the nearby sensors that alerted at about the same time."""
    return corroborate(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


def alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify daily danger areas as connected components of alerting sensors."""
    return danger_areas(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


def alert_spread_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each wave of alerts back to its origin."""
    return trace_waves(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )
