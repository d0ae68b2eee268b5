"""Per-sensor time series analysis: alert episodes and risk rating transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, when

from sensorlake.fleet.series import aggregate_sensor_points, filter_sensor_readings
from sensorlake.functions.clock import SECONDS_PER_HOUR, follows_within
from sensorlake.functions.ratings import (
    RATINGS,
    is_alert,
    has_rating,
    severity_to_rating,
    severity,
)
from sensorlake.operators.sequences import find_runs, with_adjacent_values


def build_alert_episodes(
    readings: DataFrame, max_gap_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize each sensor's consecutive alerts into episodes, labelled cleared, signal_lost or open."""
    points = aggregate_sensor_points(
        readings.filter("wildfire_risk IS NOT NULL"),
        bool_or(is_alert()).alias("alerting"),
        bool_or(has_rating("CRITICAL")).cast("int").alias("critical_count"),
    )
    end_status = (
        when(isnull("next_at"), "open")
        .when(follows_within("ended_at", "next_at", max_gap_seconds), "cleared")
        .otherwise("signal_lost")
    )
    return find_runs(
        points,
        "sensor_id",
        "alerting",
        max_gap_seconds,
        ["critical_count"],
        keep="alerting",
    ).select(
        "sensor_id",
        "started_at",
        "ended_at",
        col("point_count").alias("instant_count"),
        "critical_count",
        end_status.alias("ending"),
    )


def compute_risk_transitions(
    readings: DataFrame, max_gap_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compute per-zone counts and probabilities of transitions between consecutive ratings at the same sensor."""
    series_keys = ["zone_id", "sensor_id"]
    points = (
        filter_sensor_readings(readings)
        .filter(col("zone_id").isNotNull() & has_rating(*RATINGS))
        .groupBy(*series_keys, "timestamp")
        .agg(F.max(severity()).alias("level"))
    )
    return (
        with_adjacent_values(points, series_keys, "level", max_gap_seconds)
        .filter("previous IS NOT NULL")
        .groupBy("zone_id", "previous", "level")
        .count()
        .select(
            "zone_id",
            severity_to_rating(col("previous")).alias("from_risk"),
            severity_to_rating(col("level")).alias("to_risk"),
            col("count").alias("transition_count"),
            (
                col("count")
                / F.sum("count").over(Window.partitionBy("zone_id", "previous"))
            ).alias("probability"),
        )
    )
