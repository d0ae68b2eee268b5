"""Derive sensor zone assignments from readings and reconcile them against the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from sensorlake.fleet.series import aggregate_sensor_points
from sensorlake.functions.clock import SECONDS_PER_DAY, time_slot
from sensorlake.operators.sequences import find_runs, with_sum_before
from sensorlake.sources.scratch import materialize


def reconcile_registry(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Classify each sensor in the registry or the readings as unlisted, never_reported, zone_differs or ok."""
    observed_sensors = (
        readings.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id", "zone_id")
        .agg(count("*").alias("readings"), F.max("timestamp").alias("latest"))
        .groupBy("sensor_id")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.max("latest").alias("last_seen"),
            expr(
                """min_by(zone_id, struct(-unix_micros(latest), zone_id))
                      FILTER (WHERE zone_id IS NOT NULL AND latest IS NOT NULL) AS reported_zone"""
            ),
        )
    )
    registered_sensors = sensors.selectExpr(
        "sensor_id", "zone_id AS listed_zone", "true AS listed"
    )
    return observed_sensors.join(registered_sensors, "sensor_id", "full").selectExpr(
        "sensor_id",
        "coalesce(reading_count, 0) AS reading_count",
        "last_seen",
        "listed_zone",
        "reported_zone",
        """CASE WHEN listed IS NULL THEN 'unlisted'
                WHEN reading_count IS NULL THEN 'never_reported'
                WHEN listed_zone != reported_zone THEN 'zone_differs'
                ELSE 'ok' END AS status""",
    )


def build_zone_periods(readings: DataFrame) -> DataFrame:
    """Build each sensor's SCD Type 2 zone history, with versioned, contiguous, non-overlapping validity periods."""
    points = aggregate_sensor_points(
        readings.filter("zone_id IS NOT NULL"), F.min("zone_id").alias("zone_id")
    )
    periods = materialize(find_runs(points, "sensor_id", "zone_id"))
    return with_sum_before(
        periods,
        "sensor_id",
        ["started_at"],
        time_slot("started_at", SECONDS_PER_DAY),
        lit(1),
    ).selectExpr(
        "sensor_id",
        "int(sum_before + 1) AS version",
        "zone_id",
        "started_at AS valid_from",
        "next_at AS valid_to",
        "point_count AS instant_count",
    )
