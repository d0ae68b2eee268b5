"""Distinguish likely fires from isolated false alarms by counting nearby sensors that alerted at about the same time.

A self-join on alerts would be quadratic for frequently alerting sensors and dense areas. Instead, a sweep-line
algorithm runs on one timeline per group of sites. A time window slides backwards along the timeline, a running sum
counts the sensors in the window, and each nearby alert looks up the count at its own position.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, last, unix_micros, when

from sensorlake.fleet.series import filter_sensor_readings
from sensorlake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
)
from sensorlake.functions.ratings import is_alert
from sensorlake.operators.sequences import with_adjacent_values
from sensorlake.operators.spatial import build_neighbourhoods, get_located_sensors
from sensorlake.sources.scratch import materialize

_TIME_BUCKET_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND
_MARKS_PER_TASK = 250_000


def corroborate(
    readings: DataFrame,
    sensors: DataFrame,
    radius_km: float = 2.0,
    reach_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """For each alert, count other sensors alerting within `radius_km` and `reach_seconds`, with the earliest time."""
    reach_micros = reach_seconds * MICROS_PER_SECOND
    located_sensors = get_located_sensors(sensors)
    links = located_sensors.select("sensor_id", "site").join(
        build_neighbourhoods(located_sensors, radius_km).links, "site"
    )
    distinct_alerts = (
        filter_sensor_readings(readings)
        .filter(is_alert())
        .select("sensor_id", "timestamp")
        .distinct()
    )
    alert_times = distinct_alerts.withColumn("at", unix_micros("timestamp"))
    alerts = materialize(
        with_adjacent_values(alert_times, ["sensor_id"], "at", 2 * reach_seconds).drop(
            "timestamp", "next"
        )
    )
    alert_partitions, timeline_partitions = _estimate_partition_counts(alerts, links)
    first_witness_sql = (
        f"min(witness_at) FILTER (WHERE witness_at <= at + {reach_micros})"
    )
    return (
        _sweep_timelines(
            _build_timeline_events(
                alerts.join(links, "sensor_id"), reach_micros
            ).repartition(timeline_partitions, "group", "slice")
        )
        .repartition(alert_partitions, "sensor_id", "at")
        .groupBy("sensor_id", "at")
        .agg(
            # Subtract one to exclude the alerting sensor itself.
            expr("sum(sensors_in_range) - 1 AS witness_count"),
            expr(f"timestamp_micros({first_witness_sql}) AS first_witness_at"),
        )
        .selectExpr(
            "sensor_id",
            "timestamp_micros(at) AS timestamp",
            "witness_count",
            "first_witness_at",
        )
    )


def _estimate_partition_counts(alerts: DataFrame, links: DataFrame) -> list[int]:
    """Estimate partition counts for the alerts and their timeline events (about one event per alert and sensor link).

    Adaptive query execution can coalesce window partitions but never splits them, so they are sized from row counts.
    """
    alert_counts = alerts.groupBy("sensor_id").agg(F.count("*").alias("alerts"))
    sensor_stats = (
        links.groupBy("sensor_id")
        .agg(F.count("*").alias("links"))
        .join(alert_counts, "sensor_id")
    )
    row_counts = sensor_stats.selectExpr("sum(alerts)", "sum(alerts * links)").first()
    return [
        max(
            alerts.sparkSession.sparkContext.defaultParallelism,
            (count or 0) // _MARKS_PER_TASK,
        )
        for count in row_counts
    ]


def _build_timeline_events(linked_alerts: DataFrame, reach_micros: int) -> DataFrame:
    """Build each group's sweep-line events, bucketed by day. An event's `position` is the start of a time window.

    To count each sensor once, a group member's alert counts only in windows where it is that sensor's first alert:
    it emits a `change` of +1 at its own time and -1 at the earlier time `until`. An alert near the group emits a
    query event (change 0) at the start of the window centred on it.
    """
    events_sql = f"""if(is_member,
        array(named_struct('position', at, 'change', 1), named_struct('position', until, 'change', -1)),
        array(named_struct('position', at - {reach_micros}, 'change', 0)))"""
    buckets_sql = f"if(is_member, sequence(until div {_TIME_BUCKET_MICROS}, at div {_TIME_BUCKET_MICROS}), array((at - {reach_micros}) div {_TIME_BUCKET_MICROS}))"
    return (
        linked_alerts.selectExpr(
            "*", f"coalesce(previous, at - {2 * reach_micros + 1}) AS until"
        )
        .selectExpr("*", f"explode({buckets_sql}) AS slice")
        .selectExpr("group", "slice", "sensor_id", "at", f"inline({events_sql})")
    )


def _sweep_timelines(events: DataFrame) -> DataFrame:
    """Return query events (change 0) with the group's sensors_in_range and another sensor's next alert, witness_at."""
    descending_window = Window.partitionBy("group", "slice").orderBy(
        desc("position"), col("change") == 0, "sensor_id"
    )
    preceding_rows = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    running_state = events.withColumns(
        {
            "sensors_in_range": F.sum("change").over(preceding_rows),
            "earliest": last(
                expr("if(change = 1, struct(sensor_id, at), NULL)"), ignorenulls=True
            ).over(preceding_rows),
        }
    )
    # If the next alert is from the same sensor, use the last change of sensor_id to find the earliest from another.
    other_sensor_at = expr("if(earliest.sensor_id != sensor_id, earliest.at, NULL)")
    fallback_at = last(
        when(col("change") == 1, other_sensor_at), ignorenulls=True
    ).over(preceding_rows)
    return running_state.withColumn(
        "witness_at", coalesce(other_sensor_at, fallback_at)
    ).filter("change = 0")
