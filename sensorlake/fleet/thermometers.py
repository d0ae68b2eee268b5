"""Detect thermometer faults that the quality gate misses because the values stay within the valid range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, trunc, when

from sensorlake.fleet.series import aggregate_sensor_points, filter_sensor_readings
from sensorlake.functions.clock import SECONDS_PER_HOUR, slot_start, time_slot, utc_date
from sensorlake.functions.metrics import TEMPERATURE
from sensorlake.operators.joins import join_null_safe
from sensorlake.operators.quantiles import median, with_ranks
from sensorlake.operators.sequences import find_runs, with_adjacent_values


def _aggregate_temperature_points(readings: DataFrame) -> DataFrame:
    return aggregate_sensor_points(
        readings.filter(TEMPERATURE.is_valid()),
        F.max("temperature_f").alias("temperature_f"),
    )


def stuck_runs(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of at least `min_points` consecutive identical temperatures per sensor."""
    runs = find_runs(
        _aggregate_temperature_points(readings),
        "sensor_id",
        "temperature_f",
        keep=f"point_count >= {min_points}",
    )
    return runs.select(
        "sensor_id", "started_at", "ended_at", "point_count", "temperature_f"
    )


def spikes(
    readings: DataFrame, jump_f: float = 15.0, reach_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find readings more than `jump_f` above, or below, both the previous and next readings."""
    deltas = [
        F.round(col("temperature_f") - col(neighbour), 2)
        for neighbour in ("previous", "next")
    ]
    direction = when(least(*deltas) > jump_f, "up").when(
        greatest(*deltas) < -jump_f, "down"
    )
    return (
        with_adjacent_values(
            _aggregate_temperature_points(readings),
            ["sensor_id"],
            "temperature_f",
            reach_seconds,
        )
        # Apply a cheap pre-filter to skip decimal rounding for most rows.
        .filter(
            f"abs(temperature_f - previous) > {jump_f - 1} AND abs(temperature_f - next) > {jump_f - 1}"
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
        .withColumnsRenamed({"previous": "previous_f", "next": "next_f"})
    )


def compute_peer_bias(
    readings: DataFrame, min_sensors: int = 3, tolerance_f: float = 5.0
) -> DataFrame:
    """Compare each sensor's weekly mean temperature with the mean of its zone's hourly medians to flag likely drift."""
    zone_hour_keys = ["zone_id", "hour"]
    hourly_temperatures = (
        filter_sensor_readings(readings)
        .filter(col("zone_id").isNotNull() & TEMPERATURE.is_valid())
        .groupBy(
            "sensor_id",
            "zone_id",
            time_slot("timestamp", SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.max("temperature_f").alias("value"))
    )
    zone_medians = (
        with_ranks(
            hourly_temperatures.groupBy(*zone_hour_keys, "value").count(),
            zone_hour_keys,
            "value",
        )
        .filter(col("value_count") >= min_sensors)
        .groupBy(*zone_hour_keys)
        .agg(median("value").alias("zone_median"))
    )
    week_start = trunc(
        utc_date(slot_start(col("hour"), SECONDS_PER_HOUR)), "week"
    ).alias("week_start")
    return (
        join_null_safe(hourly_temperatures, zone_medians, zone_hour_keys)
        .groupBy("sensor_id", "zone_id", week_start)
        .agg(
            count("*").alias("hour_count"),
            avg("value").alias("sensor_mean_f"),
            avg("zone_median").alias("zone_mean_f"),
        )
        .withColumn(
            "suspect", expr("abs(round(sensor_mean_f - zone_mean_f, 6))") > tolerance_f
        )
    )
