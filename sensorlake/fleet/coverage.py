"""Sensor coverage: data completeness, outages, backup sensors and interpolation of short gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lead,
    lit,
    row_number,
)

from sensorlake.fleet.series import filter_sensor_readings
from sensorlake.functions.clock import (
    SECONDS_PER_HOUR,
    follows_within,
    seconds_between,
    slot_start,
    time_slot,
    utc_date,
    utc_hour,
)
from sensorlake.functions.metrics import METRIC_NAMES, TEMPERATURE, all_finite
from sensorlake.functions.rounding import percentage
from sensorlake.operators.days import build_date_spine, cross_join_days
from sensorlake.operators.joins import join_null_safe
from sensorlake.operators.sequences import aggregate_time_slots
from sensorlake.operators.spatial import find_nearest_candidates, get_located_sensors
from sensorlake.sources.scratch import materialize


def completeness(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count the hours with any reading and the hours with all five metrics, per registered sensor and date."""
    # Encode each day's hours as an integer bitmask to avoid a distinct aggregate.
    daily_counts = (
        filter_sensor_readings(readings)
        .withColumns(
            {"date": utc_date(), "hour": utc_hour(), "whole": all_finite(*METRIC_NAMES)}
        )
        .groupBy("sensor_id", "date")
        .agg(
            count("*").alias("reading_count"),
            expr("bit_count(bit_or(shiftleft(1, hour))) AS hours_reported"),
            expr(
                "bit_count(bit_or(shiftleft(1, hour)) FILTER (WHERE whole)) AS hours_complete"
            ),
        )
    )
    return (
        cross_join_days(
            sensors.select("sensor_id", "feed_id"), build_date_spine(readings), "date"
        )
        .join(daily_counts, ["sensor_id", "date"], "left")
        .fillna(0)
        .withColumn("completeness_pct", percentage(col("hours_complete"), lit(24)))
    )


def find_outages(readings: DataFrame, min_gap_seconds: int = 5400) -> DataFrame:
    """Find reporting gaps longer than `min_gap_seconds`. Ongoing gaps are measured to the fleet's latest reading."""
    sensor_readings = filter_sensor_readings(readings)
    next_reading_at = lead("first_at").over(
        Window.partitionBy("sensor_id").orderBy("slot")
    )
    return (
        aggregate_time_slots(sensor_readings, ["sensor_id"], min_gap_seconds)
        .select(
            "sensor_id",
            col("last_at").alias("gap_start"),
            next_reading_at.alias("gap_end"),
        )
        .withColumn(
            "silent_until",
            coalesce("gap_end", sensor_readings.agg(F.max("timestamp")).scalar()),
        )
        .filter(~follows_within("gap_start", "silent_until", min_gap_seconds))
        .withColumns(
            {
                "gap_seconds": seconds_between("gap_start", "silent_until"),
                "ongoing": isnull("gap_end"),
            }
        )
        .drop("silent_until")
    )


def interpolate_hourly_temperatures(
    readings: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Compute each sensor's hourly mean temperature, linearly interpolating gaps of up to `max_gap_hours`."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    hourly_means = (
        filter_sensor_readings(readings)
        .filter(TEMPERATURE.is_valid())
        .groupBy("sensor_id", time_slot("timestamp", SECONDS_PER_HOUR).alias("hour"))
        .agg(count("*").alias("readings"), avg("temperature_f").alias("mean"))
        .withColumns(
            {
                "to_next": lead("hour").over(sensor_window) - col("hour"),
                "next_mean": lead("mean").over(sensor_window),
            }
        )
    )
    steps_sql = f"explode(sequence(0L, if(to_next - 1 <= {max_gap_hours}, to_next - 1, 0L))) AS step"
    return hourly_means.selectExpr("*", steps_sql).select(
        "sensor_id",
        slot_start(col("hour") + col("step"), SECONDS_PER_HOUR).alias("hour_start"),
        expr("if(step = 0, readings, 0) AS reading_count"),
        expr(
            "if(step = 0, mean, mean + (next_mean - mean) * step / to_next) AS temperature_f"
        ),
        expr("step > 0 AS filled"),
    )


def find_nearest_backups(
    readings: DataFrame,
    sensors: DataFrame,
    radius_km: float = 5.0,
    max_backups: int = 3,
) -> DataFrame:
    """For each day's silent sensors, the nearest that did report. Place 0 marks a blind spot: none is in reach.

    The search runs between sites, and a site offers only as many sensors as anyone can need.
    """
    located_sensors = get_located_sensors(sensors).select(
        "sensor_id", "site", "latitude", "longitude"
    )
    active_sensors = (
        readings.select("run_date", "sensor_id")
        .distinct()
        .withColumn("active", lit(True))
    )
    sensor_days = materialize(
        cross_join_days(located_sensors, readings).join(
            active_sensors, ["run_date", "sensor_id"], "left"
        )
    )
    inactive_sensors = sensor_days.filter("active IS NULL")
    site_day_keys = ["run_date", "site"]
    candidates = (
        sensor_days.filter("active")
        .withColumn(
            "turn",
            row_number().over(Window.partitionBy(*site_day_keys).orderBy("sensor_id")),
        )
        .filter(col("turn") <= max_backups)
        .selectExpr(
            "run_date",
            "sensor_id AS backup_id",
            "latitude AS near_latitude",
            "longitude AS near_longitude",
        )
    )
    sites = inactive_sensors.select(*site_day_keys, "latitude", "longitude").distinct()
    distance_rank = row_number().over(
        Window.partitionBy(*site_day_keys).orderBy("distance_km", "backup_id")
    )
    ranked = find_nearest_candidates(
        sites, candidates, radius_km, max_backups, on=["run_date"]
    ).withColumn("place", distance_rank)
    backups = ranked.filter(col("place") <= max_backups).select(
        *site_day_keys, "place", "backup_id", "distance_km"
    )
    return join_null_safe(inactive_sensors, backups, site_day_keys, "left").selectExpr(
        "run_date",
        "sensor_id",
        "coalesce(place, 0) AS place",
        "backup_id",
        "distance_km",
    )
