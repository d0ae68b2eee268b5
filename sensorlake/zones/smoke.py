"""Smoke (PM2.5) exposure and baseline levels per zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from sensorlake.functions.clock import SECONDS_PER_HOUR, slot_start, time_slot
from sensorlake.functions.metrics import SMOKE
from sensorlake.operators.clipping import sigma_clip
from sensorlake.zones.weather import filter_zone_readings


def compute_trailing_exposure(readings: DataFrame, min_hours: int = 18) -> DataFrame:
    """Compute the trailing 24-hour mean and maximum of hourly PM2.5 averages, per zone and hour.

    The mean is null if fewer than `min_hours` hours in the window have data.
    """
    window_24h = Window.partitionBy("zone_id").orderBy("hour").rangeBetween(-23, 0)
    hours_covered = count("*").over(window_24h)
    return (
        filter_zone_readings(readings)
        .filter(SMOKE.is_valid())
        .groupBy("zone_id", time_slot("timestamp", SECONDS_PER_HOUR).alias("hour"))
        .agg(avg(SMOKE.name).alias("hour_pm25"))
        .select(
            "zone_id",
            slot_start(col("hour"), SECONDS_PER_HOUR).alias("hour_start"),
            "hour_pm25",
            hours_covered.cast("int").alias("hours_covered"),
            when(hours_covered >= min_hours, avg("hour_pm25").over(window_24h)).alias(
                "day_pm25"
            ),
            F.max("hour_pm25").over(window_24h).alias("peak_hour_pm25"),
        )
    )


def compute_smoke_baseline(readings: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute each zone's baseline PM2.5 level by sigma-clipping plumes and other outliers until convergence."""
    valid_readings = readings.filter(col("zone_id").isNotNull() & SMOKE.is_valid())
    return sigma_clip(
        valid_readings.selectExpr("zone_id AS key", f"{SMOKE.name} AS value"), n_sigma
    ).selectExpr(
        "key AS zone_id",
        "value_count",
        "kept_count",
        "int(passes) AS rounds",
        "mean AS baseline_pm25",
        "stddev AS stddev_pm25",
        "greatest AS max_kept_pm25",
    )
