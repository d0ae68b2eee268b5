"""Estimate each sensor's battery drain rate since its last recharge and its remaining battery life.

To avoid sorting a sensor's full history, each day is aggregated to the sufficient statistics for linear regression.
The daily statistics for the current charge cycle are then combined exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    min_by,
)

from sensorlake.fleet.series import aggregate_sensor_points
from sensorlake.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND, time_slot
from sensorlake.functions.metrics import BATTERY

RECHARGE_JUMP_PCT = 20
MIN_POINTS = 12
MIN_DRAIN_PER_DAY = 0.01


def _is_recharge(previous_level: Column, current_level: Column) -> Column:
    increase = current_level - previous_level
    return coalesce(
        (increase > RECHARGE_JUMP_PCT) & (F.round(increase, 1) > RECHARGE_JUMP_PCT),
        lit(False),
    )


def _summarise_daily_battery(readings: DataFrame) -> DataFrame:
    """Compute first and last level, recharge count and regression statistics since the last recharge per sensor-day."""
    ordered_window = Window.partitionBy("sensor_id", "day").orderBy("timestamp")
    full_day_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    since_recharge_filter = (
        "FILTER (WHERE last_recharge IS NULL OR timestamp >= last_recharge)"
    )
    return (
        aggregate_sensor_points(
            readings.filter(BATTERY.is_valid()), F.min(BATTERY.name).alias("level")
        )
        .withColumn("day", time_slot("timestamp", SECONDS_PER_DAY))
        .withColumn(
            "recharge", _is_recharge(lag("level").over(ordered_window), col("level"))
        )
        .withColumn(
            "last_recharge",
            expr("max(if(recharge, timestamp, NULL))").over(full_day_window),
        )
        .withColumn(
            "time",
            expr(
                f"pmod(unix_micros(timestamp), {SECONDS_PER_DAY * MICROS_PER_SECOND}) / {SECONDS_PER_DAY * MICROS_PER_SECOND}"
            ),
        )
        .groupBy("sensor_id", "day")
        .agg(
            min_by("level", "timestamp").alias("first_level"),
            max_by("level", "timestamp").alias("last_level"),
            count_if("recharge").alias("recharges"),
            expr(f"min(timestamp) {since_recharge_filter} AS started_at"),
            expr(f"count(*) {since_recharge_filter} AS points"),
            expr(f"avg(time) {since_recharge_filter} AS mean_time"),
            expr(f"avg(level) {since_recharge_filter} AS mean_level"),
            expr(f"var_pop(time) {since_recharge_filter} AS variance"),
            expr(f"covar_pop(time, level) {since_recharge_filter} AS covariance"),
        )
    )


def forecast_battery_drain(readings: DataFrame) -> DataFrame:
    """Return each sensor's recharge count, least-squares daily drain for the current cycle, and days remaining."""
    ordered_window = Window.partitionBy("sensor_id").orderBy("day")
    full_history_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_overnight_recharge = _is_recharge(
        lag("last_level").over(ordered_window), col("first_level")
    )

    def centre_on_last_day(column: str) -> Column:
        return col(column) - last(column).over(full_history_window)

    # Centre on the last day's means to keep the pooled sums small and numerically stable.
    current_cycle = (
        _summarise_daily_battery(readings)
        .withColumn("recharges", col("recharges") + is_overnight_recharge.cast("int"))
        .withColumns(
            {
                "recharge_count": F.sum("recharges").over(full_history_window),
                "recharge_day": expr("max(if(recharges > 0, day, NULL))").over(
                    full_history_window
                ),
                "x": centre_on_last_day("day") + centre_on_last_day("mean_time"),
                "y": centre_on_last_day("mean_level"),
            }
        )
        .filter("recharge_day IS NULL OR day >= recharge_day")
    )
    return (
        current_cycle.groupBy("sensor_id", "recharge_count")
        .agg(
            F.min("started_at").alias("cycle_start"),
            F.sum("points").alias("point_count"),
            max_by("last_level", "day").alias("last_battery_pct"),
            expr(
                "sum(points * (covariance + x * y)) - sum(points * x) * sum(points * y) / sum(points) AS sxy"
            ),
            expr(
                "sum(points * (variance + x * x)) - sum(points * x) * sum(points * x) / sum(points) AS sxx"
            ),
        )
        .selectExpr(
            "* EXCEPT (sxy, sxx)",
            f"CASE WHEN point_count >= {MIN_POINTS} THEN 0 - try_divide(sxy, sxx) END AS drain_per_day",
            f"CASE WHEN drain_per_day > {MIN_DRAIN_PER_DAY} THEN last_battery_pct / drain_per_day END AS days_left",
        )
    )
