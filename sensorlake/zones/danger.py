"""Wildfire risk per zone: daily rankings and trailing seven-day trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from sensorlake.functions.clock import utc_date
from sensorlake.functions.metrics import HUMIDITY
from sensorlake.functions.ratings import is_alert, has_rating
from sensorlake.functions.rounding import percentage
from sensorlake.operators.days import calendar_window
from sensorlake.zones.weather import filter_zone_readings


def compute_trailing_week(readings: DataFrame) -> DataFrame:
    """Compute the trailing seven-day alert share and mean humidity, and consecutive alert days, per zone and date."""
    daily_stats = (
        filter_zone_readings(readings)
        .groupBy("zone_id", utc_date().alias("date"))
        .agg(
            count_if(is_alert()).alias("alert_count"),
            count("wildfire_risk").alias("rated"),
            F.sum(HUMIDITY.if_valid()).alias("humidity_sum"),
            count(HUMIDITY.if_valid()).alias("humidity_count"),
        )
    )
    week = calendar_window("zone_id", "date", -6, 0)
    prev_day_alerts = F.sum("alert_count").over(
        calendar_window("zone_id", "date", -1, -1)
    )
    trailing_stats = daily_stats.select(
        "zone_id",
        "date",
        "alert_count",
        count("*").over(week).cast("int").alias("week_days"),
        percentage(F.sum("alert_count").over(week), F.sum("rated").over(week)).alias(
            "week_alert_pct"
        ),
        try_divide(
            F.sum("humidity_sum").over(week), F.sum("humidity_count").over(week)
        ).alias("week_humidity_pct"),
        when(coalesce(prev_day_alerts, lit(0)) == 0, col("date")).alias("fresh_start"),
    )
    streak_start = F.max("fresh_start").over(
        Window.partitionBy("zone_id").orderBy("date")
    )
    streak_days = when(
        col("alert_count") > 0, datediff("date", streak_start) + 1
    ).otherwise(0)
    return trailing_stats.withColumn("streak_days", streak_days).drop("fresh_start")


def rank_zones_by_alert_share(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` zones by alert share per date. Each task keeps only its local top N before the shuffle."""
    rank_window = Window.partitionBy("date").orderBy(
        desc("alert_share"), desc("critical_count"), "zone_id"
    )
    return (
        filter_zone_readings(readings)
        .filter("wildfire_risk IS NOT NULL")
        .groupBy(utc_date().alias("date"), "zone_id")
        .agg(
            count("*").alias("rated_count"),
            count_if(is_alert()).alias("alert_count"),
            count_if(has_rating("CRITICAL")).alias("critical_count"),
        )
        .filter("alert_count > 0")
        .withColumn("alert_share", col("alert_count") / col("rated_count"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "date",
            "place",
            "zone_id",
            "rated_count",
            "alert_count",
            "critical_count",
            "alert_share",
        )
    )
