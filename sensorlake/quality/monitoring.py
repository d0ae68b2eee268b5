"""Monitoring reports that diagnose quality gate failures and give early warning of them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    unix_date,
)

from sensorlake.functions.metrics import METRIC_NAMES, METRICS
from sensorlake.operators.days import calendar_window
from sensorlake.operators.repeats import split_duplicate_candidates
from sensorlake.quality.checks import (
    DAILY_READING_KEY,
    ROW_CHECKS,
    SENSOR_DAY_KEY,
    defect_counts,
)
from sensorlake.schemas import DATE, LONG, STRING, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.partitioned import PartitionedTable

_DEFECT_COLUMNS = [check.measure for check in ROW_CHECKS]


def feed_metrics_table(lake: Lake) -> PartitionedTable:
    """Return the table that stores `feed_metrics`, partitioned by day."""
    count_columns = dict.fromkeys(["row_count", "sensor_count", *_DEFECT_COLUMNS], LONG)
    return lake.table(
        "quality/feed_metrics",
        schema_of(run_date=DATE, feed_id=STRING, **count_columns),
    )


def feed_metrics(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute daily row, null and out-of-range counts per feed. Unregistered sensors get a null feed_id.

    Readings are pre-aggregated per sensor and day, so the join with the registry is small and has no hot key.
    """
    return (
        readings.groupBy("run_date", "sensor_id")
        .agg(*defect_counts())
        .join(sensors.select("sensor_id", "feed_id"), "sensor_id", "left")
        .groupBy("run_date", "feed_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("sensor_id").alias("sensor_count"),
            *(expr(f"sum({name}) AS {name}") for name in _DEFECT_COLUMNS),
        )
    )


def compute_bad_value_trend(
    readings: DataFrame, baseline_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Compute the daily bad-value rate per metric, flagged `degraded` above `factor` times the trailing baseline."""
    bad_counts = [
        expr(f"count(*) - count_if({metric.valid_sql}) AS {metric.name}")
        for metric in METRICS
    ]
    baseline_window = calendar_window("metric", "run_date", -baseline_days, -1)
    return (
        readings.groupBy("run_date")
        .agg(count("*").alias("row_count"), *bad_counts)
        .unpivot(["run_date", "row_count"], list(METRIC_NAMES), "metric", "bad_count")
        .select(
            "run_date",
            "metric",
            "row_count",
            "bad_count",
            expr("bad_count / row_count AS bad_rate"),
            (
                F.sum("bad_count").over(baseline_window)
                / F.sum("row_count").over(baseline_window)
            ).alias("baseline_rate"),
        )
        .withColumn(
            "degraded",
            coalesce(col("bad_rate") > col("baseline_rate") * factor, lit(False)),
        )
    )


def duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return the keys duplicated within a day. One variant means exact duplicates; more mean conflicting values."""
    _, candidates = split_duplicate_candidates(readings, SENSOR_DAY_KEY)
    return (
        candidates.groupBy(*DAILY_READING_KEY, *METRIC_NAMES, "wildfire_risk")
        .agg(
            count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
        .groupBy(*DAILY_READING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .filter("copies > 1")
    )


def find_missing_date_ranges(
    readings: DataFrame, documents: DataFrame, lag_days: int = 1
) -> DataFrame:
    """Find date ranges to backfill in Bronze or Silver, excluding the last `lag_days`, which may still arrive."""
    bronze = documents.selectExpr("run_date", "true AS in_bronze")
    silver = readings.selectExpr("run_date", "false AS in_bronze")
    date_coverage = (
        bronze.union(silver)
        .distinct()
        .selectExpr(
            "min(run_date) AS first_day",
            f"date_sub(max(run_date), {lag_days}) AS last_day",
            "collect_list(run_date) FILTER (WHERE in_bronze) AS bronze",
            "collect_list(run_date) FILTER (WHERE NOT in_bronze) AS silver",
        )
    )
    missing_days = (
        date_coverage.filter("first_day <= last_day")
        .selectExpr(
            "sequence(first_day, last_day) AS expected",
            "stack(2, 'bronze', bronze, silver, 'silver', silver, bronze) AS (layer, present, in_other)",
        )
        .selectExpr(
            "layer", "in_other", "explode(array_except(expected, present)) AS day"
        )
        .selectExpr("layer", "day", "array_contains(in_other, day) AS in_other")
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    island_id = unix_date("day") - row_number().over(
        Window.partitionBy("layer").orderBy("day")
    )
    return (
        missing_days.withColumn("stretch", island_id)
        .groupBy("layer", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            count_if("in_other").cast("int").alias("days_in_other_layer"),
        )
        .drop("stretch")
    )
