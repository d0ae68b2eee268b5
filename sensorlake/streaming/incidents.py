"""Sessionize streaming alerts into incidents per zone. A late row may extend an incident or merge two."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.functions.clock import SECONDS_PER_HOUR, follows_within, utc_date
from sensorlake.functions.ratings import is_alert, has_rating
from sensorlake.operators.days import days_array, collect_run_dates
from sensorlake.operators.joins import join_null_safe
from sensorlake.operators.sequences import aggregate_time_slots
from sensorlake.schemas import DATE, LONG, STRING, TIMESTAMP, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.layouts import DayLayout
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.rewrites import recover_rewrites, rewrite_partitions
from sensorlake.sources.scratch import ScratchFolder
from sensorlake.streaming.sinks import Journal, for_each_batch
from sensorlake.zones.weather import filter_zone_readings

# Maximum gap between alerts in an incident. It divides a day evenly, so no slot of this length crosses midnight.
GAP_SECONDS = 2 * SECONDS_PER_HOUR

_COUNT_COLUMNS = {"alert_count": LONG, "critical_count": LONG}
_SPANS_SCHEMA = schema_of(
    date=DATE,
    zone_id=STRING,
    sensor_id=STRING,
    slot=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    **_COUNT_COLUMNS,
)
_INCIDENTS_SCHEMA = schema_of(
    date=DATE,
    zone_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    **_COUNT_COLUMNS,
    sensor_count=LONG,
)


def zone_incidents_table(lake: Lake) -> PartitionedTable:
    """Return the incidents table, partitioned by last alert date so open incidents are in the latest partitions."""
    return lake.table("live/incidents", _INCIDENTS_SCHEMA, layout=DayLayout("date"))


def maintain_incidents(lake: Lake, readings: DataFrame) -> DataStreamWriter:
    """Update incidents incrementally, recomputing only those in each batch's zones and on or near its dates."""
    table = zone_incidents_table(lake)
    journal = Journal(lake.spark, f"{table.path}_journal", _SPANS_SCHEMA)

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        recover_rewrites(table)
        counts = [
            count("*").alias("alert_count"),
            count_if(has_rating("CRITICAL")).alias("critical_count"),
        ]
        spans = aggregate_time_slots(
            alerts, ["zone_id", "sensor_id"], GAP_SECONDS, *counts
        )
        with ScratchFolder(lake.spark, "incidents") as scratch:
            spans = scratch.store(spans.withColumn("date", utc_date("first_at")))
            if batch_days := journal.record(spans, batch_id):
                recompute_incidents(
                    spans.select("zone_id").distinct().withColumn("alerted", lit(True)),
                    batch_days,
                )

    def recompute_incidents(zones: DataFrame, batch_days: list[date]) -> None:
        overlaps = arrays_overlap(_days_covered(GAP_SECONDS), days_array(batch_days))
        existing = table.read(
            day
            for day in table.partitions()
            if min(batch_days) - day <= timedelta(days=1)
        )
        reopened = (
            existing.filter(overlaps)
            .join(zones, "zone_id")
            .select(explode(_days_covered(0)).alias("run_date"))
        )
        days = {*batch_days, *collect_run_dates(reopened)}
        recomputed = _sessionize_incidents(
            journal.read(days).join(zones, "zone_id", "left_semi")
        ).filter(overlaps)
        rewrite_days = [
            day for day in days if min(batch_days) - day <= timedelta(days=1)
        ]
        unaffected = (
            table.read(rewrite_days)
            .join(zones, "zone_id", "left")
            .filter(isnull("alerted") | ~overlaps)
        )
        rewrite_partitions(
            table, unaffected.drop("alerted").unionByName(recomputed), rewrite_days
        )

    return for_each_batch(
        filter_zone_readings(readings).filter(is_alert()), table, process_batch
    )


def _days_covered(margin_seconds: int) -> Column:
    margin = expr(f"INTERVAL {margin_seconds} SECONDS")
    return sequence(
        utc_date(col("started_at") - margin), utc_date(col("ended_at") + margin)
    )


def _sessionize_incidents(spans: DataFrame) -> DataFrame:
    """Sessionize each zone's time slots into incidents.

    Slots are pre-aggregated, so the window processes one row per slot regardless of how many sensors alerted.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("slot")
    is_within_gap = follows_within(
        lag("last_at").over(zone_window), "first_at", GAP_SECONDS
    )
    incident_starts = (
        spans.groupBy("zone_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opens_at", when(is_within_gap, None).otherwise(col("first_at")))
        .select(
            "zone_id", "slot", F.max("opens_at").over(zone_window).alias("started_at")
        )
    )
    return (
        join_null_safe(spans, incident_starts, ["zone_id", "slot"])
        .groupBy("zone_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            count_distinct("sensor_id").alias("sensor_count"),
        )
        .withColumn("date", utc_date("ended_at"))
    )
