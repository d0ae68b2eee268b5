"""Risk escalation lead times: match each CRITICAL reading with the HIGH readings shortly before it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    isnotnull,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.fleet.series import filter_sensor_readings
from sensorlake.functions.clock import (
    SECONDS_PER_HOUR,
    follows_within,
    seconds_between,
    time_slot,
    utc_date,
)
from sensorlake.functions.ratings import is_alert, has_rating
from sensorlake.schemas import DATE, LONG, STRING, TIMESTAMP, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.streaming.sinks import Journal, batch_version, for_each_batch

MAX_LEAD_SECONDS = 3 * SECONDS_PER_HOUR


def _matches_journal(lake: Lake) -> Journal:
    schema = schema_of(
        date=DATE,
        sensor_id=STRING,
        critical_at=TIMESTAMP,
        warning_at=TIMESTAMP,
        lead_seconds=LONG,
    )
    return Journal(lake.spark, lake.path("live/escalations"), schema)


def risk_escalations(lake: Lake) -> DataFrame:
    """Return the stored matches, dated by their critical reading.

    An unmatched critical reading has a row with a null warning_at until a matching warning arrives.
    """
    warning_count = count("warning_at").over(
        Window.partitionBy("date", "sensor_id", "critical_at")
    )
    matches = _matches_journal(lake).read().withColumn("warnings", warning_count)
    return matches.filter("warning_at IS NOT NULL OR warnings = 0").drop("warnings")


def maintain_escalations(lake: Lake, readings: DataFrame) -> DataStreamWriter:
    """Append each match once, in the first batch in which both of its readings are available.

    The state groups each sensor's alerts into time slots of `MAX_LEAD_SECONDS`, with warnings replicated into the
    next slot. A batch processes only the slots it updates and does not read previous output.
    """
    slot = time_slot("timestamp", MAX_LEAD_SECONDS)
    is_warning = has_rating("HIGH")
    alert_event = struct("timestamp", "stamp")
    slots = (
        filter_sensor_readings(readings)
        .filter(is_alert())
        .withColumn("stamp", batch_version())
        .withColumn("slot", explode(sequence(slot, slot + is_warning.cast("int"))))
        .groupBy("sensor_id", "slot")
        .agg(
            collect_set(when(is_warning, alert_event)).alias("warnings"),
            collect_set(when(~is_warning, alert_event)).alias("criticals"),
            F.max("stamp").alias("now"),
        )
    )
    return for_each_batch(
        _find_new_matches(slots), _matches_journal(lake), _matches_journal(lake).record
    ).outputMode("update")


def _find_new_matches(slots: DataFrame) -> DataFrame:
    """Match new critical readings with all warnings in their slot, and previously seen ones with new warnings only."""
    criticals = slots.selectExpr(
        "sensor_id",
        "array_distinct(warnings.timestamp) AS all_warnings",
        "array_except(warnings.timestamp, filter(warnings, seen -> seen.stamp < now).timestamp) AS new_warnings",
        "filter(criticals, seen -> seen.stamp < now).timestamp AS known",
        "explode(array_distinct(criticals.timestamp)) AS critical_at",
    )
    is_new = ~array_contains("known", col("critical_at"))
    preceding = F.filter(
        when(is_new, col("all_warnings")).otherwise(col("new_warnings")),
        lambda warning: (warning < col("critical_at"))
        & follows_within(warning, "critical_at", MAX_LEAD_SECONDS),
    )
    matches = criticals.withColumn("warning_at", explode_outer(preceding)).filter(
        is_new | isnotnull("warning_at")
    )
    lead_seconds = seconds_between("warning_at", "critical_at")
    return matches.withColumns(
        {"date": utc_date("critical_at"), "lead_seconds": lead_seconds}
    )
