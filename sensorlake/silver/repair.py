"""Repair days that fail the quality gate by quarantining bad rows and removing duplicates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, struct, when

from sensorlake import schemas
from sensorlake.operators.days import is_clustered_by_day, date_filter
from sensorlake.operators.joins import fits_broadcast, join_sparse
from sensorlake.operators.repeats import find_duplicate_timestamps
from sensorlake.quality.checks import (
    DAILY_READING_KEY,
    DUPLICATE_CHECK_NO,
    READING_KEY,
    ROW_CHECKS,
    SENSOR_DAY_KEY,
)
from sensorlake.schemas import DATE, READING_FIELDS, STRING, TIMESTAMP, schema_of
from sensorlake.silver.casting import with_alert_flag
from sensorlake.sources.lake import Lake
from sensorlake.sources.layouts import LabelDayLayout
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.rewrites import recover_rewrites, rewrite_partitions
from sensorlake.sources.scratch import ScratchFolder, materialize

# Accepted and quarantined rows are partitions of the same table, so a single pass writes both.
_VALIDATED_FOLDER = "screened"
_VALIDATED_SCHEMA = schema_of(**schemas.SILVER_COLUMNS, reasons=STRING, outcome=STRING)
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


def accepted_readings_table(lake: Lake) -> PartitionedTable:
    """Return the table of rows that pass all row-level checks. Any job that reads Silver can use its folder."""
    return lake.table(f"{_VALIDATED_FOLDER}/outcome={_ACCEPTED}", schemas.SILVER)


def quarantine_table(lake: Lake) -> PartitionedTable:
    """Return the table of rejected rows, stored unchanged. `reasons` lists each row's failed check numbers."""
    schema = schema_of(
        run_date=DATE, **READING_FIELDS, ingested_at=TIMESTAMP, reasons=STRING
    )
    return lake.table(f"{_VALIDATED_FOLDER}/outcome={_QUARANTINED}", schema)


def filter_valid_rows(readings: DataFrame) -> DataFrame:
    """Return the rows that `quarantine_bad_rows` would accept."""
    valid_rows = readings.filter(
        " AND ".join(f"({check.failure_sql}) IS NOT TRUE" for check in ROW_CHECKS)
    )
    duplicates = materialize(
        find_duplicate_timestamps(readings, SENSOR_DAY_KEY)
        .select(*DAILY_READING_KEY)
        .dropna()
    )
    return join_sparse(valid_rows, duplicates, DAILY_READING_KEY, "left_anti")


def quarantine_bad_rows(lake: Lake, readings: DataFrame, days: Sequence[date]) -> None:
    """Validate the given days and write each row to either the accepted table or the quarantine table."""
    reasons = [
        f"if({check.failure_sql}, '{check.number}', NULL)" for check in ROW_CHECKS
    ]
    reasons.append(f"if(copies > 1, '{DUPLICATE_CHECK_NO}', NULL)")
    readings = readings.filter(date_filter(days))
    with ScratchFolder(lake.spark, "duplicates") as scratch:
        duplicates = scratch.store(find_duplicate_timestamps(readings, SENSOR_DAY_KEY))
        validated = (
            join_sparse(
                with_alert_flag(readings),
                duplicates,
                DAILY_READING_KEY,
                "left",
                gather_by="run_date",
            )
            .withColumn("reasons", expr(f"concat_ws(',', {', '.join(reasons)})"))
            .withColumn(
                "outcome", when(col("reasons") == "", _ACCEPTED).otherwise(_QUARANTINED)
            )
        )
        table = lake.table(
            _VALIDATED_FOLDER, _VALIDATED_SCHEMA, layout=LabelDayLayout("outcome")
        )
        table.replace(
            validated,
            product([_ACCEPTED, _QUARANTINED], days),
            is_clustered_by_day(readings),
        )


@dataclass(frozen=True)
class DedupeReport:
    """Counts of removed rows, by reason."""

    duplicate_rows: int
    null_key_rows: int

    def __str__(self) -> str:
        return f"removed {self.duplicate_rows} duplicate rows and {self.null_key_rows} rows with a null key"


def dedupe_silver(lake: Lake, readings: DataFrame | None = None) -> DedupeReport:
    """Deduplicate `readings` into Silver, or Silver in place, keeping the latest full row per sensor and timestamp.

    Two scans of the key columns find the days with null or duplicate keys. When run in place, only those days are
    fully read and rewritten. Rows from other days are never shuffled by key.
    """
    recover_rewrites(lake.silver)
    source = (lake.silver.read() if readings is None else readings).select(
        *schemas.READINGS.names
    )
    key = list(READING_KEY)
    has_key = expr("sensor_id IS NOT NULL AND timestamp IS NOT NULL")
    with ScratchFolder(lake.spark, "duplicates") as scratch:
        duplicates = scratch.store(
            find_duplicate_timestamps(source.filter(has_key), ["sensor_id"])
        )
        duplicate_count = duplicates.selectExpr("coalesce(sum(copies - 1), 0)").first()[
            0
        ]
        can_broadcast = fits_broadcast(duplicates)
        duplicates = broadcast(duplicates) if can_broadcast else duplicates
        by_day = source.join(duplicates, key, "left").groupBy("run_date")
        daily_counts = by_day.agg(
            count_if(~has_key).alias("keyless"), count("copies").alias("contested")
        ).collect()
        dirty_days = [
            day.run_date for day in daily_counts if day.keyless or day.contested
        ]
        clean_days = (
            []
            if readings is None
            else [
                day.run_date for day in daily_counts if day.run_date not in dirty_days
            ]
        )

        dirty_day_rows = source.filter(date_filter(dirty_days) & has_key)
        latest_rows = _get_latest_versions(
            dirty_day_rows.join(duplicates, key, "left_semi")
        ).hint("rebalance", "run_date")
        unique_rows = dirty_day_rows.join(duplicates, key, "left_anti").unionByName(
            source.filter(date_filter(clean_days))
        )
        deduplicated = unique_rows.unionByName(latest_rows)
        if dirty_days or clean_days:
            is_clustered = can_broadcast and (
                readings is None or is_clustered_by_day(source)
            )
            rewrite_partitions(
                lake.silver,
                with_alert_flag(deduplicated),
                dirty_days + clean_days,
                is_clustered,
            )
    return DedupeReport(
        duplicate_rows=duplicate_count,
        null_key_rows=sum(day.keyless for day in daily_counts),
    )


def _get_latest_versions(duplicate_rows: DataFrame) -> DataFrame:
    """Return the most recently ingested row per sensor and timestamp, breaking ties on the remaining columns.

    Takes the maximum of a struct rather than the first row of a window, so a heavily duplicated key is partially
    aggregated before the shuffle.
    """
    tie_breakers = [
        name
        for name in schemas.READINGS.names
        if name not in (*READING_KEY, "ingested_at")
    ]
    latest_rows = duplicate_rows.groupBy(*READING_KEY).agg(
        F.max(struct("ingested_at", *tie_breakers)).alias("latest")
    )
    return latest_rows.select(*READING_KEY, "latest.*")
