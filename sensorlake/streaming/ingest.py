"""Streaming ingestion: incremental Silver updates from landed documents, and exactly-once output of feed readings."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from sensorlake import schemas
from sensorlake.bronze.documents import find_superseded_keys
from sensorlake.bronze.large_documents import split_large_documents
from sensorlake.functions.clock import utc_date
from sensorlake.functions.metrics import METRIC_NAMES
from sensorlake.operators.days import date_filter, collect_run_dates
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.schemas import DATE, LONG, READING_FIELDS, STRING, schema_of
from sensorlake.silver.casting import cast_readings
from sensorlake.silver.transform import (
    LossCounter,
    document_readings,
    unusable_documents,
)
from sensorlake.sources.lake import SILVER_FOLDER, Lake
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.rewrites import recover_rewrites, rewrite_partitions
from sensorlake.sources.scratch import ScratchFolder
from sensorlake.streaming.sinks import ChangeLog, Journal, batch_version, for_each_batch
from sensorlake.streaming.sources import FileArrivalLog

log = logging.getLogger(__name__)

_DISTINCT_FOLDER = "live/readings"
_DISTINCT_COLUMNS = (
    "sensor_id",
    "zone_id",
    "timestamp",
    *METRIC_NAMES,
    "wildfire_risk",
)


def live_silver_table(lake: Lake) -> PartitionedTable:
    """Return the streaming Silver table, which includes the object_key of each row's source document.

    It is stored separately from the daily batch table, which does not track row lineage.
    """
    return lake.table(
        f"live/{SILVER_FOLDER}", schema_of(object_key=STRING, **schemas.SILVER_COLUMNS)
    )


def maintain_silver(lake: Lake, documents: DataFrame) -> DataStreamWriter:
    """Keep Silver in sync with the latest document per feed and day, regardless of arrival order.

    New rows are appended. A partition is rewritten only when rows must be deleted: those from a superseded
    document, or those written by an interrupted attempt of the same batch.
    """
    return for_each_batch(
        documents,
        live_silver_table(lake),
        partial(_update_silver, live_silver_table(lake)),
    )


def stream_landed_files(
    lake: Lake, glob: str, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Like `maintain_silver`, but for files currently matching a `layout_glob`, including empty and overwritten ones.

    Run the returned writer with `run_available_now`, then call this again to pick up later file changes.
    """
    table = live_silver_table(lake)
    arrival_log = FileArrivalLog(lake.spark, f"{table.path}_arrivals")
    arrival_log.note_changes(glob, files_per_batch)

    def process_batch(file_events: DataFrame, batch_id: int) -> None:
        _update_silver(
            table, split_large_documents(arrival_log.documents(file_events)), batch_id
        )

    return for_each_batch(arrival_log.stream(), table, process_batch)


def _update_silver(table: PartitionedTable, batch: DataFrame, batch_id: int) -> None:
    recover_rewrites(table)
    journal = Journal(
        table.spark,
        f"{table.path}_journal",
        schema_of(run_date=DATE, feed_id=STRING, object_key=STRING),
    )
    batch_days = journal.record(batch, batch_id)
    superseded_keys = find_superseded_keys(journal.read(batch_days))
    latest_documents = batch.join(
        broadcast_if_small(superseded_keys), "object_key", "left_anti"
    )
    delete_keys = superseded_keys.union(batch.select("object_key"))
    existing_keys = table.read(batch_days).select("run_date", "object_key").distinct()
    stale_days = collect_run_dates(
        existing_keys.join(delete_keys, "object_key", "left_semi")
    )
    retained_rows = table.read(stale_days).join(delete_keys, "object_key", "left_anti")

    def write_partitions(days: list[date], write: Callable[[DataFrame], None]) -> None:
        if days:
            losses = LossCounter(days)
            write(document_readings(latest_documents.filter(date_filter(days)), losses))
            losses.report(
                table,
                unusable_documents(table)
                .read(days)
                .join(delete_keys, "object_key", "left_anti"),
            )

    # Keep the new rows on the left of the union, so the write runs in the SparkSession that tracks their loss metrics.
    write_partitions(
        stale_days,
        lambda df: rewrite_partitions(table, df.unionByName(retained_rows), stale_days),
    )
    write_partitions(
        sorted({*batch_days} - {*stale_days}),
        lambda df: table.append(df, clustered=True),
    )


def _distinct_journal(lake: Lake) -> Journal:
    schema = schema_of(
        date=DATE, **{name: READING_FIELDS[name] for name in _DISTINCT_COLUMNS}
    )
    return Journal(lake.spark, lake.path(_DISTINCT_FOLDER), schema)


def _left_out(lake: Lake) -> ChangeLog:
    return ChangeLog(
        lake.spark,
        lake.path(f"{_DISTINCT_FOLDER}_left_out"),
        schema_of(reason=STRING, deliveries=LONG),
    )


def pass_on_once(lake: Lake, deliveries: DataFrame) -> DataStreamWriter:
    """Cast and deduplicate deliveries, then append them by date. Duplicates are detected however late they arrive.

    Unlike `dropDuplicates`, an aggregation collapses duplicates before the shuffle. Deliveries without a sensor_id
    or a parseable timestamp are dropped into one extra group, whose running count is stored and logged.
    """
    has_key = isnotnull("sensor_id") & isnotnull("timestamp")
    delivery_counts = (
        cast_readings(deliveries)
        .withColumn("stamp", batch_version())
        .groupBy(*(when(has_key, col(name)).alias(name) for name in _DISTINCT_COLUMNS))
        .agg(
            count("*").alias("deliveries"),
            (F.min("stamp") == F.max("stamp")).alias("is_new"),
        )
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with ScratchFolder(lake.spark, "readings") as scratch:
            updates = scratch.store(updates.filter(col("is_new") | ~has_key))
            _distinct_journal(lake).record(
                updates.filter(has_key).withColumn("date", utc_date()), batch_id
            )
            dropped_counts = updates.filter(~has_key).selectExpr(
                "'no key' AS reason", "deliveries"
            )
            for row in dropped_counts.collect():
                _left_out(lake).upsert(dropped_counts, batch_id)
                log.warning(
                    "left out %d deliveries so far, for want of a sensor or a readable time",
                    row.deliveries,
                )

    return for_each_batch(
        delivery_counts, _distinct_journal(lake), process_batch
    ).outputMode("update")


def count_dropped_rows(lake: Lake) -> int:
    """Return the number of deliveries `pass_on_once` dropped for a missing key, across all batches and restarts."""
    return sum(row.deliveries for row in _left_out(lake).read().collect())


def distinct_readings(lake: Lake) -> DataFrame:
    """Return the deduplicated readings written by `pass_on_once`."""
    return _distinct_journal(lake).read().drop("date")
