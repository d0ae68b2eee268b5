"""Streaming jobs that replay a full table from a data directory. Each returns its output table on completion."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sensorlake.functions.metrics import WEATHER_METRICS
from sensorlake.quality.checks import REQUIRED_COLUMNS, load_registry_expectations
from sensorlake.sources.lake import Lake
from sensorlake.sources.scratch import ScratchFolder
from sensorlake.sources.tables import TABLE_SCHEMAS, table_path
from sensorlake.streaming import boards, escalations, incidents, ingest, verdicts
from sensorlake.streaming.sinks import run_available_now
from sensorlake.streaming.sources import replay_table


def _replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame], DataStreamWriter],
    table: str,
    *columns: str,
) -> None:
    """Run a streaming job over a replayed table, reading only `columns`, or all columns if none are given."""
    schema = StructType(
        [
            field
            for field in TABLE_SCHEMAS[table]
            if not columns or field.name in columns
        ]
    )
    with ScratchFolder(spark, "stream") as scratch:
        run_available_now(
            job(replay_table(spark, table_path(data_dir, table), schema, scratch))
        )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Silver incrementally as documents land. A rerun supersedes the previous document."""
    lake = Lake.scratch(spark)
    _replay(spark, data_dir, partial(ingest.maintain_silver, lake), "bronze_files")
    return ingest.live_silver_table(lake).read()


def stream_feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate streaming deliveries, writing each reading exactly once."""
    lake = Lake.scratch(spark)
    _replay(spark, data_dir, partial(ingest.pass_on_once, lake), "feed_readings")
    print(
        f"left out {ingest.count_dropped_rows(lake)} deliveries without a sensor or a readable time"
    )
    return ingest.distinct_readings(lake)


def stream_zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily zone mart incrementally as readings arrive."""
    lake = Lake.scratch(spark)
    columns = [
        "run_date",
        "zone_id",
        "zone_name",
        "timestamp",
        "wildfire_risk",
        *(m.name for m in WEATHER_METRICS),
    ]
    _replay(
        spark, data_dir, partial(boards.maintain_zone_mart, lake), "readings", *columns
    )
    return boards.live_zone_mart_table(lake).read()


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's last-seen time, battery level and risk rating, and flag sensors that stopped reporting."""
    board = boards.StatusBoard(Lake.scratch(spark))
    _replay(
        spark,
        data_dir,
        board.maintain,
        "readings",
        "sensor_id",
        "timestamp",
        "battery_pct",
        "wildfire_risk",
    )
    return board.read()


def stream_sliding_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each zone over three-hour windows that slide hourly, and return the windows containing alerts."""
    lake = Lake.scratch(spark)
    columns = ["zone_id", "timestamp", "temperature_f", "humidity_pct", "wildfire_risk"]
    _replay(
        spark,
        data_dir,
        partial(boards.maintain_alert_windows, lake),
        "readings",
        *columns,
    )
    return boards.alert_windows(lake).read().drop("date")


def stream_quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running data quality verdict per day."""
    lake = Lake.scratch(spark)
    job = partial(
        verdicts.maintain_verdicts,
        lake,
        expected=load_registry_expectations(spark, data_dir),
    )
    _replay(spark, data_dir, job, "readings", "run_date", *REQUIRED_COLUMNS)
    return verdicts.live_verdicts_table(lake).read()


def stream_zone_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's streaming alerts into incidents."""
    lake = Lake.scratch(spark)
    columns = ["zone_id", "sensor_id", "timestamp", "wildfire_risk"]
    _replay(
        spark,
        data_dir,
        partial(incidents.maintain_incidents, lake),
        "readings",
        *columns,
    )
    return incidents.zone_incidents_table(lake).read().drop("date")


def stream_risk_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each CRITICAL reading in the stream with the HIGH readings that preceded it."""
    lake = Lake.scratch(spark)
    columns = ["sensor_id", "timestamp", "wildfire_risk"]
    _replay(
        spark,
        data_dir,
        partial(escalations.maintain_escalations, lake),
        "readings",
        *columns,
    )
    return escalations.risk_escalations(lake).drop("date")
