"""Bronze jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.bronze import audits
from sensorlake.bronze.manifest import verify_and_update_manifest
from sensorlake.functions.clock import SECONDS_PER_HOUR
from sensorlake.operators.days import collect_run_dates
from sensorlake.sources.lake import Lake
from sensorlake.sources.tables import read_table


def bronze_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each landed file's size and checksum in a manifest so that later changes can be detected."""
    return verify_and_update_manifest(
        Lake.scratch(spark), read_table(spark, data_dir, "bronze_files")
    )


def bronze_document_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed file and quarantine the unusable ones."""
    return audits.quarantine_unusable(
        Lake.scratch(spark), read_table(spark, data_dir, "bronze_files")
    )


def expected_volume_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's reading count against the bounds derived from its header."""
    return audits.check_document_volumes(read_table(spark, data_dir, "bronze_files"))


def day_window_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that the day filter keeps or drops, by reason."""
    return audits.summarise_day_filter(read_table(spark, data_dir, "bronze_files"))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new fields, missing fields and type changes in the raw readings."""
    return audits.profile_field_types(read_table(spark, data_dir, "bronze_files"))


def bronze_rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the readings changed for each extract that was rerun."""
    return audits.diff_reruns(read_table(spark, data_dir, "bronze_files"))


def bronze_freshness_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the document for each feed and day arrived on time."""
    return audits.check_freshness(
        read_table(spark, data_dir, "bronze_files"),
        read_table(spark, data_dir, "sensors"),
    )
