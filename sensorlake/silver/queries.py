"""Entry points that run the Silver jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.operators.days import collect_run_dates
from sensorlake.silver import evolution, repair
from sensorlake.silver.casting import cast_readings
from sensorlake.silver.merge import merge_deliveries
from sensorlake.sources.lake import Lake
from sensorlake.sources.tables import read_table


def silver_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every delivered row to Silver types, regardless of its date."""
    typed = cast_readings(read_table(spark, data_dir, "feed_readings"))
    return typed.select("seq_no", *schemas.READING_FIELDS, "is_alert")


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver with extra fields preserved, then read it back and return their flattened values."""
    lake = Lake.scratch(spark)
    documents = read_table(spark, data_dir, "bronze_files")
    evolution.transform_with_schema_evolution(
        lake, documents, collect_run_dates(documents)
    )
    return evolution.flatten_new_fields(evolution.extended_silver_table(lake).read())


def bad_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all readings into accepted and quarantined rows, and return the quarantined rows."""
    lake = Lake.scratch(spark)
    readings = read_table(spark, data_dir, "readings")
    repair.quarantine_bad_rows(lake, readings, collect_run_dates(readings))
    return repair.quarantine_table(lake).read()


def silver_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all readings by sensor and timestamp, write them to Silver, and return the result."""
    lake = Lake.scratch(spark)
    print(repair.dedupe_silver(lake, read_table(spark, data_dir, "readings")))
    return lake.silver.read().select(*schemas.READINGS.names)
