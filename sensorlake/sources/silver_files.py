"""Readers for Silver data at a user-supplied path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sensorlake import schemas
from sensorlake.operators.days import date_filter
from sensorlake.sources import storage
from sensorlake.sources.parquet import read_parquet
from sensorlake.sources.partitioned import PartitionedTable


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read all readings from the Silver root or from a table with a run_date column."""
    table = PartitionedTable(spark, path.rstrip("/"), schemas.READINGS)
    return table.read() if table.partitions() else _read_flat(spark, table.path)


def read_silver_day(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read one day's readings from the Silver root, that day's partition folder or a table with a run_date column."""
    table = PartitionedTable(spark, path.rstrip("/"), schemas.READINGS)
    if table.partitions():
        return table.read([day])
    # Files in a partition folder don't store run_date, so it is null when the folder is read directly.
    day_filter = date_filter([day]) | col("run_date").isNull()
    return (
        _read_flat(spark, table.path)
        .filter(day_filter)
        .withColumn("run_date", lit(day))
    )


def _read_flat(spark: SparkSession, path: str) -> DataFrame:
    if not storage.contains_parquet(spark, path):
        raise FileNotFoundError(f"no Silver readings at {path}")
    return read_parquet(spark, schemas.READINGS, [path])
