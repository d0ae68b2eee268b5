"""Readers for the input tables, each stored in a data folder as `NAME.parquet` (a single file or a folder of files).

A lake root also works as a data folder: Silver serves as `readings` and the landed documents as `bronze_files`.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.sources import storage
from sensorlake.sources.bronze_files import read_documents
from sensorlake.sources.lake import SILVER_FOLDER
from sensorlake.sources.parquet import read_parquet
from sensorlake.sources.silver_files import read_silver

TABLE_SCHEMAS = {
    "readings": schemas.READINGS,
    "bronze_files": schemas.BRONZE_FILES,
    "feed_readings": schemas.FEED_READINGS,
    "sensors": schemas.SENSORS,
    "quality_rules": schemas.QUALITY_RULES,
    "run_requests": schemas.RUN_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data folder."""
    path = table_path(data_dir, name)
    if name == "readings" and not storage.exists(spark, path):
        return read_silver(spark, f"{data_dir}/{SILVER_FOLDER}")
    if name == "bronze_files" and not storage.exists(spark, path):
        return read_documents(spark, data_dir)
    return read_table_at(spark, path, name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files from any path using the named table's schema."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no {name} table at {path}")
    return read_parquet(spark, TABLE_SCHEMAS[name], [path])
