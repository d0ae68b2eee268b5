"""Shared helpers and settings for Parquet reads and writes."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.session import default_setting
from sensorlake.sources import storage

CODEC = "zstd"
MAX_OPEN_FILES = 32


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Iterable[str], **options: str
) -> DataFrame:
    """Read literal paths (not globs) with an explicit schema. Return an empty DataFrame if there are no paths."""
    literal_paths = [storage.escape_glob(path) for path in paths]
    if not literal_paths:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return spark.range(0).selectExpr(*null_exprs).filter("false")
    return spark.read.schema(schema).options(**options).parquet(*literal_paths)


@contextmanager
def writing_as_dealt(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so each task writes rows unsorted with one open file per partition.

    By default Spark first sorts by the partition columns, which makes large tasks spill to disk. In this context it
    only falls back to sorting once a task reaches `MAX_OPEN_FILES` partitions. A partitioned write fails if the
    setting is reset during planning, so all partitioned writes must run in this context unless the session sets
    its own value.
    """
    with default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    ):
        yield
