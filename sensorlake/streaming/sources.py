"""File-based streaming sources: Parquet directories, landed Bronze files and table replays."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, max_by, struct
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sensorlake.operators.joins import join_null_safe
from sensorlake.schemas import LONG, STRING, TIMESTAMP, schema_of
from sensorlake.sources import storage
from sensorlake.sources.bronze_files import read_files
from sensorlake.sources.parquet import read_parquet
from sensorlake.sources.scratch import ScratchFolder

_FILE_VERSION_COLUMNS = {"path": STRING, "length": LONG, "landed_at": TIMESTAMP}
_FILE_EVENTS_SCHEMA = schema_of(**_FILE_VERSION_COLUMNS, noted_at=TIMESTAMP)
_FILE_EVENTS_PER_BATCH = 10_000
_FILES_PER_REPLAYED_BATCH = 4


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a folder."""
    return _file_reader(spark, schema, files_per_batch).parquet(path)


@dataclass(frozen=True)
class FileArrivalLog:
    """A persistent log of file events, one for each version of a landed file.

    Spark's built-in file source skips empty files and reads each path only once, so it would miss reruns that
    produce an empty file or overwrite an existing one.
    """

    spark: SparkSession
    path: str

    def note_changes(self, glob: str, files_per_batch: int | None = None) -> None:
        """Append an event for each file that is new or whose size or modification time changed since its last event."""
        storage.make_folder(self.spark, self.path)
        by_path = read_parquet(self.spark, _FILE_EVENTS_SCHEMA, [self.path]).groupBy(
            "path"
        )
        last_seen = by_path.agg(
            max_by(struct(*_FILE_VERSION_COLUMNS), "noted_at").alias("last")
        ).select("last.*")
        listing = read_files(self.spark, [glob]).select(*_FILE_VERSION_COLUMNS)
        changed_files = join_null_safe(
            listing, last_seen, list(_FILE_VERSION_COLUMNS), "left_anti"
        ).hint("rebalance")
        writer = changed_files.withColumn("noted_at", current_timestamp()).write
        writer.option(
            "maxRecordsPerFile", files_per_batch or _FILE_EVENTS_PER_BATCH
        ).parquet(self.path, "append")

    def stream(self) -> DataFrame:
        """Stream the file events, reading one log file per batch."""
        return stream_folder(
            self.spark,
            storage.escape_glob(self.path),
            _FILE_EVENTS_SCHEMA,
            files_per_batch=1,
        )

    def documents(self, events: DataFrame) -> DataFrame:
        """Read the current contents of the files referenced by a batch of events."""
        return read_files(
            self.spark,
            [
                storage.escape_glob(event.path)
                for event in events.select("path").collect()
            ],
        )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    scratch: ScratchFolder,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of approximately `num_batches` batches.

    The table is streamed in place unless it has too few files, in which case it is first split into smaller files
    in `scratch`.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        path = scratch.subfolder("replay").path
        rows_per_file = math.ceil(
            df.count() / (num_batches * _FILES_PER_REPLAYED_BATCH)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return stream_folder(
        spark, path, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )


def _file_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
