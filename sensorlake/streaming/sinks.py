"""Idempotent sinks for streaming queries.

After a restart, Spark replays the uncommitted batch. Every sink produces the same table on replay: upserts write
totals rather than increments, and a journal or change log entry overwrites the entry for the same batch.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, max_by, struct, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sensorlake.schemas import LONG, schema_of
from sensorlake.session import ROCKSDB_STATE_SETTINGS
from sensorlake.sources import storage
from sensorlake.sources.parquet import CODEC, read_parquet, writing_as_dealt
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.rewrites import upsert


def checkpoint_path(table_path: str) -> str:
    """Return a stream's checkpoint location, next to its table on the same shared storage."""
    return f"{table_path}_checkpoint"


def batch_version() -> Column:
    """Return a version number that increases with each batch and is unchanged when a batch is replayed.

    Stored in a streaming aggregate, it identifies what the current batch added to a group.
    """
    return unix_millis(current_timestamp())


def for_each_batch(
    stream: DataFrame,
    table: "PartitionedTable | Journal | ChangeLog",
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `batch_fn` with each micro-batch and its ID, checkpointing next to `table`."""
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path(table.path)
    ).foreachBatch(batch_fn)


def upsert_changes(
    aggregate: DataFrame, table: PartitionedTable, key: Sequence[str]
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each batch."""
    return for_each_batch(
        aggregate, table, lambda updates, _: upsert(table, updates, key)
    ).outputMode("update")


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the RocksDB state store unless configured otherwise, then restore the session config."""
    conf = SparkSession.active().conf
    unset_keys = [key for key in ROCKSDB_STATE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, ROCKSDB_STATE_SETTINGS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process all available data in batches and return the terminated query. Later runs resume from its checkpoint."""
    query = start(writer.trigger(availableNow=True))
    query.awaitTermination()
    return query


@dataclass(frozen=True)
class Journal:
    """A log of the rows each batch added, partitioned by date (the schema's first column) and then by batch ID.

    Spark's built-in session windows and outer joins require a watermark and drop late data. A journal accepts
    arbitrarily late data, and partitions that receive no new rows cost only storage.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def _day(self) -> str:
        return self.schema.names[0]

    def record(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch's rows and return the affected partition dates."""
        entry = (
            df.selectExpr(*self.schema.names)
            .withColumn("batch", lit(batch_id))
            .hint("rebalance", self._day)
        )
        writer = entry.write.partitionBy(self._day, "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        with writing_as_dealt(df.sparkSession):
            writer.parquet(self.path, "overwrite", compression=CODEC)
        folders = storage.list_matches(
            self.spark, self.path, f"{self._day}=*/batch={batch_id}"
        )
        return [
            date.fromisoformat(folder.partition("/")[0].partition("=")[2])
            for folder in folders
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the rows recorded by all batches, optionally limited to the given days."""
        existing = set(storage.list_matches(self.spark, self.path, f"{self._day}=*"))
        folders = sorted(
            existing
            if days is None
            else existing.intersection(f"{self._day}={day}" for day in days)
        )
        df = read_parquet(
            self.spark,
            self.schema,
            (f"{self.path}/{name}" for name in folders),
            basePath=self.path,
        )
        return df.selectExpr(*self.schema.names)


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table keyed by its first column. Batches write changed rows; reads return the latest per key.

    Every `period`-th batch compacts the log by writing a full snapshot instead. Entries rotate through `period + 1`
    folders, so each overwrites one already covered by a later snapshot. This bounds both storage and read cost.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: int = 32

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        folder = f"turn={batch_id % (self.period + 1)}"
        entry = updates.select(
            *self.schema.names, lit(batch_id).cast("long").alias("batch")
        )
        if batch_id and batch_id % self.period == 0:
            entry = self._latest(entry.union(self._entries(without=folder)))
        entry.write.parquet(f"{self.path}/{folder}", "overwrite", compression=CODEC)

    def read(self) -> DataFrame:
        return self._latest(self._entries()).drop("batch")

    def _entries(self, without: str = "") -> DataFrame:
        folder_names = storage.list_matches(self.spark, self.path, "turn=*")
        paths = [f"{self.path}/{name}" for name in folder_names if name != without]
        schema = StructType([*self.schema, *schema_of(batch=LONG)])
        return read_parquet(self.spark, schema, paths).select(*schema.names)

    def _latest(self, df: DataFrame) -> DataFrame:
        key, *value_cols = df.columns
        return (
            df.groupBy(key)
            .agg(max_by(struct(*value_cols), "batch").alias("latest"))
            .select(key, "latest.*")
        )
