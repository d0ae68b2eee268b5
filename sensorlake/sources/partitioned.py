"""A zstd-compressed Parquet table with partition-level reads and overwrites."""

import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from sensorlake.schemas import INT, schema_of
from sensorlake.session import run_in_parallel
from sensorlake.sources import storage
from sensorlake.sources.layouts import DayLayout, HashBucketLayout, LabelDayLayout
from sensorlake.sources.parquet import CODEC, read_parquet, writing_as_dealt

Partition = date | int | tuple[str, date]


@dataclass(frozen=True)
class PartitionedTable:
    """A table with plain Hive-style partitioning that any Parquet reader can open.

    `sorted_by` sets the sort order within each file. `max_file_rows` caps the rows per file; 0 means no limit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: DayLayout | HashBucketLayout | LabelDayLayout = DayLayout()
    sorted_by: tuple[str, ...] = ()
    max_file_rows: int = 0

    def folder(self, partition: Partition) -> str:
        """Return the full path of a partition's folder."""
        return f"{self.path}/{self.layout.folder(partition)}"

    def partitions(self) -> list[Partition]:
        """List the partitions that have a folder, including empty ones."""
        pattern = "/".join(f"{column}=*" for column in self.layout.folder_columns)
        return sorted(
            self.layout.parse(folder)
            for folder in storage.list_matches(self.spark, self.path, pattern)
        )

    def read(
        self, partitions: Iterable[Partition] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others.

        Set `with_file` to add a `file_name` column.
        """
        existing = set(self.partitions())
        selected = sorted(
            existing if partitions is None else existing.intersection(partitions)
        )
        derived_columns = self.layout.from_folders()
        columns = {
            field.name: field.dataType
            for field in self.schema
            if field.name not in derived_columns
        }
        partition_columns = {
            name: INT for name in self.layout.folder_columns if name not in columns
        }
        df = read_parquet(
            self.spark,
            schema_of(**columns, **partition_columns),
            map(self.folder, selected),
            basePath=self.path,
        )
        file_name_exprs = (
            ["_metadata.file_name" if selected else "'' AS file_name"]
            if with_file
            else []
        )
        return df.withColumns(derived_columns).selectExpr(
            *self.schema.names, *file_name_exprs
        )

    def files(self) -> DataFrame:
        """Return one row per data file, with its partition `folder` and `length` in bytes. No files are opened."""
        folders = [
            storage.escape_glob(self.folder(partition))
            for partition in self.partitions()
        ]
        folder_pattern = "/".join(
            f"{column}=[^/]+" for column in self.layout.folder_columns
        )
        files = self.spark.read.format("binaryFile").load(folders)
        return files.select(
            regexp_extract("path", f"({folder_pattern})/[^/]+$", 1).alias("folder"),
            "length",
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite only the partitions present in `df`, and truncate any in `partitions` that receive no rows.

        Set `clustered` if each task's rows already belong to only a few partitions. This skips the shuffle and sort
        that are otherwise needed to produce well-sized files.
        """
        files_before = {
            partition: self._first_file(partition) for partition in partitions
        }
        self._write(df, clustered, "overwrite", partitionOverwriteMode="dynamic")
        # Every write generates new file names, so an unchanged name means the partition was not overwritten.
        unwritten = [
            partition
            for partition, name in files_before.items()
            if self._first_file(partition) == name
        ]
        run_in_parallel(
            self.spark, [partial(self._empty, partition) for partition in unwritten]
        )

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows to their partitions as new files."""
        # A unique attempt ID keeps the commit from picking up files left behind by a killed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._write(df, clustered, "append", **attempt_options)

    def _write(self, df: DataFrame, clustered: bool, mode: str, **options) -> None:
        with writing_as_dealt(df.sparkSession):
            self._writer(df, clustered).options(**options).parquet(self.path, mode)

    def _writer(self, df: DataFrame, clustered: bool) -> DataFrameWriter:
        partition_columns = self.layout.folder_columns
        df = df.selectExpr(*self.schema.names)
        if not clustered:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            df = df.withColumn("_partition", self.layout.partition()).hint(
                "rebalance", "_partition"
            )
        df = df.withColumns(self.layout.to_folders()).drop(
            "_partition", *self.layout.from_folders()
        )
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sorted_by)
        size_options = (
            {"maxRecordsPerFile": self.max_file_rows} if self.max_file_rows else {}
        )
        return df.write.partitionBy(*partition_columns).options(
            compression=CODEC, **size_options
        )

    def _first_file(self, partition: Partition) -> str | None:
        return storage.first_match(self.spark, self.folder(partition), "[^_.]*")

    def _empty(self, partition: Partition) -> None:
        partition_columns = (*self.layout.from_folders(), *self.layout.folder_columns)
        empty_df = read_parquet(self.spark, self.schema, []).drop(*partition_columns)
        empty_df.write.parquet(self.folder(partition), "overwrite", compression=CODEC)
