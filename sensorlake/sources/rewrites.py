"""Crash-safe, in-place table rewrites.

An overwrite deletes a partition's old files before moving the new ones in. If the new rows are derived from the old
ones, a crash in between would lose them permanently. The new rows are therefore staged first, and the next writer
recovers an interrupted rewrite from the staged copy. Only one writer per table is supported at a time.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from sensorlake.operators.counters import Counters
from sensorlake.operators.joins import join_null_safe
from sensorlake.sources.parquet import CODEC, read_parquet, writing_as_dealt
from sensorlake.sources.partitioned import Partition, PartitionedTable
from sensorlake.sources.reminders import list_pending_markers, reminder
from sensorlake.sources.scratch import ScratchFolder


def rewrite_partitions(
    table: PartitionedTable,
    df: DataFrame,
    partitions: Iterable[Partition],
    clustered: bool = False,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    copy_by: Sequence[str] = (),
) -> None:
    """Overwrite partitions like `table.replace`, allowing `df` to be derived from the table's existing rows.

    Call `recover_rewrites` before reading those rows.

    `arrange` can repartition the data for the final write. The staged copy is partitioned by the `copy_by` columns,
    so `arrange` can filter on them cheaply.
    """
    partitions = sorted(partitions)
    if set(table.partitions()).isdisjoint(partitions):
        table.replace(arrange(df), partitions, clustered)
        return
    staging = ScratchFolder(table.spark, "rows", parent=_staging_path(table))
    with writing_as_dealt(df.sparkSession):
        df.selectExpr(*table.schema.names).write.partitionBy(*copy_by).parquet(
            staging.path, compression=CODEC
        )
    with reminder(
        table.spark,
        _staging_path(table),
        copy=staging.name,
        folders=list(map(table.layout.folder, partitions)),
    ):
        table.replace(
            arrange(_read_staged_rows(table, staging.name)), partitions, clustered
        )
    staging.remove()


def recover_rewrites(table: PartitionedTable) -> None:
    """Complete any interrupted rewrite from its staged copy."""
    for marker in list_pending_markers(table.spark, _staging_path(table)):
        content = marker.content()
        table.replace(
            _read_staged_rows(table, content["copy"]),
            map(table.layout.parse, content["folders"]),
        )
        marker.close()


def upsert(
    table: PartitionedTable, changes: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert `changes` by `key_columns`, rewriting only the partitions present in `changes`."""
    recover_rewrites(table)
    counters = Counters(partitions=collect_set(table.layout.partition()))
    with ScratchFolder(table.spark, "changes") as scratch:
        changes = scratch.store(counters.watch(changes))
        if affected_partitions := counters.read()["partitions"]:
            unchanged = join_null_safe(
                table.read(affected_partitions),
                changes.select(*key_columns),
                key_columns,
                "left_anti",
            )
            rewrite_partitions(
                table, unchanged.unionByName(changes), affected_partitions
            )


def _staging_path(table: PartitionedTable) -> str:
    """Return the staging folder inside the table. Readers skip it because of the leading underscore."""
    return f"{table.path}/_rewrites"


def _read_staged_rows(table: PartitionedTable, name: str) -> DataFrame:
    return read_parquet(table.spark, table.schema, [f"{_staging_path(table)}/{name}"])
