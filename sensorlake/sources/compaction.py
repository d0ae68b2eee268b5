"""Compaction of the small files that many feeds or batches leave in a table's daily partitions."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnull, lit, map_from_arrays, row_number

from sensorlake.operators.days import days_array, date_filter
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.rewrites import recover_rewrites, rewrite_partitions
from sensorlake.sources.scratch import materialize

TARGET_FILE_ROWS = 5_000_000

_DAYS_PER_BATCH = 64


@dataclass(frozen=True)
class CompactionReport:
    """File counts per day before and after compaction, and the days that were rewritten."""

    files_before: dict[date, int]
    files_after: dict[date, int]
    compacted: list[date]

    def __str__(self) -> str:
        before = self.files_before
        after = self.files_after
        lines = (
            f"{day}: {before[day]} file(s) before, {after[day]} after" for day in before
        )
        return "\n".join([*lines, f"compacted {len(self.compacted)} day(s)"])


def compact(
    table: PartitionedTable, target_rows: int = TARGET_FILE_ROWS
) -> CompactionReport:
    """Compact the daily partitions that need it, leaving the data unchanged. Safe to rerun after an interruption.

    A partition's target file count is ceil(row count / `target_rows`). It is already compact if it has fewer than
    twice that many files and none is empty or exceeds `target_rows`. Each target file gets one task, which rolls
    over to a new file at `target_rows`, so the result always stays below twice the target count. No shuffle or sort
    is needed. Empty partitions are skipped.
    """
    recover_rewrites(table)
    date_column = table.layout.column
    files_before = _count_files_by_day(table)
    rows_per_file = table.read(with_file=True).groupBy(date_column, "file_name").count()
    day_stats = rows_per_file.groupBy(date_column).agg(
        ceil(F.sum("count") / target_rows), F.count("*"), F.max("count")
    )
    target_counts = {
        day: target_count
        for day, target_count, nonempty_count, max_rows in sorted(day_stats.collect())
        if not nonempty_count == files_before[day] < 2 * target_count
        or max_rows > target_rows
    }
    if not target_counts:
        return CompactionReport(files_before, files_before, [])

    days = list(target_counts)
    capped_table = replace(table, max_file_rows=target_rows)
    for start in range(0, len(days), _DAYS_PER_BATCH):
        batch = {
            day: target_counts[day] for day in days[start : start + _DAYS_PER_BATCH]
        }
        coalesce_days = partial(
            _repartition_for_compaction, column=date_column, needs=batch
        )
        rewrite_partitions(
            capped_table,
            coalesce_days(table.read(batch)),
            batch,
            clustered=True,
            arrange=coalesce_days,
            copy_by=[date_column],
        )
    return CompactionReport(files_before, _count_files_by_day(table), days)


def _repartition_for_compaction(
    rows: DataFrame, column: str, needs: dict[date, int]
) -> DataFrame:
    """Coalesce each day's files into at most `needs[day]` tasks. The source must be partitioned by day on disk."""
    daily_dfs = (
        rows.filter(date_filter([day], column)).coalesce(num_tasks)
        for day, num_tasks in needs.items()
    )
    # Spark collapses a union of only single-partition inputs into one task. Adding a fully pruned scan prevents that.
    return reduce(DataFrame.union, daily_dfs, rows.filter(isnull(column)))


def read_with_file_numbers(
    table: PartitionedTable, report: CompactionReport
) -> DataFrame:
    """Read the table, adding each day's `files_before` and `file_no`, the 1-based index of a row's file in its day."""
    date_column = table.layout.column
    df = table.read(with_file=True)
    file_counts = map_from_arrays(
        days_array(report.files_before), lit(list(report.files_before.values()))
    )
    file_columns = {
        "files_before": file_counts[col(date_column)].cast("int"),
        "file_no": row_number().over(
            Window.partitionBy(date_column).orderBy("file_name")
        ),
    }
    files = materialize(
        df.select(date_column, "file_name").distinct().withColumns(file_columns)
    )
    return df.join(broadcast_if_small(files), [date_column, "file_name"]).select(
        *table.schema.names, *file_columns
    )


def _count_files_by_day(table: PartitionedTable) -> dict[date, int]:
    file_counts = table.files().groupBy("folder").count().collect()
    return dict(
        sorted((table.layout.parse(folder), count) for folder, count in file_counts)
    )
