"""Tests for partitioned tables, crash-safe rewrites, compaction and scratch storage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sensorlake import schemas
from sensorlake.sources.compaction import (
    CompactionReport,
    compact,
    read_with_file_numbers,
)
from sensorlake.sources.layouts import HashBucketLayout
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.rewrites import recover_rewrites, rewrite_partitions, upsert
from sensorlake.sources.scratch import materialize, scratch_scope, get_shared_folder
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    get_parquet_mtimes,
    make_dataframe,
    reading,
    settings,
    values,
    watched_writes,
)
from tests.failures import SimulatedCrash, fail_first_task_attempt, stop_while_replacing


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    """Create a table with sensors A and B on day 1 and C on day 2, at a path containing glob metacharacters."""
    table = PartitionedTable(
        spark, str(tmp_path / "a [draft] {table}"), schemas.READINGS
    )
    table.replace(make_dataframe(spark, [reading("A"), reading("B"), reading("C", 24)]))
    return table


def test_date_partitions_use_zero_padded_paths_and_zstd_compression(table):
    (file,) = get_parquet_mtimes(Path(table.path, "year=2025/month=09/day=01"))
    metadata = pq.read_metadata(file)
    assert metadata.row_group(0).column(0).compression == "ZSTD"
    assert "run_date" not in metadata.schema.names
    assert values(table.read(), "run_date", "sensor_id") == [
        (DAY_1, "A"),
        (DAY_1, "B"),
        (DAY_2, "C"),
    ]


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, table):
    mtimes_before = get_parquet_mtimes(table.folder(DAY_2))
    table.replace(make_dataframe(spark, [reading("D")]))
    assert values(table.read(), "sensor_id") == ["C", "D"]
    assert get_parquet_mtimes(table.folder(DAY_2)) == mtimes_before


def test_overwrite_empties_listed_partitions_with_no_input_rows(spark, table):
    table.replace(make_dataframe(spark, [reading("D")]), [DAY_1, DAY_2, DAY_3])
    assert values(table.read(), "sensor_id") == ["D"]
    assert table.partitions() == [DAY_1, DAY_2, DAY_3]


def test_read_lists_only_files_in_requested_partitions(table):
    assert all("day=02" in path for path in table.read([DAY_2, DAY_3]).inputFiles())
    assert table.read([]).isEmpty()


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    readings_df = make_dataframe(
        spark, [reading(f"S{i}") for i in range(4000)]
    ).repartition(8)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        table.replace(readings_df)
    assert len(get_parquet_mtimes(table.folder(DAY_1))) > 2


def test_task_retries_do_not_write_duplicates(spark, table):
    table.replace(
        fail_first_task_attempt(
            make_dataframe(spark, [reading("D"), reading("E", 24)])
        ),
        clustered=True,
    )
    assert values(table.read(), "sensor_id") == ["D", "E"]


def test_rewrite_can_read_target_partitions_and_removes_staging_files(table):
    rewrite_partitions(table, table.read().filter("sensor_id = 'B'"), [DAY_1, DAY_2])
    assert values(table.read(), "sensor_id") == ["B"]
    assert not get_parquet_mtimes(f"{table.path}/_rewrites")


def test_interrupted_rewrite_is_recovered_exactly_once(spark, table):
    with stop_while_replacing(table), pytest.raises(SimulatedCrash):
        rewrite_partitions(
            table, table.read().filter("sensor_id != 'A'"), [DAY_1, DAY_2]
        )
    assert table.read().count() == 1
    recover_rewrites(table)
    assert values(table.read(), "sensor_id") == ["B", "C"]

    table.replace(make_dataframe(spark, [reading("D")]))
    recover_rewrites(table)
    assert values(table.read(), "sensor_id") == ["C", "D"]


def test_upsert_is_null_safe_and_idempotent(spark, tmp_path):
    table = PartitionedTable(
        spark,
        str(tmp_path / "board"),
        schemas.READINGS,
        HashBucketLayout("sensor_id", 2),
    )
    upsert(table, make_dataframe(spark, [reading("A"), reading(None)]), ["sensor_id"])
    for _ in range(2):
        upsert(
            table,
            make_dataframe(spark, [reading(None, zone_id="Z2"), reading("B")]),
            ["sensor_id"],
        )
    assert values(table.read(), "sensor_id", "zone_id") == [
        (None, "Z2"),
        ("A", "Z1"),
        ("B", "Z1"),
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(make_dataframe(spark, [reading("A"), reading("D")]))
    mtimes_before = get_parquet_mtimes(table.folder(DAY_2))
    assert compact(table, target_rows=2).compacted == []
    assert compact(table) == CompactionReport(
        {DAY_1: 2, DAY_2: 1}, {DAY_1: 1, DAY_2: 1}, [DAY_1]
    )
    assert len(get_parquet_mtimes(table.folder(DAY_1))) == 1
    assert get_parquet_mtimes(table.folder(DAY_2)) == mtimes_before
    assert values(table.read(), "sensor_id") == ["A", "A", "B", "C", "D"]


def test_compaction_recovers_from_crash_and_respects_target_rows(spark, table):
    table.append(make_dataframe(spark, [reading("A")] * 98))
    with stop_while_replacing(table), pytest.raises(SimulatedCrash):
        compact(table, target_rows=30)
    report = compact(table, target_rows=30)
    rows_per_file_df = (
        read_with_file_numbers(table, report)
        .filter(f"run_date = '{DAY_1}'")
        .groupBy("file_no")
        .count()
    )
    file_numbers, row_counts = zip(*values(rows_per_file_df, "file_no", "count"))
    assert (
        sum(row_counts) == 100
        and max(row_counts) <= 30
        and file_numbers == tuple(range(1, len(row_counts) + 1))
        and len(row_counts) < 8
    )
    assert compact(table, target_rows=30).compacted == []


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(
            file.is_relative_to(get_shared_folder(spark)) and file.exists()
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_scope_df.count() == 3


def test_compaction_avoids_shuffle_and_sort_and_preserves_session_config(spark, table):
    table.append(make_dataframe(spark, [reading("D"), reading("E", 24)]))
    with watched_writes() as writes:
        assert compact(table).files_after == {DAY_1: 1, DAY_2: 1}
    assert writes and not any("Exchange" in plan or sorts for plan, sorts in writes)
    assert values(table.read(), "sensor_id", "run_date") == list(
        zip("ABCDE", [DAY_1, DAY_1, DAY_2, DAY_1, DAY_2])
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
