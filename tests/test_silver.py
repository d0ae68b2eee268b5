"""Tests for Silver layer repairs: quarantine and deduplication."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from sensorlake.silver.evolution import (
    extended_silver_table,
    flatten_new_fields,
    transform_with_schema_evolution,
)
from sensorlake.silver.repair import (
    DedupeReport,
    accepted_readings_table,
    dedupe_silver,
    quarantine_bad_rows,
    quarantine_table,
)
from sensorlake.sources.tables import read_table_at
from tests.builders import (
    DAY_1,
    make_arrow_table,
    at,
    document,
    make_dataframe,
    reading,
    values,
)

TWELVE_DAYS = [DAY_1 + timedelta(days=offset) for offset in range(12)]


def make_bronze_file_per_feed(spark, output_dir, days, make_readings):
    """Build a bronze_files table with one Parquet file per feed, so every task reads rows from every day."""
    output_dir.mkdir()
    for feed_id in map(str, range(2 * spark.sparkContext.defaultParallelism)):
        rows = [document(make_readings(day), day, feed_id) for day in days]
        pq.write_table(
            make_arrow_table("bronze_files", rows), output_dir / f"{feed_id}.parquet"
        )
    return read_table_at(spark, str(output_dir), "bronze_files")


def test_every_row_is_either_accepted_or_quarantined(spark, lake):
    rows = [
        reading("good"),
        reading("twin"),
        reading("twin", humidity_pct=101.0),
        reading("bare", zone_id=None),
    ]
    quarantine_bad_rows(lake, make_dataframe(spark, rows), [DAY_1])
    assert values(accepted_readings_table(lake).read(), "sensor_id") == ["good"]
    quarantined = values(quarantine_table(lake).read(), "sensor_id", "reasons")
    assert quarantined == [("bare", "4"), ("twin", "12,16"), ("twin", "16")]


def test_dedupe_counts_null_keys_when_all_rows_are_dropped(spark, lake):
    assert dedupe_silver(
        lake, make_dataframe(spark, [reading(None)] * 2)
    ) == DedupeReport(duplicate_rows=0, null_key_rows=2)
