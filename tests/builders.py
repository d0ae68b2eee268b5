"""Builders for small input tables. Rows are valid unless a test overrides their defaults."""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sensorlake.functions.metrics import METRIC_NAMES
from sensorlake.quality.checks import Expectations
from sensorlake.schemas import READING_FIELDS
from sensorlake.sources.tables import TABLE_SCHEMAS, table_path

DAY_1 = date(2025, 9, 1)
DAY_2 = date(2025, 9, 2)
DAY_3 = date(2025, 9, 3)

TWO_SENSOR_HOURLY_EXPECTATIONS = Expectations(sensor_count=2, interval_seconds=3600)

# One kilometre along a meridian, in degrees.
DEGREES_PER_KM = 1 / 111.19492664455873


def at(hours: float = 0, day: date = DAY_1, **offset: float) -> datetime:
    """Return the timestamp `hours` after midnight UTC on `day`, plus any additional offset."""
    return datetime.combine(day, time(), timezone.utc) + timedelta(
        hours=hours, **offset
    )


def reading(sensor_id: str | None = "S1", hours: float = 0, **changes) -> dict:
    """Build a `readings` row timestamped `hours` after the start of DAY_1."""
    return {
        "sensor_id": sensor_id,
        "zone_id": "Z1",
        "zone_name": "Larch Hollow",
        "timestamp": at(hours),
        "temperature_f": 70.0,
        "humidity_pct": 40.0,
        "wind_speed_mph": 5.0,
        "pm25_ugm3": 10.0,
        "battery_pct": 90.0,
        "latitude": 40.0,
        "longitude": -110.0,
        "wildfire_risk": "LOW",
        "ingested_at": at(hours + 1),
        "run_date": at(hours).date(),
        **changes,
    }


def element(sensor_id: str | None = "S1", hours: float = 0, **changes) -> dict:
    """Build one element of a JSON document's `readings` array."""
    row = reading(sensor_id, hours)
    return {
        **{name: row[name] for name in READING_FIELDS},
        "timestamp": at(hours).isoformat(),
        **changes,
    }


def delivery(
    seq_no: int, sensor_id: str | None = "S1", hours: float = 0, **changes
) -> dict:
    """Build a `feed_readings` row."""
    row = element(sensor_id, hours, **changes)
    envelope = dict(
        seq_no=seq_no,
        feed_id="north",
        run_date=at(hours).date(),
        received_at=at(hours, seconds=30),
    )
    return {
        **envelope,
        **row,
        **{name: str(row[name]) for name in METRIC_NAMES if row[name] is not None},
    }


def make_clean_day(
    day: date = DAY_1,
    sensors: Iterable[str] = "AB",
    build: Callable = reading,
    **changes,
) -> list[dict]:
    """Build a day of hourly readings or elements per sensor. The defaults meet `TWO_SENSOR_HOURLY_EXPECTATIONS`."""
    start_hour = 24 * (day - DAY_1).days
    return [
        build(sensor_id, start_hour + hour, **changes)
        for sensor_id in sensors
        for hour in range(24)
    ]


def document(
    payload: list | dict | str,
    day: date = DAY_1,
    feed_id: str = "north",
    clock: str = "000000",
    **changes,
) -> dict:
    """Build a `bronze_files` row from a list of elements, a complete JSON object or raw text."""
    if isinstance(payload, list):
        payload = {
            "sensor_count": 1,
            "reading_count": len(payload),
            "interval_seconds": 3600,
            "readings": payload,
        }
    return {
        "object_key": f"{feed_id}/bronze/{day:%Y/%m/%d}/readings_{day:%Y%m%d}_{clock}.json",
        "feed_id": feed_id,
        "run_date": day,
        "landed_at": at(24.5, day),
        "body": payload if isinstance(payload, str) else json.dumps(payload),
        **changes,
    }


def sensor(sensor_id: str, north_km: float = 0, **changes) -> dict:
    """Build a sensor registry row located `north_km` north of a fixed reference point."""
    coords = {"latitude": 40.0 + north_km * DEGREES_PER_KM, "longitude": -110.0}
    return {
        "sensor_id": sensor_id,
        "feed_id": "north",
        "zone_id": "Z1",
        "model": "mast",
        **coords,
        **changes,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "readings"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> Path:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return data_dir


def write_bronze_files(root: Path, documents: Iterable[dict]) -> None:
    """Write each `bronze_files` row to a file at its object key under `root`."""
    for row in documents:
        path = root / row["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(row["body"], "utf-8")
        os.utime(path, (row["landed_at"].timestamp(),) * 2)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted column values: scalars for one column, tuples for several. Timestamps are in UTC."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_parquet_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each Parquet part file under `directory` to its modification time, so tests can detect rewrites."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def watched_writes() -> Iterator[list[tuple[str, bool]]]:
    """Record the input plan of each Parquet write and whether Spark will sort the rows by partition columns."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_write(self, *args, **kwargs):
        sorts_by_partition = (
            self._df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            == "0"
        )
        writes.append(
            (
                self._df._jdf.queryExecution().executedPlan().toString(),
                sorts_by_partition,
            )
        )
        original_write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield writes
