"""Publish a long history in checkpointed steps, so that a restart skips completed work.

Files in Gold don't prove completion, because an interrupted write also leaves files behind. A step is complete only
once it is recorded in the ledger, which happens after its write finishes. A day is fully rewritten if it has no
ledger entry or if its readings no longer match the recorded fingerprint.
"""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, lit, struct, xxhash64

from sensorlake.gold.marts import MARTS, Mart
from sensorlake.operators.days import day_range
from sensorlake.quality.checks import Expectations
from sensorlake.quality.gate import GateReport, check_days
from sensorlake.schemas import DATE, INT, READING_FIELDS, STRING, schema_of
from sensorlake.session import run_in_parallel
from sensorlake.sources import storage
from sensorlake.sources.lake import Lake
from sensorlake.sources.parquet import read_parquet

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 30.0

_LEDGER_FOLDER = "_ledger"
_LEDGER_SCHEMA = schema_of(run_date=DATE, mart=STRING, attempt=INT, fingerprint=STRING)


def run_with_retries(step: Callable[[], None], pause_seconds: float) -> None:
    """Run a step, retrying up to `MAX_RETRIES` times. If the final attempt fails, its exception propagates."""
    for retries_left in range(MAX_RETRIES, 0, -1):
        try:
            return step()
        except Exception:
            log.warning("step failed, %d retries left", retries_left, exc_info=True)
            time.sleep(pause_seconds)
    return step()


def read_ledger(lake: Lake) -> DataFrame:
    """Return the ledger entry from the latest completed attempt for each published run_date and mart."""
    ledger_path = lake.path(_LEDGER_FOLDER)
    entry_files = storage.list_matches(lake.spark, ledger_path, "attempt-*/*/part-*")
    entries = read_parquet(
        lake.spark,
        _LEDGER_SCHEMA,
        (f"{ledger_path}/{entry_file}" for entry_file in entry_files),
    )
    latest_entries = entries.groupBy("run_date", "mart").agg(
        F.max(struct("attempt", "fingerprint")).alias("last")
    )
    return latest_entries.select("run_date", "mart", "last.*")


def compute_day_fingerprints(readings: DataFrame) -> dict[date, str]:
    """Compute a content fingerprint for each day with readings, independent of row order and storage layout."""
    row_hash = xxhash64(*READING_FIELDS, *map(isnull, READING_FIELDS)).cast(
        "decimal(20, 0)"
    )
    return dict(
        readings.groupBy("run_date")
        .agg(concat_ws(":", count("*"), F.sum(row_hash)))
        .collect()
    )


class PublishAttempt:
    """One attempt to publish readings. The attempt number and completed work are derived solely from the lake."""

    def __init__(
        self,
        lake: Lake,
        readings: DataFrame,
        retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    ):
        self._lake = lake
        self._retry_pause_seconds = retry_delay_seconds
        self._readings = readings
        self.fingerprints = compute_day_fingerprints(readings)
        entries = read_ledger(lake).dropna().collect()
        unchanged_entries = (
            row
            for row in entries
            if row.fingerprint == self.fingerprints.get(row.run_date)
        )
        self._done = {(row.mart, row.run_date) for row in unchanged_entries}
        self.number = (
            len(
                storage.list_matches(lake.spark, lake.path(_LEDGER_FOLDER), "attempt-*")
            )
            + 1
        )
        self._folder = lake.path(f"{_LEDGER_FOLDER}/attempt-{self.number}")
        storage.make_folder(lake.spark, self._folder)

    def missing(self, mart: Mart, days: Sequence[date]) -> list[date]:
        return [day for day in days if (mart.name, day) not in self._done]

    def publish(self, days: Sequence[date], marts: Sequence[Mart] = MARTS) -> None:
        """Run one step: write each mart's missing or stale partitions for `days` and record them in the ledger."""
        run_in_parallel(
            self._lake.spark,
            [partial(self._publish_mart, mart, days) for mart in marts],
        )

    def _publish_mart(self, mart: Mart, days: Sequence[date]) -> None:
        days = self.missing(mart, days)
        if not days:
            return
        metadata_cols = {"mart": lit(mart.name), "attempt": lit(self.number)}
        fingerprint_table = pa.table(
            {
                "run_date": days,
                "fingerprint": [self.fingerprints.get(day, "") for day in days],
            }
        )
        entries = (
            self._lake.spark.createDataFrame(fingerprint_table)
            .withColumns(metadata_cols)
            .coalesce(1)
        )
        entry_path = f"{self._folder}/{mart.name}-{days[0]}"
        run_with_retries(
            partial(mart.publish, self._lake, self._readings, days),
            self._retry_pause_seconds,
        )
        run_with_retries(
            partial(entries.write.parquet, entry_path, "overwrite"),
            self._retry_pause_seconds,
        )
        self._done.update((mart.name, day) for day in days)


def resume_publishing(
    lake: Lake,
    readings: DataFrame,
    expected: Expectations,
    days_per_step: int = 31,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> GateReport:
    """Run the quality gate on unpublished or changed calendar days, and publish the passing days in steps."""
    attempt = PublishAttempt(lake, readings, retry_delay_seconds)
    days = (
        day_range(min(attempt.fingerprints), max(attempt.fingerprints))
        if attempt.fingerprints
        else []
    )
    report = check_days(
        readings,
        expected,
        sorted({day for mart in MARTS for day in attempt.missing(mart, days)}),
    )
    passing_days = report.passing_days
    for start in range(0, len(passing_days), days_per_step):
        attempt.publish(passing_days[start : start + days_per_step])
    return report


def build_publishing_report(lake: Lake) -> DataFrame:
    """Join each ledger entry to its row, reading and alert counts in Gold."""
    zone_counts, sensor_counts = (
        mart.table(lake)
        .read()
        .select(
            "run_date", lit(mart.name).alias("mart"), "reading_count", "alert_count"
        )
        for mart in MARTS
    )
    gold_totals = (
        zone_counts.union(sensor_counts)
        .groupBy("run_date", "mart")
        .agg(
            count("*").alias("mart_rows"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("alert_count").alias("alert_count"),
        )
    )
    return (
        read_ledger(lake)
        .drop("fingerprint")
        .join(gold_totals, ["run_date", "mart"], "left")
        .fillna(0)
    )
