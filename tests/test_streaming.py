"""Test that streaming jobs produce the same output regardless of arrival order or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from sensorlake.quality.checks import Expectations
from sensorlake.schemas import LONG, STRING, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.scratch import ScratchFolder
from sensorlake.sources.tables import TABLE_SCHEMAS
from sensorlake.streaming import boards, escalations, incidents, ingest, verdicts
from sensorlake.streaming.sinks import ChangeLog, run_available_now
from sensorlake.streaming.sources import replay_table, stream_folder
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    at,
    delivery,
    document,
    element,
    reading,
    settings,
    values,
)
from tests.failures import stop_while_replacing

TABLES = generate_edge_case_tables(seed=11)

# Maps each SQL query name to (source table, streaming job, result reader).
JOBS = {
    "stream_bronze_to_silver": (
        "bronze_files",
        ingest.maintain_silver,
        lambda lake: ingest.live_silver_table(lake).read(),
    ),
    "stream_feed_dedupe": (
        "feed_readings",
        ingest.pass_on_once,
        ingest.distinct_readings,
    ),
    "stream_zone_mart": (
        "readings",
        boards.maintain_zone_mart,
        lambda lake: boards.live_zone_mart_table(lake).read(),
    ),
    "stream_sensor_status": (
        "readings",
        lambda lake, stream_df: boards.StatusBoard(lake).maintain(stream_df),
        lambda lake: boards.StatusBoard(lake).read(),
    ),
    "stream_sliding_zone_alerts": (
        "readings",
        boards.maintain_alert_windows,
        lambda lake: boards.alert_windows(lake).read(),
    ),
    "stream_quality_verdict": (
        "readings",
        partial(
            verdicts.maintain_verdicts,
            expected=Expectations(len(TABLES["sensors"]), 3600),
        ),
        lambda lake: verdicts.live_verdicts_table(lake).read(),
    ),
    "stream_zone_incidents": (
        "readings",
        incidents.maintain_incidents,
        lambda lake: incidents.zone_incidents_table(lake).read(),
    ),
    "stream_risk_escalations": (
        "readings",
        escalations.maintain_escalations,
        escalations.risk_escalations,
    ),
}


class StreamingJobHarness:
    """Run a streaming job on a source folder, restarting it to process each input file as one micro-batch."""

    def __init__(self, lake: Lake, name: str):
        self._lake = lake
        self._table, self._job, self._read = JOBS[name]
        self._folder = Path(lake.root, "incoming")
        self._folder.mkdir(parents=True)

    def deliver(self, rows: list[dict]):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._table, rows), self._folder / f"{file_index}.parquet"
        )
        return self.restart()

    def restart(self):
        stream_df = stream_folder(
            self._lake.spark, str(self._folder), TABLE_SCHEMAS[self._table]
        )
        return run_available_now(self._job(self._lake, stream_df))

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's commit log entry to simulate a crash after its writes but before its commit."""
        (commits_dir,) = Path(self._lake.root).glob("live/*_checkpoint/commits")
        for path in commits_dir.glob(f"*{batch_id}*"):
            path.unlink()

    def result(self):
        return self._read(self._lake)


def run_in_disorder(lake: Lake, name: str) -> pa.Table:
    rows = TABLES[JOBS[name][0]]
    rows = random.Random(name).sample(rows, len(rows))
    harness = StreamingJobHarness(lake, name)
    harness.deliver(rows[::2])
    harness.deliver(rows[1::2])
    harness.forget_commit(1)
    assert harness.restart().lastProgress.batchId == 1
    return harness.result().toArrow()


@pytest.fixture(scope="module")
def disordered_results(spark, tmp_path_factory):
    lakes = {name: Lake(spark, str(tmp_path_factory.mktemp(name))) for name in JOBS}
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(run_in_disorder, lake, name)
            for name, lake in lakes.items()
        }


def test_feed_rerun_replaces_previous_rows_after_partial_write_failure(lake):
    harness = StreamingJobHarness(lake, "stream_bronze_to_silver")
    harness.deliver(
        [document([element("old")]), document([element("other")], feed_id="south")]
    )
    with stop_while_replacing(ingest.live_silver_table(lake)), pytest.raises(
        StreamingQueryException
    ):
        harness.deliver([document([element("new")], clock="120000")])
    harness.deliver([document([element("overtaken")], clock="060000")])
    assert values(harness.result(), "sensor_id") == ["new", "other"]


def test_late_alert_merges_two_incidents_across_midnight(lake):
    harness = StreamingJobHarness(lake, "stream_zone_incidents")
    harness.deliver(
        [reading("A", 22, wildfire_risk="HIGH"), reading("A", 26, wildfire_risk="HIGH")]
    )
    assert harness.result().count() == 2
    harness.deliver([reading("B", 24, wildfire_risk="CRITICAL")])
    incident_rows = values(
        harness.result(), "started_at", "ended_at", "alert_count", "sensor_count"
    )
    assert incident_rows == [(at(22), at(26), 3, 2)]


def test_late_warning_updates_escalation_lead_time(lake):
    harness = StreamingJobHarness(lake, "stream_risk_escalations")
    harness.deliver([reading(hours=25, wildfire_risk="CRITICAL")])
    assert values(harness.result(), "lead_seconds") == [None]
    harness.deliver([reading(hours=22, wildfire_risk="HIGH")])
    assert values(harness.result(), "lead_seconds") == [10800]


def test_deduplicates_readings_and_counts_rows_dropped_for_invalid_keys(lake):
    harness = StreamingJobHarness(lake, "stream_feed_dedupe")
    harness.deliver(
        [
            *map(delivery, range(3000)),
            delivery(-1, None),
            delivery(-2, timestamp="soon"),
        ]
    )
    assert (harness.result().count(), ingest.count_dropped_rows(lake)) == (1, 2)
    harness.deliver([delivery(-3, None), delivery(-4)])
    harness.forget_commit(1)
    harness.restart()
    assert (harness.result().count(), ingest.count_dropped_rows(lake)) == (1, 3)


def test_verdict_counts_each_duplicate_key_once_and_journals_one_row_per_batch(
    spark, lake
):
    harness = StreamingJobHarness(lake, "stream_quality_verdict")
    for sensor_ids in ("AABC", "ABBD", "ABEE"):
        harness.deliver([*map(reading, sensor_ids)])
    assert values(harness.result(), "row_count", "duplicate_keys", "sensor_count") == [
        (12, 3, 5)
    ]
    assert (
        spark.read.parquet(f"{verdicts.live_verdicts_table(lake).path}_journal").count()
        == 3
    )


def test_state_store_defaults_to_rocksdb_and_preserves_session_config(spark, lake):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with settings(spark, {provider_key: spark.conf.get(provider_key)}):
        spark.conf.unset(provider_key)
        (state_operator,) = (
            StreamingJobHarness(lake, "stream_sensor_status")
            .deliver([reading()])
            .lastProgress.stateOperators
        )
        assert (
            "rocksdbPutCount" in state_operator.customMetrics
            and spark.conf.get(provider_key, None) is None
        )


def test_change_log_writes_only_changes_and_reuses_folders(spark, tmp_path):
    change_log = ChangeLog(
        spark, str(tmp_path), schema_of(name=STRING, figure=LONG), period=3
    )
    for batch_id, name in enumerate("abcdbbec"):
        change_log.upsert(
            spark.sql(f"SELECT '{name}' AS name, {batch_id}L AS figure"), batch_id
        )
    assert dict(change_log.read().collect()) == {"a": 0, "b": 5, "c": 7, "d": 3, "e": 6}
    assert sorted(pq.read_table(folder).num_rows for folder in tmp_path.iterdir()) == [
        1,
        1,
        1,
        5,
    ]


def test_single_file_is_fully_replayed_in_multiple_batches(spark, sample_data):
    path = sample_data / "sf0.001" / "readings.parquet"
    batch_sizes = []
    with ScratchFolder(spark, "stream") as scratch:
        writer = replay_table(
            spark, str(path), TABLE_SCHEMAS["readings"], scratch
        ).writeStream
        writer.option("checkpointLocation", scratch.subfolder("checkpoint").path)
        run_available_now(
            writer.foreachBatch(
                lambda batch_df, _: batch_sizes.append(batch_df.count())
            )
        )
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == pq.read_metadata(path).num_rows


def test_verdict_keeps_one_state_row_per_sensor_for_hourly_readings(lake):
    harness = StreamingJobHarness(lake, "stream_quality_verdict")
    (state_operator,) = harness.deliver(
        [reading(sensor_id, hour) for sensor_id in "AB" for hour in range(24)]
    ).lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 5
    irregular_rows = [
        reading("A", 1, timestamp=at(1, seconds=7)),
        reading("A", timestamp=None),
        reading(None),
    ]
    harness.deliver([reading("A", 3), reading("A", 4), *irregular_rows])
    harness.deliver([reading("A", 4), reading("A", 5), *irregular_rows])
    harness.deliver([reading("C")])
    assert values(harness.result(), "row_count", "duplicate_keys", "sensor_count") == [
        (59, 6, 3)
    ]
