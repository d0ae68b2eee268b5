"""Tests for the CLI as invoked by a scheduler or an operator."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import sensorlake
from sensorlake.catalog import all_queries
from sensorlake.cli.main import EXIT_BAD_ARGUMENTS, EXIT_BAD_DATA, main
from sensorlake.sketches.reach import estimate_reach
from sensorlake.streaming.ingest import live_silver_table
from sensorlake.streaming.verdicts import live_verdicts_table
from tests.builders import (
    DAY_1,
    DAY_2,
    make_arrow_table,
    at,
    make_clean_day,
    delivery,
    document,
    element,
    reading,
    sensor,
    values,
    write_data_folder,
    write_bronze_files,
)

GATE_ARGS = "--registry {data}/sensors.parquet --interval-seconds 3600"


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> Path:
    """Input tables for two sensors. In every table, day 1 passes the quality gate and day 2 fails it."""
    deliveries = [
        delivery(100 * ord(sensor_id) + hour, sensor_id, hour)
        for sensor_id in "AB"
        for hour in range(26)
    ]
    tables = {
        "sensors": [sensor("A"), sensor("B")],
        "feed_readings": deliveries,
        "bronze_files": [
            document(make_clean_day(build=element)),
            document([element(hours=24)], DAY_2),
        ],
        "readings": [
            *make_clean_day(temperature_f=60.0),
            *make_clean_day(DAY_2),
            reading("A", 30),
        ],
        "run_requests": [
            dict(
                request_id=1,
                job="zone_mart",
                execution_date="2025-09-02",
                requested_at=at(),
            )
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture
def cli(spark, lake, data, capsys):
    """Provide a helper that runs a CLI command, asserts its exit code and returns its output."""

    def run(command: str, exit_code: int = 0) -> str:
        assert (
            main(
                [arg.format(data=data, lake=lake.root) for arg in command.split()],
                spark,
            )
            == exit_code
        )
        captured = capsys.readouterr()
        return (captured.out + captured.err).strip()

    return run


def test_failed_quality_check_exits_with_error_in_subprocess(data):
    command = [
        sys.executable,
        "-m",
        "sensorlake",
        "quality-check",
        str(data / "readings.parquet"),
        "2025-09-01",
    ]
    result = subprocess.run(
        command, cwd=Path(sensorlake.__path__[0]).parent, capture_output=True, text=True
    )
    assert result.returncode == EXIT_BAD_DATA
    assert "only 2/12 sensors reported data" in result.stderr


def test_audit_commands_report_on_bronze_files(cli, lake):
    write_bronze_files(Path(lake.root), [document([element()])])
    cli("seal 2025-09-01 --lake {lake}")
    assert "added" in cli("preview-backfill 2025-09-01 --lake {lake}")
    # The truncated JSON body is synthetic test data.
    write_bronze_files(Path(lake.root), [document('{"readings": [')])
    assert "1 document(s) were altered or lost" in cli(
        "seal 2025-09-01 --lake {lake}", EXIT_BAD_DATA
    )
    assert "malformed" in cli("triage 2025-09-01 --lake {lake}")
    notifications_path = cli(
        f"notify 2025-09-01 2025-09-02 --lake {{lake}} {GATE_ARGS} --output {{lake}}/new"
    )
    assert sorted(
        (row["run_date"], row["cause"])
        for row in pq.read_table(notifications_path).to_pylist()
    ) == [
        (DAY_1, "document_unusable"),
        (DAY_1, "gate_failed"),
        (DAY_2, "feed_missing"),
        (DAY_2, "gate_failed"),
    ]


def test_reports_and_summaries_run_on_lake(cli, lake):
    cli("import-history {data}/readings.parquet --lake {lake}")
    output_path = cli("query duplicate_reading_keys {lake} --output {lake}/report")
    assert pq.read_table(output_path)["copies"].to_pylist() == [2]
    cli("summarise 2025-09-01 --lake {lake} --registry {data}/sensors.parquet")
    assert estimate_reach(lake, [DAY_1]).first().sensors == 2


def test_requested_mart_appears_in_zone_history(cli):
    assert "gold/wildfire_risk/year=2025/month=09/day=02" in cli(
        "run-requests {data} --lake {lake}"
    )
    cli("export-history --lake {lake}")
    assert "2025-09-02" in cli("zone-history Z1 2025-09-01 2025-09-30 --lake {lake}")


def test_score_command_uses_model_saved_by_train_command(cli):
    cli("train microclimates {data} {lake}/model")
    scores = pq.read_table(
        cli("score microclimates {data} {lake}/model --output {lake}/scores")
    )
    assert sorted(scores["group_no"].to_pylist()) == [1, 2]


def test_stream_processes_available_files_and_stops(cli, lake, tmp_path):
    (tmp_path / "incoming").mkdir()
    pq.write_table(
        make_arrow_table("readings", make_clean_day()),
        tmp_path / "incoming" / "first.parquet",
    )
    cli(f"stream verdicts {tmp_path}/incoming --lake {{lake}} {GATE_ARGS}")
    assert values(live_verdicts_table(lake).read(), "run_date", "passed") == [
        (DAY_1, True)
    ]


def test_later_landing_supersedes_corrupt_file_and_is_reported(cli, lake, caplog):
    write_bronze_files(Path(lake.root), [document("", clock="060000")])
    cli("land {data}/feed_readings.parquet 2025-09-01T07:00:00-05:00 --lake {lake}")
    object_key = document([], clock="070000")["object_key"]
    assert f"landed 48 readings at file:{lake.root}/{object_key}" in caplog.text
    assert "2025-09-01 PASSED" in cli(
        f"backfill 2025-09-01 --lake {{lake}} {GATE_ARGS}"
    )
    report = pq.read_table(
        cli("landings 2025-09-01 --lake {lake} --output {lake}/account")
    ).sort_by("object_key")
    assert (report["superseded"].to_pylist(), report["silver_rows"].to_pylist()) == (
        [True, False],
        [0, 48],
    )
    cli("land {data}/feed_readings.parquet --lake {lake}")
    assert "nothing was landed" in caplog.text


def test_missing_input_path_fails_without_writing(cli, lake):
    assert "no Bronze documents" in cli(
        "backfill 2025-09-01 --lake {lake}", EXIT_BAD_ARGUMENTS
    )
    assert "no Silver readings" in cli(
        "zone-mart {lake} 2025-09-01 --lake {lake}", EXIT_BAD_ARGUMENTS
    )
    assert not Path(lake.root).exists()


@pytest.mark.parametrize(
    "line",
    [
        "",
        "transform bronze 2025-09-31 --lake lake",
        "backfill 2025-09-02 2025-09-01 --lake lake",
        "quality-check silver 2025-09-01 --interval-seconds 0",
        "query unknown data",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == EXIT_BAD_ARGUMENTS


def test_lists_every_query_with_description(capsys):
    assert main(["--list-queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == all_queries().keys()
        and "None" not in descriptions.values()
    )
