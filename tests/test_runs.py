"""Tests for pipeline runs: preserving existing data, parsing execution dates and retrying failed steps."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from sensorlake.plans import jobs, resumable
from tests.builders import (
    DAY_1,
    make_clean_day,
    document,
    element,
    make_dataframe,
    reading,
    values,
    write_bronze_files,
)


def make_daily_documents(spark, temperatures: dict):
    """Build one complete Bronze document per day, with every reading set to that day's temperature."""
    rows = [
        document(make_clean_day(day, build=element, temperature_f=value), day)
        for day, value in temperatures.items()
    ]
    return make_dataframe(spark, rows, "bronze_files")


def test_transforming_one_feed_preserves_other_feeds(spark, lake, tmp_path):
    documents = [
        document([element(feed_id)], feed_id=feed_id) for feed_id in ("north", "south")
    ]
    write_bronze_files(Path(lake.root), documents)
    for path in ("north", documents[0]["object_key"]):
        jobs.transform(lake.path(path), DAY_1, lake.root, spark)
        assert values(lake.silver.read(), "sensor_id") == ["north", "south"]
    with pytest.raises(ValueError, match="only one of the feeds"):
        jobs.transform(
            lake.path("north/bronze/2025/09/01"), DAY_1, str(tmp_path / "other"), spark
        )


def test_parse_logical_time_ignores_offset_and_defaults_to_now():
    assert jobs.parse_logical_time("2025-09-01T18:45:30.9-07:00") == datetime(
        2025, 9, 1, 18, 45, 30
    )
    assert jobs.parse_logical_time(DAY_1) == datetime(2025, 9, 1)
    assert abs(
        jobs.parse_logical_time(None) - datetime.now(timezone.utc).replace(tzinfo=None)
    ) < timedelta(minutes=1)


@pytest.mark.parametrize("failures, calls", [(0, 1), (2, 3), (9, 3)])
def test_step_is_retried_at_most_twice(failures, calls):
    attempts = []

    def flaky_step():
        attempts.append(None)
        if len(attempts) <= failures:
            raise OSError

    try:
        resumable.run_with_retries(flaky_step, pause_seconds=0)
    except OSError:
        assert failures >= calls
    assert len(attempts) == calls


@pytest.mark.parametrize(
    "execution_date",
    [
        "2025-09-01",
        "2025-09-01 06:00",
        "2025-09-01T23:30:00-07:00",
        DAY_1,
        datetime(2025, 9, 1, 23, 30, tzinfo=timezone(timedelta(hours=-7))),
    ],
)
def test_parse_execution_date_ignores_time_and_offset(execution_date):
    assert jobs.parse_execution_date(execution_date) == DAY_1


@pytest.mark.parametrize(
    "execution_date", ["", "today", "20250901", "2025-09-31", "2025-09-01T25:00"]
)
def test_rejects_invalid_execution_date_before_writing(tmp_path, execution_date):
    with pytest.raises(ValueError):
        jobs.transform(str(tmp_path), execution_date, str(tmp_path))
    assert not list(tmp_path.iterdir())
