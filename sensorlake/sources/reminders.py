"""Marker files that record work in progress, so the next run can recover from an interruption."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from sensorlake.sources import storage
from sensorlake.sources.scratch import ScratchFolder


@contextmanager
def reminder(
    spark: SparkSession, folder: str, **content: str | list[str]
) -> Iterator[None]:
    """Write a marker to the folder on entry, and remove it only if the block succeeds."""
    marker = ScratchFolder(spark, "note", parent=folder)
    storage.write_text(spark, f"{marker.path}/content.json", json.dumps(content))
    yield
    marker.remove()


@dataclass(frozen=True)
class PendingMarker:
    """A marker left by an interrupted run. That run owns it, so it is flagged as done rather than deleted."""

    spark: SparkSession
    path: str

    def content(self) -> dict:
        return json.loads(storage.read_text(self.spark, f"{self.path}/content.json"))

    def close(self) -> None:
        storage.write_text(self.spark, f"{self.path}/done", "")


def list_pending_markers(spark: SparkSession, folder: str) -> list[PendingMarker]:
    """List the markers in a folder that are not flagged as done."""
    paths = (
        f"{folder}/{match.partition('/')[0]}"
        for match in storage.list_matches(spark, folder, "note-*/content.json")
    )
    return [
        PendingMarker(spark, path)
        for path in paths
        if not storage.exists(spark, f"{path}/done")
    ]


@contextmanager
def days_in_progress(
    spark: SparkSession, folder: str, days: Iterable[date]
) -> Iterator[list[date]]:
    """Yield the given days plus any left pending in the folder by interrupted runs. The block must process them all."""
    pending_markers = list_pending_markers(spark, folder)
    all_days = sorted(
        {day.isoformat() for day in days}.union(
            *(marker.content()["days"] for marker in pending_markers)
        )
    )
    with reminder(spark, folder, days=all_days):
        yield [date.fromisoformat(day) for day in all_days]
    for marker in pending_markers:
        marker.close()
