"""Fault injection helpers that trigger task failures and job crashes at specific points."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sensorlake.sources.partitioned import PartitionedTable


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def stop_while_replacing(table: PartitionedTable) -> Iterator[None]:
    """Simulate a crash during any overwrite of `table`, after deleting the old rows and writing only one new row."""
    original_replace = PartitionedTable.replace

    def crash_after_partial_write(self, df, *args, **kwargs):
        if self.path != table.path:
            return original_replace(self, df, *args, **kwargs)
        original_replace(self, df.limit(1), *args, **kwargs)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "replace", crash_after_partial_write)
        yield
