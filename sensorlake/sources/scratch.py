"""Working space in the shared folder that `spark.checkpoint.dir` names.

Intermediate results are written there as tables. That cuts their lineage, survives the loss of any executor and
tells the optimizer their real size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources import storage
from sensorlake.sources.parquet import CODEC, read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "sensorlake.scratch.scope"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may only be left unset in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A uniquely named temporary folder. This is the only kind of folder the library ever deletes."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self._spark = spark
        parent = (
            parent
            or spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
            or get_shared_folder(spark)
        )
        self._path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    @property
    def name(self) -> str:
        return self._path.rpartition("/")[2]

    @property
    def path(self) -> str:
        return self._path

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a new table in this folder and return a DataFrame that reads it back."""
        table_path = f"{self._path}/{uuid.uuid4().hex}"
        df.write.parquet(table_path, compression=CODEC)
        return read_parquet(self._spark, df.schema, [table_path])

    def subfolder(self, prefix: str) -> "ScratchFolder":
        return ScratchFolder(self._spark, prefix, parent=self._path)

    def remove(self) -> None:
        fs, hadoop_path = storage.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


class IterationState:
    """Checkpointed state of an iterative computation. Each state is deleted once the next one has been stored."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: ScratchFolder | None = None
    ):
        self._parent = (
            parent.subfolder(prefix) if parent else ScratchFolder(spark, prefix)
        )
        self._current: ScratchFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        previous, self._current = self._current, self._parent.subfolder("state")
        stored_df = self._current.store(df)
        if previous:
            previous.remove()
        return stored_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Keep all of a job's scratch tables in one new folder, and delete it on exit.

    The scope covers the calling thread and the steps that it starts, not other jobs that share the session.
    """
    outer_scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    with ScratchFolder(spark, "run") as folder:
        spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, folder.path)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path for data that backs a returned DataFrame, kept until the enclosing `scratch_scope` exits."""
    return ScratchFolder(spark, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table for reuse across steps. It is kept until the enclosing `scratch_scope` exits."""
    return ScratchFolder(df.sparkSession, "table").store(df)
