"""Spark session management and parallel execution of independent job steps."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# None of these settings affect results, so a caller-provided session works without them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let streaming micro-batches and job steps share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Streaming state never expires, so keep it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_SETTINGS,
}

_defaults_ref_counts: Counter = Counter()
_defaults_lock = Lock()


def start_session(
    app_name: str = "sensorlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a Spark session. `settings` and the cluster config take precedence over `SQL_DEFAULTS`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    # Bronze has one file per feed and day, and Spark would otherwise launch a listing task for each.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    for key, value in (SQL_DEFAULTS | listing_conf).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_scope(spark: SparkSession | None = None) -> Iterator[SparkSession]:
    """Yield the given or active session and leave it running. If there is none, start one and stop it on exit."""
    existing_session = spark or SparkSession.getActiveSession()
    if existing_session is not None:
        yield existing_session
        return
    new_session = start_session()
    try:
        yield new_session
    finally:
        new_session.stop()


@contextmanager
def default_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily apply a setting unless the session already defines it. The last thread to exit unsets it."""
    ref_key = spark._jsparkSession.hashCode(), key
    with _defaults_lock:
        should_apply = (
            ref_key in _defaults_ref_counts or spark.conf.get(key, None) is None
        )
        if should_apply:
            spark.conf.set(key, value)
            _defaults_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if should_apply:
            with _defaults_lock:
                _defaults_ref_counts[ref_key] -= 1
                if not _defaults_ref_counts[ref_key]:
                    del _defaults_ref_counts[ref_key]
                    spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, wait for all of them, and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
