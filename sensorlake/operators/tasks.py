"""Distribute work to executors by repartitioning small scans and shipping helper modules to Python workers."""

import sys
from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sensorlake.sources.storage import file_count


def is_small_scan(df: DataFrame) -> bool:
    """Return whether the input files are too few and too small to guarantee that all cores are used."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return file_count(df) < parallelism and df.rdd.getNumPartitions() <= parallelism


def repartition_if_small_scan(
    df: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` across all cores only if its source `scan` (by default `df` itself) is a small scan.

    This only pays off before work that costs much more per row than a shuffle, such as parsing JSON.
    """
    if is_small_scan(df if scan is None else scan):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def bind_for_executors(function: Callable, **kwargs) -> Callable:
    """Bind keyword arguments to a function and pickle its module by value, so executors don't need it installed.

    The function's module must not import anything else from this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return partial(function, **kwargs)
