"""Overflow-safe statistics for finite values whose squares exceed the range of a double."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_OVERFLOW_THRESHOLD = 1e100
# A power of two, so scaling is lossless. Keeps the square of any double above `_OVERFLOW_THRESHOLD` in range.
_DOWNSCALE_FACTOR = 2.0**-600


def compute_scaled_statistic(
    max_magnitude: Column, statistic_fn: Callable[[float], Column]
) -> Column:
    """Evaluate `statistic_fn` with the downscale factor if `max_magnitude` risks overflow, else with a scale of 1."""
    return when(
        max_magnitude > _OVERFLOW_THRESHOLD, statistic_fn(_DOWNSCALE_FACTOR)
    ).otherwise(statistic_fn(1.0))


def aggregate_without_overflow(
    agg_fn: Callable[[Column], Column], column: str
) -> Column:
    """Compute a column's mean or standard deviation with `agg_fn`, rescaling large values to avoid overflow."""
    return compute_scaled_statistic(
        F.max(F.abs(column)), lambda scale: agg_fn(col(column) * scale) / scale
    )
