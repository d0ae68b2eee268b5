"""Approximate distinct counts of reporting and alerting sensors, from two HyperLogLog sketches per day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from sensorlake.functions.ratings import is_alert
from sensorlake.schemas import BINARY, DATE, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.partitioned import PartitionedTable

# 2^15 registers give a standard error of about 0.6 percent, at 32 kB per sketch.
REGISTER_BITS = 15

_SKETCH_COLUMNS = ("sensors", "alerting")


def reach_sketches_table(lake: Lake) -> PartitionedTable:
    """Return the table of daily sketches: one for reporting sensors and one for alerting sensors."""
    return lake.table(
        "summaries/sensor_reach",
        schema_of(run_date=DATE, sensors=BINARY, alerting=BINARY),
    )


def store_reach_sketches(
    lake: Lake, readings: DataFrame, days: Iterable[date] = ()
) -> None:
    """Overwrite the sketches for the days in `readings`, and clear any other days listed in `days`."""
    # Hash the ID first, because sketches ignore the empty string, which is a valid sensor ID.
    sensor_hash = xxhash64("sensor_id")
    sketches = (
        readings.filter("sensor_id IS NOT NULL")
        .groupBy("run_date")
        .agg(
            hll_sketch_agg(sensor_hash, REGISTER_BITS).alias("sensors"),
            hll_sketch_agg(when(is_alert(), sensor_hash), REGISTER_BITS).alias(
                "alerting"
            ),
        )
    )
    reach_sketches_table(lake).replace(sketches, days)


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_reach(lake: Lake, days: Iterable[date]) -> DataFrame:
    """Return one row with the estimated distinct counts of `sensors` and `alerting` sensors over the given days."""
    return (
        reach_sketches_table(lake)
        .read(days)
        .agg(*(_estimate_distinct_count(name).alias(name) for name in _SKETCH_COLUMNS))
    )


def estimate_trailing_reach(lake: Lake, window_days: int = 7) -> DataFrame:
    """Estimate distinct sensor counts for each stored day and for the trailing window that ends on it."""
    is_current_day = col("age") == 0
    estimates = [
        _estimate_distinct_count(sketch).alias(f"{period}_{name}")
        for name in _SKETCH_COLUMNS
        for period, sketch in (("day", when(is_current_day, col(name))), ("week", name))
    ]
    return (
        reach_sketches_table(lake)
        .read()
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(date_add("run_date", "age").alias("run_date"))
        .agg(
            bool_or(is_current_day).alias("has_rows"),
            count("*").cast("int").alias("week_days"),
            *estimates,
        )
        .filter("has_rows")
        .drop("has_rows")
    )
