"""Order-dependent time series operators that never sort a whole series in one task.

A window partitioned only by sensor is bottlenecked by the sensor with the most rows. To avoid that skew, these
operators split each series into slices, process the slices independently, and then resolve slice boundaries using
a constant number of rows per slice.

"Points" are rows with a non-null `timestamp` that is unique within their key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    unix_seconds,
    when,
)

from sensorlake.functions.clock import SECONDS_PER_DAY, follows_within, time_slot


def aggregate_time_slots(
    df: DataFrame, key_cols: Sequence[str], slot_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Compute first_at, last_at and any additional aggregates per key and time slot.

    No gap within a slot can exceed `slot_seconds`, so any longer gap falls between two output rows. The number of
    output rows per key is bounded by the number of slots in the time range, so a window over them is safe.
    """
    return df.groupBy(
        *key_cols, time_slot("timestamp", slot_seconds).alias("slot")
    ).agg(
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        *agg_exprs,
    )


def with_adjacent_values(
    points: DataFrame, key_cols: Sequence[str], value_col: str, max_gap_seconds: int
) -> DataFrame:
    """Add the lag and lead values as `previous` and `next`, or null if no such point is within `max_gap_seconds`.

    Points near midnight are replicated to the adjacent day so the window can be partitioned by key and day.
    """
    epoch_seconds = unix_seconds("timestamp")
    overlapping_days = sequence(
        floor((epoch_seconds - max_gap_seconds) / SECONDS_PER_DAY),
        floor((epoch_seconds + max_gap_seconds) / SECONDS_PER_DAY),
    )
    window = Window.partitionBy(*key_cols, "slice").orderBy("timestamp")
    has_previous = follows_within(
        lag("timestamp").over(window), "timestamp", max_gap_seconds
    )
    has_next = follows_within(
        "timestamp", lead("timestamp").over(window), max_gap_seconds
    )
    return (
        points.withColumn("slice", explode(overlapping_days))
        .withColumns(
            {
                "previous": when(has_previous, lag(value_col).over(window)),
                "next": when(has_next, lead(value_col).over(window)),
            }
        )
        .filter(col("slice") == time_slot("timestamp", SECONDS_PER_DAY))
        .drop("slice")
    )


def find_runs(
    points: DataFrame,
    key_col: str,
    value_col: str,
    max_gap_seconds: int | None = None,
    sum_cols: Sequence[str] = (),
    keep: str = "true",
) -> DataFrame:
    """Return one row per maximal run of consecutive points with the same non-null value (gaps and islands).

    A gap longer than `max_gap_seconds`, if given, ends a run. Each row has the key and value, started_at, ended_at,
    point_count, the sum of each column in `sum_cols`, and next_at, the key's first timestamp after the run.
    `keep` is a SQL predicate on those columns and is applied early where that is safe.
    """
    additive_cols = ["point_count", *sum_cols]
    partial_runs = points.select(
        key_col,
        value_col,
        *sum_cols,
        time_slot("timestamp", SECONDS_PER_DAY).alias("slice"),
        col("timestamp").alias("started_at"),
        col("timestamp").alias("ended_at"),
        lit(None).cast("timestamp_ltz").alias("next_at"),
        lit(True).alias("open_start"),
        lit(1).alias("point_count"),
    )
    daily_runs = _merge_partial_runs(
        partial_runs, key_col, value_col, max_gap_seconds, additive_cols
    )
    # Only a day's first and last runs can cross a day boundary, so only those move to the null slice to be merged.
    at_boundary_sql = "open_start OR next_at IS NULL"
    candidates = daily_runs.filter(f"{at_boundary_sql} OR ({keep})")
    candidates = candidates.withColumn(
        "slice", expr(f"if({at_boundary_sql}, NULL, slice)")
    )
    return (
        _merge_partial_runs(
            candidates, key_col, value_col, max_gap_seconds, additive_cols
        )
        .filter(keep)
        .drop("slice", "open_start")
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    key_col: str,
    value_col: str,
    max_gap_seconds: int | None,
    sum_cols: list[str],
) -> DataFrame:
    """Merge contiguous partial runs within each slice. `open_start` is true while a run's predecessor is unknown."""
    window = Window.partitionBy(key_col, "slice").orderBy("started_at")
    previous_end = lag("ended_at").over(window)
    continues_run = col("open_start") & lag(value_col).over(window).eqNullSafe(
        col(value_col)
    )
    if max_gap_seconds is not None:
        continues_run &= follows_within(previous_end, "started_at", max_gap_seconds)
    flagged_runs = partial_runs.select(
        key_col,
        "slice",
        value_col,
        "started_at",
        "ended_at",
        *sum_cols,
        continues_run.alias("continues"),
        (col("open_start") & previous_end.isNull()).alias("open_start"),
        coalesce("next_at", lead("started_at").over(window)).alias("next_at"),
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged_runs.withColumn(
            "started_at",
            F.max(when(~col("continues"), col("started_at"))).over(cumulative_window),
        )
        .groupBy(key_col, "slice", "started_at", value_col)
        .agg(
            F.max("ended_at").alias("ended_at"),
            max_by("next_at", "ended_at").alias("next_at"),
            bool_or("open_start").alias("open_start"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )


def with_sum_before(
    df: DataFrame, key_col: str, order_cols: Sequence[str], block: Column, value: Column
) -> DataFrame:
    """Add `sum_before`: the running sum of `value` over the key's preceding rows, or 0 for the first row.

    `block` must split each key's rows into moderately sized groups and be non-decreasing when sorted by `order_cols`.
    """
    partial_aggs = _with_preceding_aggregate(
        df, key_col, order_cols, block, value, F.sum
    )
    total = expr("coalesce(earlier_blocks, 0) + coalesce(earlier_in_block, 0)")
    return partial_aggs.select(*df.columns, total.alias("sum_before"))


def with_max_before(
    df: DataFrame, key_col: str, order_cols: Sequence[str], block: Column, value: Column
) -> DataFrame:
    """Add `max_before`: the maximum over the key's preceding rows, or null for the first row. See `with_sum_before`."""
    partial_aggs = _with_preceding_aggregate(
        df, key_col, order_cols, block, value, F.max
    )
    return partial_aggs.select(
        *df.columns, greatest("earlier_blocks", "earlier_in_block").alias("max_before")
    )


def _with_preceding_aggregate(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    block: Column,
    value: Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    blocked_df = df.withColumn("block", block)
    cross_block_window = (
        Window.partitionBy(key_col).orderBy("block").rowsBetween(*preceding_frame)
    )
    preceding_block_aggs = (
        blocked_df.groupBy(key_col, "block")
        .agg(agg_func(value).alias("of_block"))
        .select(
            key_col,
            "block",
            agg_func("of_block").over(cross_block_window).alias("earlier_blocks"),
        )
    )
    in_block_window = (
        Window.partitionBy(key_col, "block")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    return blocked_df.withColumn(
        "earlier_in_block", agg_func(value).over(in_block_window)
    ).join(preceding_block_aggs, [key_col, "block"])
