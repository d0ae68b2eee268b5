"""Sigma clipping: iteratively remove values far from their group's mean until no outliers remain."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from sensorlake.functions.magnitudes import compute_scaled_statistic
from sensorlake.operators.counters import Counters
from sensorlake.operators.joins import fits_broadcast
from sensorlake.sources.scratch import ScratchFolder, materialize

# Prevents rounding errors from removing a value that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-12
# Moments are computed around a `pivot`, the previous iteration's minimum. If the pivot is too far from the data, they
# lose precision, and the iteration is repeated with a new pivot.
_IS_NUMERICALLY_STABLE = "abs(least - pivot) <= 16 * (greatest - least)"
_STATS_COLUMNS = [
    "key",
    "value_count",
    "kept_count",
    "passes",
    "mean",
    "stddev",
    "greatest",
]


def sigma_clip(df: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip each group of a DataFrame with a string `key` and a finite `value`.

    Returns the key, value_count, kept_count, the number of `passes` that removed outliers, and the mean, population
    stddev and maximum (`greatest`) of the remaining values. These always form a contiguous range, so each iteration is
    one partial aggregation over the materialized value counts, filtered to the ranges of the unconverged groups.
    """
    threshold = f"{num_stddevs * _TOLERANCE_FACTOR!r}d * stddev"
    has_outliers = f"mean - least > {threshold} OR greatest - mean > {threshold}"
    next_range_exprs = [
        "key",
        "value_count",
        f"passes + int({_IS_NUMERICALLY_STABLE}) AS passes",
        "least AS pivot",
        "greatest AS ceiling",
        "mean AS centre",
        f"if({_IS_NUMERICALLY_STABLE}, {threshold}, double('Infinity')) AS reach",
    ]
    agg_exprs = _stats_aggregates()
    converged_dfs = []
    apply_join_hint = None
    with ScratchFolder(df.sparkSession, "clipping") as scratch:
        value_counts = scratch.store(df.groupBy("key", "value").count())
        remaining = value_counts.selectExpr(
            "*", "0L AS value_count", "0L AS passes", "0d AS pivot"
        )
        while True:
            stats = remaining.groupBy("key", "value_count", "passes", "pivot").agg(
                *agg_exprs
            )
            counters = Counters(unfinished=count_if("unfinished"))
            status_cols = {
                "value_count": greatest("value_count", "kept_count"),
                "unfinished": expr(
                    f"least < greatest AND (NOT {_IS_NUMERICALLY_STABLE} OR {has_outliers})"
                ),
            }
            groups = scratch.store(counters.watch(stats.withColumns(status_cols)))
            converged_dfs.append(
                groups.filter("NOT unfinished").select(*_STATS_COLUMNS)
            )
            if not counters.read()["unfinished"]:
                return materialize(reduce(DataFrame.union, converged_dfs))
            ranges = groups.filter("unfinished").selectExpr(*next_range_exprs)
            # The number of ranges never grows, so the broadcast size check is only needed once.
            apply_join_hint = apply_join_hint or (
                broadcast if fits_broadcast(ranges) else lambda ranges_df: ranges_df
            )
            in_range = (
                "value BETWEEN pivot AND ceiling AND abs(value - centre) <= reach"
            )
            remaining = value_counts.join(apply_join_hint(ranges), "key").filter(
                in_range
            )


def _stats_aggregates() -> list[Column]:
    min_value = F.min("value")
    max_value = F.max("value")
    pivot = col("pivot")

    def compute_moment(power: int, scale: float) -> Column:
        return F.sum(
            col("count") * F.pow(col("value") * scale - pivot * scale, power)
        ) / F.sum("count")

    def compute_stddev(scale: float) -> Column:
        return (
            sqrt(
                greatest(
                    compute_moment(2, scale) - F.pow(compute_moment(1, scale), 2),
                    lit(0.0),
                )
            )
            / scale
        )

    magnitude = greatest(F.abs(min_value), F.abs(max_value), F.abs(pivot))
    mean = compute_scaled_statistic(
        magnitude, lambda scale: pivot + compute_moment(1, scale) / scale
    )
    return [
        F.sum("count").alias("kept_count"),
        min_value.alias("least"),
        max_value.alias("greatest"),
        when(min_value < max_value, mean).otherwise(min_value).alias("mean"),
        when(min_value < max_value, compute_scaled_statistic(magnitude, compute_stddev))
        .otherwise(0.0)
        .alias("stddev"),
    ]
