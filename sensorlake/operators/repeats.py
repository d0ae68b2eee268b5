"""Detect duplicate timestamps within a group without shuffling one row per reading.

Sensors report at regular intervals, so readings aligned to five-minute boundaries are pre-aggregated into one row
per day and minute of the hour, with a count for each hour. This reduces the shuffled rows by up to 24x. Unaligned
timestamps get their own bucket in the same scan. Equal timestamps always map to the same bucket, so the result is
exact for any data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, when

from sensorlake.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, utc_hour
from sensorlake.operators.joins import fits_broadcast, join_null_safe
from sensorlake.sources.scratch import materialize

_TIME_BUCKET_SECONDS = 300


def with_count_bucket(df: DataFrame) -> DataFrame:
    """Add the bucket key (`at_hour_zero`) and counter index (`hour`) used to count each row's timestamp."""
    is_aligned = expr(
        f"unix_micros(timestamp) % {_TIME_BUCKET_SECONDS * MICROS_PER_SECOND} = 0"
    )
    at_hour_zero = expr(
        f"unix_micros(timestamp) - hour * {SECONDS_PER_HOUR * MICROS_PER_SECOND}"
    )
    return df.withColumn("hour", when(is_aligned, utc_hour()).otherwise(0)).withColumn(
        "at_hour_zero", at_hour_zero
    )


def hourly_counts() -> Column:
    """Return an aggregate expression that builds an array of row counts indexed by `hour`."""
    counts_sql = ", ".join(f"count(if(hour = {hour}, 1, NULL))" for hour in range(24))
    return expr(f"array({counts_sql}) AS tally")


def find_duplicate_timestamps(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group and timestamp with more than one row, with the count in `copies`. Nulls compare equal."""
    return (
        with_count_bucket(df)
        .groupBy(*group_cols, "at_hour_zero")
        .agg(hourly_counts())
        .filter("array_max(tally) > 1")
        .selectExpr(*group_cols, "at_hour_zero", "posexplode(tally) AS (hour, copies)")
        .filter("copies > 1")
        .selectExpr(
            *group_cols,
            f"timestamp_micros(at_hour_zero + hour * {SECONDS_PER_HOUR * MICROS_PER_SECOND}) AS timestamp",
            "copies",
        )
    )


def split_duplicate_candidates(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (known unique, possible duplicates) by group and timestamp, without shuffling them.

    If the duplicate keys are too large to broadcast, every row is returned as a possible duplicate.
    """
    join_keys = [*group_cols, "timestamp"]
    duplicate_keys = materialize(
        find_duplicate_timestamps(df, group_cols).select(*join_keys)
    )
    if not fits_broadcast(duplicate_keys):
        return df.filter("false"), df
    unique_df, candidates_df = (
        join_null_safe(df, broadcast(duplicate_keys), join_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df, candidates_df
