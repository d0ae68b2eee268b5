"""Join helpers for skewed keys and inputs of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

BROADCAST_LIMIT_SETTING = "spark.sensorlake.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Estimated size of one 64-bit Bloom filter word when stored as a row of a broadcast table.
_FILTER_WORD_BYTES = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a flat DataFrame fits the broadcast limit. Runs a job, so `df` should be cheap or materialized."""
    string_bytes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{16 * len(df.columns)}L", *string_bytes])
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]
    return total_bytes <= _broadcast_limit(df)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame `fits_broadcast`; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns with null-safe equality, keeping the left side's key columns.

    Also use this to join a per-key aggregate back to its rows. A plain join would reuse the aggregate's partitioning,
    which stops adaptive query execution from splitting skewed partitions; this join gets its own shuffle.
    """
    right_aliases = {name: f"right_{name}" for name in join_keys}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that cannot match `keys` and rows that may. Matching is null-safe.

    The keys are broadcast as a Bloom filter within the broadcast limit. Their column names and types must match `df`.
    """
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_count = max(_broadcast_limit(keys) // _FILTER_WORD_BYTES, 1)
    word_index = expr(f"pmod({hash_sql}, {word_count})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(~may_match).select(*df.columns), probed.filter(
        may_match
    ).select(*df.columns)


def join_sparse(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    gather_by: str = "",
) -> DataFrame:
    """Run a left or left_anti `join_null_safe` where few rows of `left` match a materialized `right` of any size.

    If `right` is too large to broadcast, only the rows that may match are shuffled, then rebalanced by `gather_by`.
    """
    if fits_broadcast(right):
        return join_null_safe(left, broadcast(right), join_keys, how)
    unmatched, candidates = split_by_bloom_filter(left, right.select(*join_keys))
    joined = join_null_safe(candidates, right, join_keys, how)
    return unmatched.unionByName(
        joined.hint("rebalance", gather_by) if gather_by else joined,
        allowMissingColumns=True,
    )
