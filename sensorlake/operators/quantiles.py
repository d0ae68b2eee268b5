"""Exact quantiles from value counts.

Spark's built-in `percentile` holds each group in a buffer that cannot spill. Here a distributed count first reduces
each group to its distinct values: at most 22,001 for Silver's two-decimal temperatures, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr


def with_ranks(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's `last_rank` and its group's `value_count`, given one row per group and value with a `count`.

    Rows with a null value are kept but do not count towards the ranks.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    non_null_count = expr(f"sum(if({value_col} IS NULL, 0, count))")
    return value_counts.withColumns(
        {
            "last_rank": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "value_count": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _value_at_rank(value_col: str, rank_sql: str) -> str:
    return f"min({value_col}) FILTER (WHERE last_rank >= {rank_sql})"


def median(value_col: str) -> Column:
    """Return an aggregate over `with_ranks` output for the middle value, or the mean of the two middle values."""
    return expr(
        f"({_value_at_rank(value_col, '(value_count + 1) div 2')} + {_value_at_rank(value_col, 'value_count div 2 + 1')}) / 2"
    )


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Return an aggregate over `with_ranks` output for the value at rank ceil(value_count * percentile / 100)."""
    return expr(_value_at_rank(value_col, f"(value_count * {percentile} + 99) div 100"))
