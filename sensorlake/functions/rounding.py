"""Deterministic aggregates that round the exact decimal result regardless of row order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide


def rounded_mean(column: str, decimal_places: int) -> Column:
    """Compute the mean of a double column, rounded half away from zero: the mean of 20.12 and 20.13 is 20.13.

    A plain `round(avg())` can round such a tie either way, depending on partitioning. Here each value is
    split into integer hundredths, which sum exactly as doubles, and a remainder. The remainder is zero for Silver's
    two-decimal values and otherwise preserves extra digits, NaN and infinities. This is much cheaper than decimal
    sums and cannot overflow. The inner `round` removes the floating-point error from the division.
    """
    hundredths = f"if(abs({column}) < 1e13, rint({column} * 100), 0)"
    total = f"sum({hundredths}) / 100 + sum({column} - {hundredths} / 100)"
    return expr(
        f"round(round(try_divide({total}, count({column})), 10), {decimal_places})"
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0. A single division preserves rounding ties."""
    return try_divide(part * 100.0, total)
