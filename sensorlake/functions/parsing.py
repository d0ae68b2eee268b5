"""Strict timestamp and number parsing for string columns. Malformed input yields null.

Spark's built-in casts are too permissive ("1d" is a double, "2025" is a timestamp) and interpret timestamps without
an offset in the session time zone, so input is validated with a regex before casting. Each function takes a
column name and returns the same result with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

# ISO 8601 date-time components.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_MINUTES_PATTERN = DATE_PATTERN + r"[T ]\d\d:\d\d"
_DATETIME_SECONDS_PATTERN = _DATETIME_MINUTES_PATTERN + r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

# Accepted numeric formats.
_MANTISSA_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_DECIMAL_PATTERN = rf"\s*{_MANTISSA_PATTERN}(?:[eE][+-]?\d+)?\s*"
_SHORT_EXPONENT_DECIMAL_PATTERN = rf"\s*{_MANTISSA_PATTERN}(?:[eE][+-]?\d\d?)?\s*"
_INFINITY_PATTERN = r"(?i)\s*[+-]?inf(?:inity)?\s*"
_NAN_PATTERN = r"(?i)\s*[+-]?nan\s*"
_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A{pattern}\z'"


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 date or date-time (T or space separator, UTC by default), returning null if invalid."""
    return expr(f"""
        try_cast(CASE
            WHEN {_full_match_sql(column, _DATETIME_SECONDS_PATTERN + _UTC_OFFSET_PATTERN)} THEN {column}
            WHEN {_full_match_sql(column, _DATETIME_SECONDS_PATTERN)} THEN {column} || 'Z'
            WHEN {_full_match_sql(column, _DATETIME_MINUTES_PATTERN + _UTC_OFFSET_PATTERN)} THEN left({column}, 16) || ':00' || substr({column}, 17)
            WHEN {_full_match_sql(column, _DATETIME_MINUTES_PATTERN)} THEN {column} || ':00Z'
            WHEN {_full_match_sql(column, DATE_PATTERN)} THEN {column} || 'T00:00:00Z'
        END AS timestamp_ltz)""")


def parse_date_prefix(column: str) -> Column:
    """Parse a leading YYYY-MM-DD date, ignoring any suffix. Return null if the prefix is not a valid date."""
    prefix_sql = f"left({column}, 10)"
    return expr(
        f"CASE WHEN {_full_match_sql(prefix_sql, DATE_PATTERN)} THEN try_cast({prefix_sql} AS date) END"
    )


def parse_number(column: str) -> Column:
    """Parse a decimal number, NaN or infinity as a double, ignoring surrounding whitespace. Return null if invalid."""
    return expr(f"""
        CASE
            WHEN {_full_match_sql(column, _DECIMAL_PATTERN)} OR {_full_match_sql(column, _INFINITY_PATTERN)} THEN try_cast({column} AS double)
            WHEN {_full_match_sql(column, _NAN_PATTERN)} THEN double('NaN')
        END""")


def parse_rounded(column: str, decimal_places: int) -> Column:
    """Parse like `parse_number`, rounding the exact decimal value half away from zero: "1.005" becomes 1.01.

    Values that do not fit a decimal type (very large, very small or non-finite) need no exact rounding and are
    parsed as doubles.
    """
    decimal_sql = f"CASE WHEN {_full_match_sql(column, _SHORT_EXPONENT_DECIMAL_PATTERN)} THEN try_cast({column} AS decimal(18, {decimal_places})) END"
    return coalesce(
        expr(f"double({decimal_sql})"), F.round(parse_number(column), decimal_places)
    )


def parse_integer(column: str) -> Column:
    """Parse an integer with no fractional part or exponent, returning null if invalid."""
    return expr(
        f"CASE WHEN {_full_match_sql(column, _INTEGER_PATTERN)} THEN try_cast({column} AS bigint) END"
    )
