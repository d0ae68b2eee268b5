"""Wildfire risk ratings from the source data. Matching is exact, so "high" and "HIGH " are not valid ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit

# Valid ratings in ascending order of severity, and the subset treated as alerts.
RATINGS = ("LOW", "MODERATE", "HIGH", "CRITICAL")
ALERT_RATINGS = ("HIGH", "CRITICAL")


def has_rating(*ratings: str) -> Column:
    """Check whether `wildfire_risk` is one of the given ratings. Return null if the rating is null."""
    return col("wildfire_risk").isin(*ratings)


def is_alert() -> Column:
    """Check whether a reading has an alert rating. Return null if the rating is null."""
    return has_rating(*ALERT_RATINGS)


def severity() -> Column:
    """Return the zero-based index of `wildfire_risk` in `RATINGS`, or null for an unknown rating."""
    when_clauses = " ".join(
        f"WHEN '{rating}' THEN {level}" for level, rating in enumerate(RATINGS)
    )
    return expr(f"CASE wildfire_risk {when_clauses} END")


def severity_to_rating(level: Column) -> Column:
    """Map a severity level to its rating."""
    return get(lit(list(RATINGS)), level.cast("int"))
