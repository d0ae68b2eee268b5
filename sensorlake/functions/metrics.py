"""The five sensor metrics, with their valid physical ranges and storage precision."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


@dataclass(frozen=True)
class Metric:
    """A metric column with inclusive bounds. If `high` is None, any finite value of at least `low` is valid."""

    name: str
    low: int
    high: int | None
    places: int

    @property
    def out_of_range_sql(self) -> str:
        """Quality gate predicate, null for null input. NaN sorts above all numbers, so only `high` can catch it."""
        below_min_sql = f"{self.name} < {self.low}"
        return (
            below_min_sql
            if self.high is None
            else f"{below_min_sql} OR {self.name} > {self.high}"
        )

    @property
    def valid_sql(self) -> str:
        """Stricter predicate used by reports, which always rejects NaN and infinity."""
        upper_bound_sql = (
            "< double('Infinity')" if self.high is None else f"<= {self.high}"
        )
        return f"{self.name} >= {self.low} AND {self.name} {upper_bound_sql}"

    def is_valid(self) -> Column:
        return expr(self.valid_sql)

    def if_valid(self) -> Column:
        """Return the value if it is valid, otherwise null."""
        return expr(f"CASE WHEN {self.valid_sql} THEN {self.name} END")


# Column name, minimum and maximum valid value, and decimal places in Silver.
TEMPERATURE = Metric("temperature_f", -60, 160, 2)
HUMIDITY = Metric("humidity_pct", 0, 100, 2)
WIND = Metric("wind_speed_mph", 0, 200, 2)
SMOKE = Metric("pm25_ugm3", 0, None, 2)
BATTERY = Metric("battery_pct", 0, 100, 1)

WEATHER_METRICS = (TEMPERATURE, HUMIDITY, WIND, SMOKE)
METRICS = (*WEATHER_METRICS, BATTERY)
METRIC_NAMES = tuple(metric.name for metric in METRICS)


def all_valid(metrics: Iterable[Metric]) -> Column:
    """Check whether a row has a valid value for every given metric."""
    return expr(" AND ".join(metric.valid_sql for metric in metrics))


def all_finite(*columns: str) -> Column:
    """Check that none of the columns is NaN or infinite. Never true if any column is null."""
    return expr(
        " AND ".join(f"abs({column}) < double('Infinity')" for column in columns)
    )


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(all_finite(column), col(column))
