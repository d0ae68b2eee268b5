"""Declarative definitions of the 17 data quality checks, shared by the gate, the quarantine and the live verdict."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from sensorlake.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from sensorlake.functions.metrics import METRIC_NAMES, METRICS
from sensorlake.sources.tables import read_table

READING_KEY = ("sensor_id", "timestamp")
SENSOR_DAY_KEY = ("run_date", "sensor_id")
DAILY_READING_KEY = (*SENSOR_DAY_KEY, "timestamp")

# Columns that must never be null, in check order.
REQUIRED_COLUMNS = ("sensor_id", "zone_id", "timestamp", *METRIC_NAMES)

# Allowed row count range, as a percentage of the expected daily volume.
MIN_VOLUME_PCT = 80
MAX_VOLUME_PCT = 120

# Failure messages as printf formats: argument 1 is the observed value, argument 2 the threshold.
_TOO_FEW_ROWS = "reading_count %1$d below minimum %2$d"
_TOO_MANY_ROWS = "reading_count %1$d above maximum %2$d"
_NULL_VALUES = "null values in required column '{column}': %1$d rows"
_OUT_OF_RANGE = "out-of-range values in '{column}': %1$d rows ({condition})"
_DUPLICATE_KEYS = "duplicate sensor_id + timestamp combinations: %1$d"
_TOO_FEW_SENSORS = "only %1$d/%2$d sensors reported data"


@dataclass(frozen=True)
class Expectations:
    """Expected sensor count and reporting interval. Defaults to 12 sensors reporting every five minutes."""

    sensor_count: int = 12
    interval_seconds: int = 300

    def __post_init__(self) -> None:
        if self.sensor_count < 0 or self.interval_seconds <= 0:
            raise ValueError(
                "the sensor count must not be negative and the interval must be positive"
            )

    @property
    def min_rows(self) -> int:
        return self._share_of_volume(MIN_VOLUME_PCT)

    @property
    def max_rows(self) -> int:
        return self._share_of_volume(MAX_VOLUME_PCT)

    def _share_of_volume(self, percent: int) -> int:
        return (
            self.sensor_count
            * SECONDS_PER_DAY
            * percent
            // (self.interval_seconds * 100)
        )


def load_registry_expectations(spark: SparkSession, data_dir: str) -> Expectations:
    """Return expectations for hourly readings from every sensor in the data directory's registry."""
    return Expectations(
        read_table(spark, data_dir, "sensors").count(),
        interval_seconds=SECONDS_PER_HOUR,
    )


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. `measure` is the name of the column that counts the rows matching `failure_sql`."""

    number: int
    measure: str
    failure_sql: str
    message: str


NULL_CHECKS = tuple(
    RowCheck(
        number,
        f"null_{column}",
        f"{column} IS NULL",
        _NULL_VALUES.format(column=column),
    )
    for number, column in enumerate(REQUIRED_COLUMNS, start=3)
)
RANGE_CHECKS = tuple(
    RowCheck(
        number,
        f"bad_{metric.name}",
        metric.out_of_range_sql,
        _OUT_OF_RANGE.format(column=metric.name, condition=metric.out_of_range_sql),
    )
    for number, metric in enumerate(METRICS, start=11)
)
ROW_CHECKS = NULL_CHECKS + RANGE_CHECKS
DUPLICATE_CHECK_NO = 16


def defect_counts() -> list[Column]:
    """Return aggregate expressions for a group's row count and its failure count for each row-level check."""
    failure_counts = [
        expr(f"count_if({check.failure_sql}) AS {check.measure}")
        for check in ROW_CHECKS
    ]
    return [expr("count(*) AS row_count"), *failure_counts]


@dataclass(frozen=True)
class DayCheck:
    """A day-level check that passes when the SQL predicate `measure comparison threshold` is true."""

    number: int
    measure: str
    comparison: str
    threshold: int
    message: str

    @property
    def passed_sql(self) -> str:
        return f"{self.measure} {self.comparison} {self.threshold}L"


def build_day_checks(expected: Expectations) -> list[DayCheck]:
    """Build all day-level checks, in the order their failures are reported."""
    return [
        DayCheck(1, "row_count", ">=", expected.min_rows, _TOO_FEW_ROWS),
        DayCheck(2, "row_count", "<=", expected.max_rows, _TOO_MANY_ROWS),
        *(
            DayCheck(check.number, check.measure, "<=", 0, check.message)
            for check in ROW_CHECKS
        ),
        DayCheck(DUPLICATE_CHECK_NO, "duplicate_keys", "<=", 0, _DUPLICATE_KEYS),
        DayCheck(17, "sensor_count", ">=", expected.sensor_count, _TOO_FEW_SENSORS),
    ]
