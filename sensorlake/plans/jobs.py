"""Single-day jobs for a scheduler to call individually.

Each job takes an input path and an execution date, which is validated before any work starts; None means the current
UTC time. A job's return value provides the input path for the next job. Jobs use the caller's SparkSession if given,
and otherwise start and stop their own.
"""

import re
from datetime import date, datetime, time, timezone

from pyspark.sql import SparkSession

from sensorlake.bronze.landing import LandingReport, land_documents, report_landed
from sensorlake.functions.parsing import DATE_PATTERN
from sensorlake.gold.marts import SENSOR_OPS, WILDFIRE_RISK, Mart
from sensorlake.operators.days import date_filter
from sensorlake.quality.checks import Expectations
from sensorlake.quality.gate import DayVerdict, check_days
from sensorlake.session import session_scope
from sensorlake.silver.transform import transform_days
from sensorlake.sources.bronze_files import read_day_for_all_feeds
from sensorlake.sources.lake import Lake
from sensorlake.sources.silver_files import read_silver_day
from sensorlake.sources.tables import read_table_at

# An ISO 8601 date, optionally with a time of any precision and an offset.
_HOURS = r"(?:[01]\d|2[0-3])"
_TIME = _HOURS + r"(?::[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?)?"
_OFFSET = rf"(?:Z|[+-]{_HOURS}(?::?[0-5]\d)?)"
EXECUTION_DATE_PATTERN = rf"{DATE_PATTERN}(?:[T ]{_TIME}{_OFFSET}?)?"

ExecutionDate = str | date | None


def parse_logical_time(execution_date: ExecutionDate) -> datetime:
    """Parse a run's logical time as a naive datetime, ignoring any UTC offset. A date alone means midnight."""
    execution_date = (
        datetime.now(timezone.utc) if execution_date is None else execution_date
    )
    iso_text = (
        execution_date.isoformat()
        if isinstance(execution_date, date)
        else execution_date
    )
    if not re.fullmatch(EXECUTION_DATE_PATTERN, iso_text, re.ASCII):
        raise ValueError(f"not an ISO 8601 date or date-time: {iso_text!r}")
    time_text = re.match(r"[\d:]*", iso_text[11:])[0] or "00"
    return datetime.combine(
        date.fromisoformat(iso_text[:10]), time.fromisoformat(time_text)
    )


def parse_execution_date(execution_date: ExecutionDate) -> date:
    """Parse a run's logical date."""
    return parse_logical_time(execution_date).date()


def land(
    deliveries_path: str,
    execution_date: ExecutionDate,
    lake_root: str,
    interval_seconds: int = Expectations.interval_seconds,
    spark: SparkSession | None = None,
) -> LandingReport:
    """Land one day's deliveries under the report's `root`, as one document per feed named by the logical time."""
    logical_time = parse_logical_time(execution_date)
    with session_scope(spark) as session:
        lake = Lake(session, lake_root)
        deliveries = read_table_at(session, deliveries_path, "feed_readings").filter(
            date_filter([logical_time.date()])
        )
        return report_landed(
            lake,
            land_documents(lake, deliveries, interval_seconds, logical_time.time()),
        )


def transform(
    bronze_path: str,
    execution_date: ExecutionDate,
    lake_root: str,
    spark: SparkSession | None = None,
) -> str:
    """Overwrite one day's Silver partition from the documents of all feeds, and return the partition path."""
    day = parse_execution_date(execution_date)
    with session_scope(spark) as session:
        lake = Lake(session, lake_root)
        transform_days(
            lake, read_day_for_all_feeds(session, bronze_path, day, lake_root), [day]
        )
        return lake.silver.folder(day)


def quality_check(
    silver_path: str,
    execution_date: ExecutionDate = None,
    expected: Expectations = Expectations(),
    spark: SparkSession | None = None,
) -> DayVerdict:
    """Run the quality gate for one day. Raise `QualityGateError` on failure so the scheduler does not build Gold."""
    day = parse_execution_date(execution_date)
    with session_scope(spark) as session:
        report = check_days(read_silver_day(session, silver_path, day), expected, [day])
    report.raise_if_failed()
    return report.verdicts[0]


def zone_mart(
    silver_path: str,
    execution_date: ExecutionDate,
    lake_root: str,
    spark: SparkSession | None = None,
) -> str:
    """Overwrite one day's partition of the zone mart, and return the partition path."""
    return _build_mart(
        WILDFIRE_RISK,
        silver_path,
        parse_execution_date(execution_date),
        lake_root,
        spark,
    )


def sensor_mart(
    silver_path: str,
    execution_date: ExecutionDate,
    lake_root: str,
    spark: SparkSession | None = None,
) -> str:
    """Overwrite one day's partition of the sensor mart, and return the partition path."""
    return _build_mart(
        SENSOR_OPS, silver_path, parse_execution_date(execution_date), lake_root, spark
    )


def _build_mart(
    mart: Mart, silver_path: str, day: date, lake_root: str, spark: SparkSession | None
) -> str:
    with session_scope(spark) as session:
        lake = Lake(session, lake_root)
        mart.publish(lake, read_silver_day(session, silver_path, day), [day])
        return mart.table(lake).folder(day)
