"""Cast raw strings to Silver types. Malformed values never fail a job; they become nulls for the quality gate."""

from pyspark.sql import Column, DataFrame

from sensorlake.functions.metrics import METRICS
from sensorlake.functions.parsing import parse_timestamp, parse_number, parse_rounded
from sensorlake.functions.ratings import is_alert
from sensorlake.schemas import POSITION_FIELDS


def cast_metrics() -> dict[str, Column]:
    """Return expressions that cast each metric's string column to a number with Silver's precision."""
    return {
        metric.name: parse_rounded(metric.name, metric.places) for metric in METRICS
    }


def with_alert_flag(readings: DataFrame) -> DataFrame:
    """Add Silver's is_alert column."""
    return readings.withColumn("is_alert", is_alert())


def cast_readings(raw: DataFrame) -> DataFrame:
    """Parse the timestamp, cast and round the metrics, and add is_alert. Coordinates may be strings or doubles."""
    coords = {
        name: parse_number(name)
        for name, dtype in raw.dtypes
        if name in POSITION_FIELDS and dtype == "string"
    }
    return with_alert_flag(
        raw.withColumns(
            {"timestamp": parse_timestamp("timestamp"), **cast_metrics(), **coords}
        )
    )
