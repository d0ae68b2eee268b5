"""Build per-sensor time series from stored readings, which may contain duplicates and gaps."""

from pyspark.sql import Column, DataFrame


def filter_sensor_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null sensor ID and timestamp."""
    return readings.filter("sensor_id IS NOT NULL AND timestamp IS NOT NULL")


def aggregate_sensor_points(readings: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per sensor and timestamp, using `agg_exprs` to resolve duplicates."""
    return (
        filter_sensor_readings(readings)
        .groupBy("sensor_id", "timestamp")
        .agg(*agg_exprs)
    )
