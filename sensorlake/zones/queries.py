"""Entry points that run the zone reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.tables import read_table
from sensorlake.zones import danger, smoke, weather


def zone_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fire weather by week and month, per zone and network-wide."""
    return weather.compute_period_rollup(read_table(spark, data_dir, "readings"))


def zone_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's daily extremes, with the sensor and timestamp of each."""
    return weather.find_daily_peaks(read_table(spark, data_dir, "readings"))


def zone_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each zone by hour of day."""
    return weather.compute_hourly_profile(read_table(spark, data_dir, "readings"))


def zone_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between temperature, humidity, wind and smoke per zone."""
    return weather.metric_correlations(read_table(spark, data_dir, "readings"))


def zone_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's trailing seven-day statistics and consecutive alert days."""
    return danger.compute_trailing_week(read_table(spark, data_dir, "readings"))


def top_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten zones by alert share."""
    return danger.rank_zones_by_alert_share(read_table(spark, data_dir, "readings"))


def smoke_exposure_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 level per zone and hour."""
    return smoke.compute_trailing_exposure(read_table(spark, data_dir, "readings"))


def robust_smoke_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's baseline PM2.5 level, excluding outliers."""
    return smoke.compute_smoke_baseline(read_table(spark, data_dir, "readings"))
