"""Sensor health queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.fleet import battery, coverage, registry, thermometers
from sensorlake.sources.tables import read_table


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly data completeness per registered sensor and day."""
    return coverage.completeness(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sensor outages, including ongoing ones."""
    return coverage.find_outages(read_table(spark, data_dir, "readings"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to hourly intervals and interpolate short gaps."""
    return coverage.interpolate_hourly_temperatures(
        read_table(spark, data_dir, "readings")
    )


def nearest_backup_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest reporting sensors for each silent sensor and day."""
    return coverage.find_nearest_backups(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sensor registry against the readings and flag mismatches."""
    return registry.reconcile_registry(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


def sensor_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sensor's zone assignment history."""
    return registry.build_zone_periods(read_table(spark, data_dir, "readings"))


def battery_drain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's battery drain rate and days remaining."""
    return battery.forecast_battery_drain(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thermometers stuck at a constant in-range value."""
    return thermometers.stuck_runs(read_table(spark, data_dir, "readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated temperature spikes relative to the previous and next readings."""
    return thermometers.spikes(read_table(spark, data_dir, "readings"))


def sensor_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's temperature with its zone median, by week."""
    return thermometers.compute_peer_bias(read_table(spark, data_dir, "readings"))
