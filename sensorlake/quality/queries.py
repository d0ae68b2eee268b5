"""Entry points that run the quality gate and its reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.quality import feeds, monitoring
from sensorlake.quality.checks import load_registry_expectations
from sensorlake.quality.rules import evaluate_rules
from sensorlake.sources.lake import Lake
from sensorlake.sources.scratch import materialize
from sensorlake.sources.tables import read_table


def quality_metrics_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily defect counts per feed and return the stored table."""
    table = monitoring.feed_metrics_table(Lake.scratch(spark))
    readings = read_table(spark, data_dir, "readings")
    sensors = read_table(spark, data_dir, "sensors")
    table.replace(monitoring.feed_metrics(readings, sensors))
    return table.read()


def quality_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's bad-value rate with that of the preceding week."""
    return monitoring.compute_bad_value_trend(read_table(spark, data_dir, "readings"))


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that fail the duplicate check."""
    return monitoring.duplicate_keys(read_table(spark, data_dir, "readings"))


def missing_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges missing from Bronze or Silver."""
    readings = read_table(spark, data_dir, "readings")
    documents = read_table(spark, data_dir, "bronze_files")
    return monitoring.find_missing_date_ranges(readings, documents)


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the operator-defined range rules for each day."""
    return evaluate_rules(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "quality_rules"),
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source nulls and cast failures separately, per feed and field."""
    return feeds.summarise_cast_failures(read_table(spark, data_dir, "feed_readings"))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and out-of-order deliveries per feed."""
    return feeds.compute_arrival_lag(read_table(spark, data_dir, "feed_readings"))
