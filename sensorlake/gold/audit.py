"""Reconcile the stored Gold marts against Silver.

The layers diverge when a Silver date partition is overwritten or repaired and then fails the quality gate, leaving
a stale Gold partition. This cannot be detected from the marts alone.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit

from sensorlake.gold.marts import MARTS, Mart
from sensorlake.operators.days import date_filter
from sensorlake.silver.repair import filter_valid_rows, accepted_readings_table
from sensorlake.sources.lake import Lake


def reconcile_marts(lake: Lake, readings: DataFrame) -> DataFrame:
    """Count expected, stored and exactly matching rows per date and mart.

    The status is `unpublished` if no rows are stored, `current` if all rows match, `rescued` if the date was rescued
    and its rows match those computed from the valid readings alone, and `differs` otherwise.
    """
    status_sql = """CASE WHEN sum(stored) = 0 THEN 'unpublished'
                     WHEN bool_and(stored = due) THEN 'current'
                     WHEN bool_and(stored = due_if_rescued) THEN 'rescued'
                     ELSE 'differs' END"""
    valid_readings = filter_valid_rows(
        readings.filter(date_filter(accepted_readings_table(lake).partitions()))
    )
    return (
        reduce(
            DataFrame.union,
            (
                _compare_row_counts(mart, lake, readings, valid_readings)
                for mart in MARTS
            ),
        )
        .groupBy("run_date", "mart")
        .agg(
            F.sum("due").alias("due_rows"),
            F.sum("stored").alias("stored_rows"),
            F.sum(least("due", "stored")).alias("matching_rows"),
            expr(status_sql).alias("status"),
        )
    )


def _compare_row_counts(
    mart: Mart, lake: Lake, readings: DataFrame, valid_readings: DataFrame
) -> DataFrame:
    """Count occurrences of each distinct mart row in the expected, expected-after-rescue and stored datasets."""
    datasets = {
        "due": mart.summarise(readings),
        "due_if_rescued": mart.summarise(valid_readings),
        "stored": mart.table(lake).read(),
    }
    return (
        reduce(
            DataFrame.unionByName,
            (df.withColumn("side", lit(label)) for label, df in datasets.items()),
        )
        .groupBy(*mart.schema.names)
        .agg(*(count_if(col("side") == label).alias(label) for label in datasets))
        .select("run_date", lit(mart.name).alias("mart"), *datasets)
    )
