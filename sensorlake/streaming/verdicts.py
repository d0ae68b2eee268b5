"""Running data quality verdicts per day, to detect failures before the nightly quality gate."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.operators.repeats import hourly_counts, with_count_bucket
from sensorlake.quality.checks import NULL_CHECKS, RANGE_CHECKS, Expectations, RowCheck
from sensorlake.schemas import BOOLEAN, DATE, LONG, STRING, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.scratch import ScratchFolder
from sensorlake.streaming.sinks import Journal, batch_version, for_each_batch

_SUM_COLUMNS = {"row_count": LONG, "null_values": LONG, "out_of_range_values": LONG}
_COUNT_BUCKET_KEY = {"run_date": DATE, "sensor_id": STRING, "at_hour_zero": LONG}
_DAY, _SENSOR, _TALLY = range(3)


def live_verdicts_table(lake: Lake) -> PartitionedTable:
    """Return the verdicts table: one row per day with its running violation counts and current pass/fail status."""
    schema = schema_of(
        run_date=DATE,
        **_SUM_COLUMNS,
        duplicate_keys=LONG,
        sensor_count=LONG,
        passed=BOOLEAN,
    )
    return lake.table("live/verdicts", schema)


def _count_failed_checks(checks: Iterable[RowCheck]) -> Column:
    """Return the number of checks that each row fails."""
    return expr(" + ".join(f"if({check.failure_sql}, 1L, 0L)" for check in checks))


def maintain_verdicts(
    lake: Lake, readings: DataFrame, expected: Expectations
) -> DataStreamWriter:
    """Update the verdicts for the days affected by each batch. Duplicates are also detected across batches.

    The state holds counts per day, per sensor and day, and per count bucket, which packs a sensor's regular readings
    into one row with a counter per hour. Each batch journals one row per day with the running sums and the number of
    new sensors. Buckets with duplicates go to a separate journal, which is re-aggregated when it gets new entries.
    Readings are never rescanned.
    """
    table = live_verdicts_table(lake)
    journal_schema = schema_of(
        run_date=DATE, **_SUM_COLUMNS, duplicate_keys=LONG, sensor_count=LONG
    )
    journal = Journal(lake.spark, f"{table.path}_journal", journal_schema)
    dup_journal = Journal(
        lake.spark,
        f"{table.path}_repeats",
        schema_of(**_COUNT_BUCKET_KEY, duplicate_keys=LONG),
    )
    passed_sql = f"""null_values + out_of_range_values + duplicate_keys = 0
        AND sensor_count >= {expected.sensor_count} AND row_count BETWEEN {expected.min_rows} AND {expected.max_rows}"""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            *(F.max(name).alias(name) for name in _SUM_COLUMNS),
            F.sum("sensor_count").alias("sensor_count"),
        ]
        agg_exprs.append(expr("coalesce(max(duplicate_keys), 0) AS duplicate_keys"))
        with ScratchFolder(lake.spark, "changes") as scratch:
            updates = scratch.store(
                updates.filter(f"level = {_DAY} OR sensor_count + duplicate_keys > 0")
            )
            dups = dup_journal.read(
                dup_journal.record(updates.filter("duplicate_keys > 0"), batch_id)
            )
            counts = updates.drop("duplicate_keys").unionByName(
                _duplicates_by_day(dups), allowMissingColumns=True
            )
            batch_days = journal.record(
                counts.groupBy("run_date").agg(*agg_exprs), batch_id
            )
        daily_metrics = journal.read(batch_days).groupBy("run_date").agg(*agg_exprs)
        table.replace(
            daily_metrics.withColumn("passed", expr(passed_sql)), clustered=True
        )

    return for_each_batch(_running_counts(readings), table, process_batch).outputMode(
        "update"
    )


def _duplicates_by_day(duplicates: DataFrame) -> DataFrame:
    """Sum duplicate keys per day. A bucket's count never decreases, so its maximum is its latest value."""
    latest_counts = duplicates.groupBy(*_COUNT_BUCKET_KEY).agg(
        F.max("duplicate_keys").alias("duplicate_keys")
    )
    return latest_counts.groupBy("run_date").agg(
        F.sum("duplicate_keys").alias("duplicate_keys")
    )


def _running_counts(readings: DataFrame) -> DataFrame:
    """Compute running sums per grouping level, duplicate_keys per bucket, and a sensor_count of 1 per new sensor."""
    checked_readings = with_count_bucket(readings).select(
        "*",
        _count_failed_checks(NULL_CHECKS).alias("null_values"),
        _count_failed_checks(RANGE_CHECKS).alias("out_of_range_values"),
        batch_version().alias("stamp"),
    )
    level = col("level")
    return (
        checked_readings.withColumn("level", explode(lit([_DAY, _SENSOR, _TALLY])))
        .withColumn("hour", when(level == _TALLY, col("hour")))
        .groupBy(
            "run_date",
            level,
            when(level >= _SENSOR, col("sensor_id")).alias("sensor_id"),
            when(level == _TALLY, col("at_hour_zero")).alias("at_hour_zero"),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum("null_values").alias("null_values"),
            F.sum("out_of_range_values").alias("out_of_range_values"),
            F.min("stamp").alias("first_stamp"),
            F.max("stamp").alias("last_stamp"),
            hourly_counts(),
        )
        .selectExpr(
            *_COUNT_BUCKET_KEY,
            *_SUM_COLUMNS,
            "level",
            f"bigint(level = {_SENSOR} AND first_stamp = last_stamp AND sensor_id IS NOT NULL) AS sensor_count",
            "bigint(size(array_remove(array_remove(tally, 0L), 1L))) AS duplicate_keys",
        )
    )
