"""Helpers for lists of dates, whose size is bounded by the date range rather than the row count."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    spark_partition_id,
    unix_date,
)

from sensorlake.sources.parquet import MAX_OPEN_FILES

# Minimum row count that justifies a separate output file.
_ROWS_PER_FILE = 100_000


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the last day, {end_date}, lies before the first, {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct run dates in ascending order."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def is_clustered_by_day(df: DataFrame) -> bool:
    """Return whether the DataFrame can be written partitioned by run_date without a shuffle.

    There must be enough tasks to use most cores. Each task must hold either only a few run dates or enough rows per
    date to fill a file: Spark packs files into tasks by size, so a task reading a long history may get many dates.
    """
    partition_counts = (
        df.select(spark_partition_id().alias("task"), "run_date")
        .groupBy("task", "run_date")
        .count()
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT task)",
        "size(collect_set(run_date))",
        "coalesce(sum(count), 0)",
    )
    file_count, task_count, day_count, row_count = partition_counts.selectExpr(
        *agg_exprs
    ).first()
    max_files = max(
        2 * (task_count + day_count),
        min(row_count // _ROWS_PER_FILE, task_count * (MAX_OPEN_FILES - 1)),
    )
    return (
        2 * task_count > df.sparkSession.sparkContext.defaultParallelism
        and file_count <= max_files
    )


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in days)


def date_filter(days: Iterable[date], column: str = "run_date") -> Column:
    """Build a predicate that tests whether `column` is in `days` and can be pushed down to Parquet scans."""
    literals = _date_literals(days)
    return expr(f"{column} IN ({literals})" if literals else "false")


def days_array(days: Iterable[date]) -> Column:
    """Return the dates as an array literal."""
    return expr(f"CAST(array({_date_literals(days)}) AS array<date>)")


def days_frame(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Return the dates as a DataFrame with a single run_date column."""
    return spark.range(0, 1, 1, 1).select(explode(days_array(days)).alias("run_date"))


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return every date from the minimum to the maximum run_date, including dates with no rows."""
    return df.selectExpr("sequence(min(run_date), max(run_date)) AS days").selectExpr(
        "explode(days) AS run_date"
    )


def cross_join_days(
    df: DataFrame, days: DataFrame, output_col: str = "run_date"
) -> DataFrame:
    """Repeat every row once per distinct run_date of `days`, for reports that must also show missing data."""
    day_list = days.select("run_date").distinct().agg(collect_list("run_date")).scalar()
    return df.withColumn(output_col, day_list).withColumn(
        output_col, explode(output_col)
    )


def calendar_window(
    partition_col: str, date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range window bounded by calendar-day offsets from the current row's date."""
    return (
        Window.partitionBy(partition_col)
        .orderBy(unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )
