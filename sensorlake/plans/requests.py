"""Process a table of single-day run requests.

All valid requests for a job are batched into one Spark job over the requested days, so a thousand requests cost
little more than four. The jobs read the given inputs rather than each other's output, so they can run in any order.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, concat, expr, lit, when

from sensorlake.functions.parsing import parse_date_prefix
from sensorlake.gold.marts import SENSOR_OPS, WILDFIRE_RISK, Mart
from sensorlake.plans.jobs import EXECUTION_DATE_PATTERN
from sensorlake.quality.checks import Expectations
from sensorlake.quality.gate import check_days
from sensorlake.session import run_in_parallel
from sensorlake.silver.transform import transform_days
from sensorlake.sources.lake import SILVER_FOLDER, Lake
from sensorlake.sources.layouts import DayLayout

# Supported jobs and their output folders, relative to the lake root.
OUTPUT_FOLDERS = {
    "transform": SILVER_FOLDER,
    "quality_check": None,
    "zone_mart": WILDFIRE_RISK.folder,
    "sensor_mart": SENSOR_OPS.folder,
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's run_date, which is null if its job or execution date is invalid."""
    is_valid = col("job").isin(*OUTPUT_FOLDERS) & col("execution_date").rlike(
        rf"\A{EXECUTION_DATE_PATTERN}\z"
    )
    return requests.withColumn(
        "run_date", when(is_valid, parse_date_prefix("execution_date"))
    )


def process_requests(
    lake: Lake,
    requests: DataFrame,
    documents: DataFrame,
    readings: DataFrame,
    expected: Expectations,
) -> DataFrame:
    """Run the requested jobs. Return each request's status, count of rows written or checks failed, and output path."""

    def run_transform(days: Sequence[date]) -> DataFrame:
        transform_days(lake, documents, days)
        return lake.silver.read(days).groupBy("run_date").count()

    def run_quality_check(days: Sequence[date]) -> DataFrame:
        return (
            check_days(readings, expected, days)
            .to_frame(lake.spark)
            .select("run_date", "failed_checks")
        )

    def build_mart(mart: Mart, days: Sequence[date]) -> DataFrame:
        mart.publish(lake, readings, days)
        return mart.table(lake).read(days).groupBy("run_date").count()

    runners = {
        "transform": run_transform,
        "quality_check": run_quality_check,
        "zone_mart": partial(build_mart, WILDFIRE_RISK),
        "sensor_mart": partial(build_mart, SENSOR_OPS),
    }
    validated_requests = validate_requests(requests)
    days_by_job = dict(
        validated_requests.dropna(subset="run_date")
        .groupBy("job")
        .agg(collect_set("run_date"))
        .collect()
    )
    count_dfs = run_in_parallel(
        lake.spark,
        [
            partial(runner, sorted(days_by_job.get(job, [])))
            for job, runner in runners.items()
        ],
    )
    results = reduce(
        DataFrame.union,
        (
            df.toDF("run_date", "result_count").withColumn("job", lit(job))
            for job, df in zip(runners, count_dfs)
        ),
    )
    output_folder = coalesce(
        *(when(col("job") == job, folder) for job, folder in OUTPUT_FOLDERS.items())
    )
    return validated_requests.join(results, ["job", "run_date"], "left").select(
        "request_id",
        expr("""CASE WHEN run_date IS NULL THEN 'rejected'
                       WHEN job = 'quality_check' AND result_count > 0 THEN 'failed'
                       ELSE 'done' END AS status"""),
        "run_date",
        expr("if(run_date IS NULL, NULL, coalesce(result_count, 0)) AS result_count"),
        concat(output_folder, lit("/"), DayLayout().row_folder()).alias("output_path"),
    )
