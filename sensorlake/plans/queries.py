"""End-to-end runs over the tables in a data directory. Each uses a fresh lake and returns the results stored there."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sensorlake.operators.days import day_range, date_filter, collect_run_dates
from sensorlake.plans.late_data import merge_and_refresh
from sensorlake.plans.notices import build_notices, post_notices
from sensorlake.plans.preview import preview_backfill_impact
from sensorlake.plans.requests import process_requests
from sensorlake.quality.checks import load_registry_expectations
from sensorlake.session import run_in_parallel
from sensorlake.sources.lake import Lake
from sensorlake.sources.tables import read_table


def backfill_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each zone's daily metrics would change if every landed day were reprocessed."""
    documents = read_table(spark, data_dir, "bronze_files")
    return preview_backfill_impact(
        read_table(spark, data_dir, "readings"), documents, collect_run_dates(documents)
    )


def requested_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the operators' single-day run requests and return the result of each."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("run_requests", "bronze_files", "readings")
    )
    return process_requests(
        Lake.scratch(spark), *input_dfs, load_registry_expectations(spark, data_dir)
    )
