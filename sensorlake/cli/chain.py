"""Commands for the daily pipeline: individual steps, and end-to-end runs over a date range."""

from pyspark.sql import SparkSession

from sensorlake.cli import arguments as arg
from sensorlake.cli.arguments import Options, argument, command
from sensorlake.plans import daily, jobs
from sensorlake.plans.preview import preview_backfill_impact
from sensorlake.plans.requests import process_requests
from sensorlake.plans.resumable import resume_publishing
from sensorlake.quality.gate import GateReport
from sensorlake.sources.bronze_files import read_documents
from sensorlake.sources.lake import Lake
from sensorlake.sources.silver_files import read_silver
from sensorlake.sources.tables import read_table, read_table_at


def report_quality_gate(report: GateReport) -> None:
    """Print the quality gate result for each day, and raise an error if any day failed."""
    print(report)
    report.raise_if_failed()


@command(arg.DELIVERIES_PATH, arg.DAY, arg.LAKE, arg.INTERVAL)
def land(spark: SparkSession, options: Options) -> None:
    """Land one day's deliveries in Bronze, as one JSON document per feed."""
    print(
        jobs.land(
            options.deliveries,
            options.day,
            options.lake,
            options.interval_seconds,
            spark,
        ).root
    )


@command(
    argument("bronze", help="a document, any folder of the Bronze layout or a table"),
    arg.DAY,
    arg.LAKE,
)
def transform(spark: SparkSession, options: Options) -> None:
    """Overwrite one day's Silver partition from its Bronze documents, and print the partition path."""
    print(jobs.transform(options.bronze, options.day, options.lake, spark))


@command(arg.SILVER_PATH, arg.DAY, *arg.EXPECTATIONS)
def quality_check(spark: SparkSession, options: Options) -> None:
    """Run the 17 data quality checks on one day of Silver, and exit with an error if any fails."""
    print(
        jobs.quality_check(
            options.silver, options.day, arg.build_expectations(spark, options), spark
        )
    )


@command(arg.SILVER_PATH, arg.DAY, arg.LAKE)
def zone_mart(spark: SparkSession, options: Options) -> None:
    """Overwrite one day's partition of the wildfire risk mart, and print the partition path."""
    print(jobs.zone_mart(options.silver, options.day, options.lake, spark))


@command(arg.SILVER_PATH, arg.DAY, arg.LAKE)
def sensor_mart(spark: SparkSession, options: Options) -> None:
    """Overwrite one day's partition of the sensor operations mart, and print the partition path."""
    print(jobs.sensor_mart(options.silver, options.day, options.lake, spark))


@command(arg.DELIVERIES_PATH, *arg.DAY_RANGE, arg.LAKE, *arg.EXPECTATIONS)
def run(spark: SparkSession, options: Options) -> None:
    """Process deliveries for a day or date range through Bronze, Silver, the quality gate and both marts."""
    lake = Lake(spark, options.lake)
    deliveries = read_table_at(spark, options.deliveries, "feed_readings")
    days = arg.get_selected_days(options)
    expectations = arg.build_expectations(spark, options)
    report_quality_gate(
        daily.run_from_deliveries(
            lake, deliveries, days, expectations, options.first.time()
        ).gate
    )


@command(*arg.DAY_RANGE, arg.LAKE, arg.BRONZE_OPTION, *arg.EXPECTATIONS)
def backfill(spark: SparkSession, options: Options) -> None:
    """Reprocess Bronze documents for a day or date range through Silver, the quality gate and both marts."""
    days = arg.get_selected_days(options)
    documents = read_documents(spark, options.bronze or options.lake, days)
    report_quality_gate(
        daily.run_from_bronze(
            Lake(spark, options.lake),
            documents,
            days,
            arg.build_expectations(spark, options),
        ).gate
    )


@command(*arg.DAY_RANGE, arg.LAKE, arg.BRONZE_OPTION, arg.OUTPUT)
def preview_backfill(spark: SparkSession, options: Options) -> None:
    """Show how a backfill would change each zone's daily metrics, without modifying the lake."""
    days = arg.get_selected_days(options)
    documents = read_documents(spark, options.bronze or options.lake, days)
    arg.deliver(
        preview_backfill_impact(
            Lake(spark, options.lake).silver.read(days), documents, days
        ),
        options,
    )


@command(arg.LAKE, arg.BRONZE_OPTION, *arg.EXPECTATIONS)
def catch_up(spark: SparkSession, options: Options) -> None:
    """Process every day in Bronze that has no Silver rows yet. On a new lake, this processes all days."""
    documents = read_documents(spark, options.bronze or options.lake)
    report_quality_gate(
        daily.catch_up(
            Lake(spark, options.lake), documents, arg.build_expectations(spark, options)
        ).gate
    )


@command(
    argument("silver", help="Silver's root or a readings table"),
    arg.LAKE,
    *arg.EXPECTATIONS,
)
def publish(spark: SparkSession, options: Options) -> None:
    """Publish both marts for all days that pass the quality gate. Reruns process only missing or changed data."""
    readings = read_silver(spark, options.silver)
    report_quality_gate(
        resume_publishing(
            Lake(spark, options.lake), readings, arg.build_expectations(spark, options)
        )
    )


@command(
    argument(
        "data_dir",
        help="a folder with the tables run_requests, bronze_files and readings",
    ),
    arg.LAKE,
    *arg.EXPECTATIONS,
    arg.OUTPUT,
)
def run_requests(spark: SparkSession, options: Options) -> None:
    """Process a table of single-day run requests, and report the outcome of each."""
    inputs = (
        read_table(spark, options.data_dir, name)
        for name in ("run_requests", "bronze_files", "readings")
    )
    arg.deliver(
        process_requests(
            Lake(spark, options.lake), *inputs, arg.build_expectations(spark, options)
        ),
        options,
    )


STEP_COMMANDS = (land, transform, quality_check, zone_mart, sensor_mart)
RUN_COMMANDS = (run, backfill, preview_backfill, catch_up, publish, run_requests)
