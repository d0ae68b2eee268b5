"""CLI commands for repairing and auditing an existing lake."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.bronze.audits import quarantine_unusable
from sensorlake.bronze.manifest import verify_and_update_manifest
from sensorlake.cli import arguments as arg
from sensorlake.cli.arguments import FindingsError, Options, argument, command
from sensorlake.cli.chain import report_quality_gate
from sensorlake.gold.audit import reconcile_marts
from sensorlake.plans.daily import rescue_days
from sensorlake.plans.late_data import merge_and_refresh
from sensorlake.plans.notices import build_notices, post_notices
from sensorlake.quality.gate import check_results, day_measures
from sensorlake.silver import evolution, repair, transform
from sensorlake.sources import compaction
from sensorlake.sources.bronze_files import read_documents
from sensorlake.sources.lake import Lake
from sensorlake.sources.scratch import materialize
from sensorlake.sources.silver_files import read_silver
from sensorlake.sources.tables import read_table_at
from sensorlake.streaming.ingest import live_silver_table


@command(argument("readings", help="a readings table"), arg.LAKE)
def import_history(spark: SparkSession, options: Options) -> None:
    """Import already typed historical readings into Silver."""
    lake = Lake(spark, options.lake)
    transform.import_history(lake, read_table_at(spark, options.readings, "readings"))
    print(lake.silver.path)


@command(arg.DELIVERIES_PATH, arg.LAKE, *arg.EXPECTATIONS)
def merge(spark: SparkSession, options: Options) -> None:
    """Upsert late and corrected records into Silver and rebuild marts for changed dates that pass the quality gate."""
    lake = Lake(spark, options.lake)
    updates = read_table_at(spark, options.deliveries, "feed_readings")
    merge_result, gate_result = merge_and_refresh(
        lake, updates, expected=arg.build_expectations(spark, options)
    )
    print(merge_result)
    report_quality_gate(gate_result)


@command(arg.LAKE)
def dedupe(spark: SparkSession, options: Options) -> None:
    """Deduplicate Silver in place, keeping the latest record per sensor and timestamp."""
    print(repair.dedupe_silver(Lake(spark, options.lake)))


@command(*arg.DAY_RANGE, arg.LAKE, *arg.EXPECTATIONS)
def rescue(spark: SparkSession, options: Options) -> None:
    """Quarantine invalid rows for the selected dates and publish the dates that then pass the quality gate."""
    lake = Lake(spark, options.lake)
    days = arg.get_selected_days(options)
    report_quality_gate(
        rescue_days(
            lake, lake.silver.read(days), days, arg.build_expectations(spark, options)
        )
    )


@command(
    arg.LAKE,
    argument(
        "--live",
        action="store_true",
        help="take the stream's Silver; stop the stream first",
    ),
    argument(
        "--target-rows",
        type=arg.positive_integer,
        default=compaction.TARGET_FILE_ROWS,
        help="rows per file",
    ),
)
def compact(spark: SparkSession, options: Options) -> None:
    """Compact small files in each Silver date partition and print the file counts before and after."""
    lake = Lake(spark, options.lake)
    print(
        compaction.compact(
            live_silver_table(lake) if options.live else lake.silver,
            options.target_rows,
        )
    )


@command(*arg.DAY_RANGE, arg.LAKE, arg.BRONZE_OPTION, arg.OUTPUT)
def new_fields(spark: SparkSession, options: Options) -> None:
    """Load the selected dates into the extended Silver table with schema evolution and list the new fields' values."""
    lake = Lake(spark, options.lake)
    days = arg.get_selected_days(options)
    evolution.transform_with_schema_evolution(
        lake, _load_documents(spark, options), days
    )
    arg.deliver(
        evolution.flatten_new_fields(evolution.extended_silver_table(lake).read(days)),
        options,
    )


@command(*arg.DAY_RANGE, arg.LAKE, arg.BRONZE_OPTION, arg.OUTPUT)
def landings(spark: SparkSession, options: Options) -> None:
    """List Bronze documents for the selected dates with reading counts, superseded status and Silver contribution."""
    arg.deliver(transform.document_account(_load_documents(spark, options)), options)


@command(*arg.DAY_RANGE, arg.LAKE, arg.BRONZE_OPTION, arg.OUTPUT)
def triage(spark: SparkSession, options: Options) -> None:
    """Classify Bronze files for the selected dates and copy unusable ones to quarantine."""
    arg.deliver(
        quarantine_unusable(Lake(spark, options.lake), _load_documents(spark, options)),
        options,
    )


@command(*arg.DAY_RANGE, arg.LAKE, arg.BRONZE_OPTION, arg.OUTPUT)
def seal(spark: SparkSession, options: Options) -> None:
    """Register new documents in the manifest and fail if a registered document is modified or missing."""
    audit = verify_and_update_manifest(
        Lake(spark, options.lake),
        _load_documents(spark, options),
        arg.get_selected_days(options),
    )
    arg.deliver(audit, options)
    if violation_count := audit.filter("status IN ('altered', 'lost')").count():
        raise FindingsError(f"{violation_count} document(s) were altered or lost")


@command(arg.LAKE, arg.SILVER_OPTION, arg.OUTPUT)
def reconcile(spark: SparkSession, options: Options) -> None:
    """Reconcile both marts against Silver and fail if any published date differs."""
    lake = Lake(spark, options.lake)
    reconciliation = materialize(
        reconcile_marts(lake, read_silver(spark, options.silver or lake.silver.path))
    )
    arg.deliver(reconciliation, options)
    if (
        mismatched_day_count := reconciliation.filter("status = 'differs'")
        .select("run_date")
        .distinct()
        .count()
    ):
        raise FindingsError(
            f"Gold differs from Silver on {mismatched_day_count} day(s)"
        )


@command(
    *arg.DAY_RANGE, arg.LAKE, arg.BRONZE_OPTION, arg.REGISTRY, arg.INTERVAL, arg.OUTPUT
)
def notify(spark: SparkSession, options: Options) -> None:
    """Write notifications for failed checks, overdue feeds and unusable files to the outbox and list the new ones."""
    lake = Lake(spark, options.lake)
    days = arg.get_selected_days(options)
    results = check_results(
        day_measures(lake.silver.read(days), days),
        arg.build_expectations(spark, options),
    )
    sensors = read_table_at(spark, options.registry, "sensors")
    arg.deliver(
        post_notices(
            lake, build_notices(results, _load_documents(spark, options), sensors, days)
        ),
        options,
    )


def _load_documents(spark: SparkSession, options: Options) -> DataFrame:
    return read_documents(
        spark, options.bronze or options.lake, arg.get_selected_days(options)
    )


REPAIR_COMMANDS = (import_history, merge, dedupe, rescue, compact, new_fields)
AUDIT_COMMANDS = (landings, triage, seal, reconcile, notify)
