"""CLI commands for downstream data products: reports, summaries, models and streaming tables."""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorlake.catalog import all_queries
from sensorlake.cli import arguments as arg
from sensorlake.cli.arguments import Options, argument, command
from sensorlake.gold.history import ZoneHistoryExport
from sensorlake.models import (
    alert_forecast,
    faults,
    humidity,
    microclimates,
    risk_level,
)
from sensorlake.quality.monitoring import feed_metrics, feed_metrics_table
from sensorlake.sketches.distributions import store_zone_sketches
from sensorlake.sketches.reach import store_reach_sketches
from sensorlake.sources.bronze_files import layout_glob
from sensorlake.sources.lake import Lake
from sensorlake.sources.scratch import materialize
from sensorlake.sources.tables import TABLE_SCHEMAS, read_table, read_table_at
from sensorlake.streaming import boards, escalations, incidents, ingest, verdicts
from sensorlake.streaming.sinks import run_available_now, start
from sensorlake.streaming.sources import stream_folder

# Model name -> (training function, scoring function).
MODELS = {
    "risk-level": (risk_level.train, risk_level.predict),
    "humidity": (humidity.train, humidity.estimate),
    "alert-forecast": (alert_forecast.train, alert_forecast.forecast),
    "microclimates": (microclimates.train, microclimates.assign),
    "faults": (faults.train, faults.score),
}

# Stream name -> (source table, streaming job).
STREAMS = {
    "silver": ("bronze_files", ingest.maintain_silver),
    "distinct-readings": ("feed_readings", ingest.pass_on_once),
    "zone-mart": ("readings", boards.maintain_zone_mart),
    "sensor-status": (
        "readings",
        lambda lake, readings: boards.StatusBoard(lake).maintain(readings),
    ),
    "alert-windows": ("readings", boards.maintain_alert_windows),
    "verdicts": ("readings", verdicts.maintain_verdicts),
    "incidents": ("readings", incidents.maintain_incidents),
    "escalations": ("readings", escalations.maintain_escalations),
}

_DATA_DIR = argument("data_dir", help="a folder of input tables, or a lake's root")
_MODEL = argument("model", choices=MODELS)


@command(
    argument("name", choices=all_queries(), metavar="name", help="see --list-queries"),
    _DATA_DIR,
    arg.OUTPUT,
)
def query(spark: SparkSession, options: Options) -> None:
    """Run a named, read-only query against a data directory."""
    arg.deliver(all_queries()[options.name](spark, options.data_dir), options)


@command(*arg.DAY_RANGE, arg.LAKE, arg.REGISTRY)
def summarise(spark: SparkSession, options: Options) -> None:
    """Overwrite the feed metrics, percentile sketches and sensor reach sketches for the selected dates."""
    lake = Lake(spark, options.lake)
    days = arg.get_selected_days(options)
    readings = lake.silver.read(days)
    feed_metrics_table(lake).replace(
        feed_metrics(readings, read_table_at(spark, options.registry, "sensors")), days
    )
    store_zone_sketches(lake, readings, days)
    store_reach_sketches(lake, readings, days)


@command(arg.LAKE)
def export_history(spark: SparkSession, options: Options) -> None:
    """Rebuild the dashboard's per-zone history from the wildfire risk mart."""
    export = ZoneHistoryExport(Lake(spark, options.lake))
    export.refresh()
    print(export.table.path)


@command(argument("zone_id"), *arg.DAY_RANGE, arg.LAKE, arg.OUTPUT)
def zone_history(spark: SparkSession, options: Options) -> None:
    """Fetch a zone's exported history for the selected date range."""
    days = arg.get_selected_days(options)
    arg.deliver(
        ZoneHistoryExport(Lake(spark, options.lake)).fetch(
            options.zone_id, days[0], days[-1]
        ),
        options,
    )


@command(_MODEL, _DATA_DIR, argument("model_path", help="a new folder for the model"))
def train(spark: SparkSession, options: Options) -> None:
    """Train a model on all readings in a data directory and save it."""
    train_fn, _ = MODELS[options.model]
    train_fn(_load_model_input(spark, options), options.model_path)
    print(options.model_path)


@command(
    _MODEL,
    _DATA_DIR,
    argument("model_path", help="the folder of a trained model"),
    arg.OUTPUT,
)
def score(spark: SparkSession, options: Options) -> None:
    """Apply a saved model to all readings in a data directory."""
    _, score_fn = MODELS[options.model]
    arg.deliver(
        score_fn(_load_model_input(spark, options), options.model_path), options
    )


@command(
    argument("job", choices=STREAMS),
    argument(
        "source",
        help="a folder in which Parquet files keep arriving; for silver, Bronze folders also do",
    ),
    arg.LAKE,
    argument(
        "--every",
        type=arg.positive_integer,
        metavar="SECONDS",
        help="keep running, with a batch so often",
    ),
    argument(
        "--files-per-batch",
        type=arg.positive_integer,
        help="take at most so many files at once",
    ),
    *arg.EXPECTATIONS,
)
def stream(spark: SparkSession, options: Options) -> None:
    """Incrementally update a streaming table from new files. The next run resumes from the checkpoint."""
    lake, (source_table, job) = Lake(spark, options.lake), STREAMS[options.job]
    if source_table == "bronze_files" and (glob := layout_glob(spark, options.source)):
        while (
            run_available_now(
                ingest.stream_landed_files(lake, glob, options.files_per_batch)
            )
            and options.every
        ):
            time.sleep(options.every)
        return
    if job is verdicts.maintain_verdicts:
        job = partial(job, expected=arg.build_expectations(spark, options))
    writer = job(
        lake,
        stream_folder(
            spark, options.source, TABLE_SCHEMAS[source_table], options.files_per_batch
        ),
    )
    if options.every:
        start(
            writer.trigger(processingTime=f"{options.every} seconds")
        ).awaitTermination()
    else:
        run_available_now(writer)
    if job is ingest.pass_on_once:
        print(
            f"left out {ingest.count_dropped_rows(lake)} deliveries without a sensor or a readable time"
        )


def _load_model_input(spark: SparkSession, options: Options) -> DataFrame:
    """Load the selected model's input: readings, or features aggregated per zone-day, sensor or sensor-day."""
    readings = read_table(spark, options.data_dir, "readings")
    if options.model == "alert-forecast":
        return materialize(alert_forecast.build_zone_day_features(readings))
    if options.model == "microclimates":
        return materialize(microclimates.build_climate_profiles(readings))
    if options.model == "faults":
        return materialize(
            faults.build_sensor_day_signals(
                readings, read_table(spark, options.data_dir, "sensors")
            )
        )
    return readings


COMMANDS = (query, summarise, export_history, zone_history, train, score, stream)
