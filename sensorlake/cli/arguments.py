"""Helpers for declaring CLI commands, and the arguments that several commands share."""

import argparse
import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.days import day_range
from sensorlake.plans.jobs import parse_logical_time
from sensorlake.quality.checks import Expectations
from sensorlake.sources.partitioned import CODEC
from sensorlake.sources.tables import read_table_at

LAKE_ENV_VAR = "SENSORLAKE_ROOT"

Options = argparse.Namespace
Argument = Callable[[argparse.ArgumentParser], object]
Handler = Callable[[SparkSession, Options], None]


class FindingsError(RuntimeError):
    """Raised when an audit completes with findings that need manual review."""


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler function."""

    handler: Handler
    arguments: tuple[Argument, ...]

    @property
    def name(self) -> str:
        return self.handler.__name__.replace("_", "-")


def command(*arguments: Argument) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a (spark, options) handler in a `Command`."""
    return lambda handler: Command(handler, arguments)


def argument(name: str, **kwargs) -> Argument:
    """Define an argparse argument that can be reused across commands."""
    return lambda parser: parser.add_argument(name, **kwargs)


def iso_date(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime argument. argparse shows this function's name when a value is invalid."""
    return parse_logical_time(text)


def positive_integer(text: str) -> int:
    """Parse a positive integer argument, such as a count or duration."""
    if int(text) <= 0:
        raise ValueError(text)
    return int(text)


LAKE = argument(
    "--lake",
    default=os.environ.get(LAKE_ENV_VAR),
    required=not os.environ.get(LAKE_ENV_VAR),
    metavar="ROOT",
    help=f"the lake's root folder (default: ${LAKE_ENV_VAR})",
)
DAY = argument(
    "day",
    type=iso_date,
    nargs="?",
    help="an ISO 8601 date or date-time, as written (default: now, in UTC)",
)
DAY_RANGE = (
    argument(
        "first",
        type=iso_date,
        help="the first day; a time of day names the documents that a run lands",
    ),
    argument(
        "last", type=iso_date, nargs="?", help="the last day (default: the first)"
    ),
)
SILVER_PATH = argument(
    "silver", help="Silver's root, one day's folder or a readings table"
)
DELIVERIES_PATH = argument("deliveries", help="a feed_readings table")
BRONZE_OPTION = argument(
    "--bronze",
    metavar="PATH",
    help="Bronze folders or a bronze_files table (default: the lake)",
)
SILVER_OPTION = argument(
    "--silver",
    metavar="PATH",
    help="Silver's root or a readings table (default: the lake's)",
)
REGISTRY = argument(
    "--registry", required=True, metavar="PATH", help="the sensors table"
)
INTERVAL = argument(
    "--interval-seconds",
    type=positive_integer,
    default=Expectations.interval_seconds,
    help="how often a sensor reports (default: %(default)s)",
)
EXPECTATIONS = (
    INTERVAL,
    argument(
        "--sensor-count",
        type=positive_integer,
        default=Expectations.sensor_count,
        help="how many sensors should report (default: %(default)s)",
    ),
    argument(
        "--registry",
        metavar="PATH",
        help="a sensors table, whose size replaces --sensor-count",
    ),
)
OUTPUT = argument(
    "--output",
    metavar="PATH",
    help="write the result to this new folder, instead of showing it",
)


def get_selected_days(options: Options) -> list[date]:
    """Return the days selected by the `DAY_RANGE` arguments."""
    return day_range(options.first.date(), (options.last or options.first).date())


def build_expectations(spark: SparkSession, options: Options) -> Expectations:
    """Build the daily data quality expectations from the `EXPECTATIONS` arguments."""
    if options.registry:
        return Expectations(
            read_table_at(spark, options.registry, "sensors").count(),
            options.interval_seconds,
        )
    return Expectations(options.sensor_count, options.interval_seconds)


def deliver(result: DataFrame, options: Options) -> None:
    """Write the result as Parquet if `OUTPUT` is set; otherwise show its first rows."""
    if options.output:
        result.write.parquet(options.output, compression=CODEC)
        print(options.output)
    else:
        result.show(truncate=False)
