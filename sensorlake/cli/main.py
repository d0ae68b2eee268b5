"""Parse command-line arguments and run the selected command. The exit code reports the outcome to the scheduler."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

import sensorlake
from sensorlake.catalog import all_queries
from sensorlake.cli import chain, products, upkeep
from sensorlake.cli.arguments import FindingsError
from sensorlake.quality.gate import QualityGateError
from sensorlake.session import session_scope
from sensorlake.sources.scratch import scratch_scope

COMMANDS = (
    *chain.STEP_COMMANDS,
    *chain.RUN_COMMANDS,
    *upkeep.REPAIR_COMMANDS,
    *upkeep.AUDIT_COMMANDS,
    *products.COMMANDS,
)

# Exit codes for non-retryable failures. A crash exits with 1 and can be retried.
EXIT_BAD_ARGUMENTS = 2
EXIT_BAD_DATA = 3


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="sensorlake", description=sensorlake.__doc__)
    parser.add_argument("--version", action="version", version=sensorlake.__version__)
    parser.add_argument(
        "--list-queries",
        action="store_true",
        help="name every query and say what it does",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command.handler)
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(handler=command.handler)
        for add_argument in command.arguments:
            add_argument(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command in the given Spark session or a new one. Arguments are validated before the session starts."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.list_queries:
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0
    if "handler" not in options:
        parser.error("name a command")
    if getattr(options, "last", None) and options.last.date() < options.first.date():
        parser.error("the last day lies before the first")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(sensorlake.__name__).setLevel(logging.INFO)
    try:
        with session_scope(spark) as session, scratch_scope(session):
            options.handler(session, options)
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_ARGUMENTS
    except (QualityGateError, FindingsError) as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_DATA
    return 0
