"""Query registry: the public functions of each package's `queries` module, all taking (spark, data_dir)."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_LAYERS = ("bronze", "silver", "quality", "gold", "plans")
_PRODUCTS = ("zones", "fleet", "alerts", "maps", "sketches", "models", "streaming")


def all_queries() -> dict[str, Query]:
    """Return all queries by name, in package order starting with Bronze."""
    modules = [
        import_module(f"sensorlake.{package}.queries")
        for package in _LAYERS + _PRODUCTS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
