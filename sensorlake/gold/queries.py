"""Gold-layer jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.gold.audit import reconcile_marts
from sensorlake.gold.history import ZoneHistoryExport
from sensorlake.quality.checks import load_registry_expectations
from sensorlake.session import run_in_parallel
from sensorlake.silver.merge import merge_deliveries
from sensorlake.sources.lake import Lake
from sensorlake.sources.tables import read_table
