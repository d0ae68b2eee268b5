"""Map layer queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.maps.grids import aggregate_risk_by_cell, smoke_surface
from sensorlake.sources.tables import read_table


def risk_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily ratings per grid cell at three zoom levels."""
    return aggregate_risk_by_cell(read_table(spark, data_dir, "readings"))


def smoke_surface_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily smoke levels between sensors."""
    return smoke_surface(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )
