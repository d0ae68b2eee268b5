"""Entry points that compute sketch-based estimates from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sketches import distributions, reach
from sensorlake.sources.lake import Lake
from sensorlake.sources.tables import read_table


def approx_zone_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily zone sketches and use them to estimate median and tail percentiles of temperature, wind and PM2.5."""
    lake = Lake.scratch(spark)
    distributions.store_zone_sketches(lake, read_table(spark, data_dir, "readings"))
    return distributions.estimate_zone_percentiles(lake)


def approx_sensor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sensor sketches and use them to estimate daily and weekly distinct sensor counts."""
    lake = Lake.scratch(spark)
    reach.store_reach_sketches(lake, read_table(spark, data_dir, "readings"))
    return reach.estimate_trailing_reach(lake)


def approx_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's distribution drift relative to the preceding week."""
    return distributions.estimate_distribution_drift(
        read_table(spark, data_dir, "readings")
    )
