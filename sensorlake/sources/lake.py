"""The data lake: a root folder containing Bronze documents, Silver readings and Gold marts."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.scratch import scratch_path

SILVER_FOLDER = "silver"


@dataclass(frozen=True)
class Lake:
    """A lake root on any Hadoop-compatible file system. Each module defines its own tables under it."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch folder."""
        return cls(spark, scratch_path(spark, "lake"))

    def path(self, folder: str) -> str:
        return f"{self.root.rstrip('/')}/{folder}"

    def table(self, folder: str, schema: StructType, **options) -> PartitionedTable:
        """Return a table under the root, partitioned by run_date unless `options` specifies another layout."""
        return PartitionedTable(self.spark, self.path(folder), schema, **options)

    @property
    def silver(self) -> PartitionedTable:
        return self.table(SILVER_FOLDER, schemas.SILVER)
