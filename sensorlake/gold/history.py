"""Per-zone history export for the dashboard, bucketed for single-zone lookups."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit

from sensorlake.gold.marts import WILDFIRE_RISK
from sensorlake.schemas import DATE, DOUBLE, LONG, STRING, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.layouts import HashBucketLayout
from sensorlake.sources.partitioned import PartitionedTable

_SCHEMA = schema_of(
    zone_id=STRING,
    date=DATE,
    reading_count=LONG,
    alert_count=LONG,
    max_temp_f=DOUBLE,
    max_wind_mph=DOUBLE,
    min_humidity_pct=DOUBLE,
    previous_date=DATE,
    alert_change=LONG,
)


def zone_history(zone_mart_df: DataFrame) -> DataFrame:
    """Aggregate the zone mart to one row per zone and date, across zone renames and runs.

    Each row includes the change in alert count since the zone's previous date.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("date")
    return (
        zone_mart_df.groupBy("zone_id", "date")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            expr("coalesce(sum(alert_count), 0) AS alert_count"),
            F.max("max_temp_f").alias("max_temp_f"),
            F.max("max_wind_mph").alias("max_wind_mph"),
            F.min("min_humidity_pct").alias("min_humidity_pct"),
        )
        .withColumns(
            {
                "previous_date": lag("date").over(zone_window),
                "alert_change": col("alert_count")
                - lag("alert_count").over(zone_window),
            }
        )
    )


@dataclass(frozen=True)
class ZoneHistoryExport:
    """Zone history table, hash-partitioned by zone into `buckets` sorted partitions.

    The writer and all readers must use the same bucket count.
    """

    lake: Lake
    buckets: int = 16

    @property
    def table(self) -> PartitionedTable:
        layout = HashBucketLayout("zone_id", self.buckets)
        return self.lake.table(
            "gold/zone_history", _SCHEMA, layout=layout, sorted_by=("zone_id", "date")
        )

    def refresh(self) -> None:
        """Rebuild the export from the stored zone mart."""
        self.table.replace(
            zone_history(WILDFIRE_RISK.table(self.lake).read()), self.table.partitions()
        )

    def fetch(self, zone_id: str, start_date: date, end_date: date) -> DataFrame:
        """Return a zone's rows in an inclusive date range, scanning only its bucket and matching row groups."""
        bucket = (
            self.lake.spark.range(1)
            .select(self.table.layout.bucket_of(lit(zone_id)))
            .first()[0]
        )
        return self.table.read([bucket]).filter(
            (col("zone_id") == zone_id) & col("date").between(start_date, end_date)
        )
