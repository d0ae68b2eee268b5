"""Live tables built from plain streaming aggregations: the zone mart, sensor status and sliding alert windows.

None uses a watermark, so late data is never dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when, window
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.fleet.series import filter_sensor_readings
from sensorlake.functions.clock import SECONDS_PER_DAY, follows_within, utc_date
from sensorlake.functions.metrics import BATTERY, HUMIDITY, TEMPERATURE
from sensorlake.functions.ratings import RATINGS, is_alert, has_rating, severity
from sensorlake.gold.marts import WILDFIRE_RISK, zone_daily
from sensorlake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.layouts import DayLayout
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.streaming.sinks import ChangeLog, for_each_batch, upsert_changes
from sensorlake.zones.weather import filter_zone_readings


def live_zone_mart_table(lake: Lake) -> PartitionedTable:
    """Return the intraday zone mart table. It is stored outside Gold because its rows have not passed a quality gate."""
    return lake.table(f"live/{WILDFIRE_RISK.name}", WILDFIRE_RISK.schema)


def maintain_zone_mart(lake: Lake, readings: DataFrame) -> DataStreamWriter:
    """Upsert into the live zone mart so it matches what the nightly job would compute from the readings so far."""
    return upsert_changes(
        zone_daily(readings),
        live_zone_mart_table(lake),
        ["run_date", "zone_id", "zone_name", "date"],
    )


@dataclass(frozen=True)
class StatusBoard:
    """Each sensor's last-seen time, battery level and risk rating. A micro-batch writes only the sensors it contains."""

    lake: Lake

    @property
    def table(self) -> ChangeLog:
        schema = schema_of(
            sensor_id=STRING,
            reading_count=LONG,
            last_seen=TIMESTAMP,
            battery_pct=DOUBLE,
            wildfire_risk=STRING,
        )
        return ChangeLog(self.lake.spark, self.lake.path("live/sensor_status"), schema)

    def maintain(self, readings: DataFrame) -> DataStreamWriter:
        """Upsert each sensor's latest status by event time. Late rows are counted but never override newer values."""
        battery_order = when(
            BATTERY.is_valid(), struct("timestamp", -col("battery_pct"))
        )
        rating_order = when(has_rating(*RATINGS), struct("timestamp", severity()))
        status = (
            filter_sensor_readings(readings)
            .groupBy("sensor_id")
            .agg(
                count("*").alias("reading_count"),
                F.max("timestamp").alias("last_seen"),
                max_by("battery_pct", battery_order).alias("battery_pct"),
                max_by("wildfire_risk", rating_order).alias("wildfire_risk"),
            )
        )
        return for_each_batch(status, self.table, self.table.upsert).outputMode(
            "update"
        )

    def read(self, silent_after_seconds: int = SECONDS_PER_DAY) -> DataFrame:
        """Read the current status. `silent` is derived on read, since it can change without new rows from a sensor."""
        status = self.table.read()
        max_last_seen = status.agg(F.max("last_seen")).scalar()
        return status.withColumn(
            "silent", ~follows_within("last_seen", max_last_seen, silent_after_seconds)
        )


def alert_windows(lake: Lake) -> PartitionedTable:
    """Return the table of windows that contain alerts, partitioned by window start date."""
    schema = schema_of(
        date=DATE,
        zone_id=STRING,
        window_start=TIMESTAMP,
        reading_count=LONG,
        alert_count=LONG,
        max_temp_f=DOUBLE,
        min_humidity_pct=DOUBLE,
    )
    return lake.table("live/alert_windows", schema, layout=DayLayout("date"))


def maintain_alert_windows(
    lake: Lake, readings: DataFrame, hours: int = 3
) -> DataStreamWriter:
    """Upsert each zone's sliding windows that contain an alert. Windows are `hours` long and start on every hour."""
    windows = (
        filter_zone_readings(readings)
        .groupBy(
            "zone_id",
            window("timestamp", f"{hours} hours", "1 hour")["start"].alias(
                "window_start"
            ),
        )
        .agg(
            count("*").alias("reading_count"),
            count_if(is_alert()).alias("alert_count"),
            F.max(TEMPERATURE.if_valid()).alias("max_temp_f"),
            F.min(HUMIDITY.if_valid()).alias("min_humidity_pct"),
        )
        .filter("alert_count > 0")
        .withColumn("date", utc_date("window_start"))
    )
    return upsert_changes(windows, alert_windows(lake), ["zone_id", "window_start"])
