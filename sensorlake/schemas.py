"""Explicit schemas for the input tables and lake layers. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The twelve fields of a reading, with their types in Silver.
READING_FIELDS = {
    "sensor_id": STRING,
    "zone_id": STRING,
    "zone_name": STRING,
    "timestamp": TIMESTAMP,
    "temperature_f": DOUBLE,
    "humidity_pct": DOUBLE,
    "wind_speed_mph": DOUBLE,
    "pm25_ugm3": DOUBLE,
    "battery_pct": DOUBLE,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "wildfire_risk": STRING,
}
POSITION_FIELDS = ("latitude", "longitude")

# Every field of a Bronze reading is declared as a string, so quoted and unquoted numbers parse the same way.
RAW_READING = schema_of(**dict.fromkeys(READING_FIELDS, STRING))

READINGS = schema_of(**READING_FIELDS, ingested_at=TIMESTAMP, run_date=DATE)
BRONZE_FILES = schema_of(
    object_key=STRING, feed_id=STRING, run_date=DATE, landed_at=TIMESTAMP, body=STRING
)
FEED_READINGS = schema_of(
    seq_no=LONG,
    feed_id=STRING,
    run_date=DATE,
    received_at=TIMESTAMP,
    **{name: DOUBLE if name in POSITION_FIELDS else STRING for name in READING_FIELDS},
)
SENSORS = schema_of(
    sensor_id=STRING,
    feed_id=STRING,
    zone_id=STRING,
    model=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
QUALITY_RULES = schema_of(
    rule_id=LONG, metric=STRING, zone_id=STRING, min_value=DOUBLE, max_value=DOUBLE
)
RUN_REQUESTS = schema_of(
    request_id=LONG, job=STRING, execution_date=STRING, requested_at=TIMESTAMP
)

SILVER_COLUMNS = {
    "run_date": DATE,
    **READING_FIELDS,
    "is_alert": BOOLEAN,
    "ingested_at": TIMESTAMP,
}
SILVER = schema_of(**SILVER_COLUMNS)

ZONE_MART = schema_of(
    run_date=DATE,
    zone_id=STRING,
    zone_name=STRING,
    date=DATE,
    reading_count=LONG,
    avg_temp_f=DOUBLE,
    max_temp_f=DOUBLE,
    min_humidity_pct=DOUBLE,
    avg_humidity_pct=DOUBLE,
    max_wind_mph=DOUBLE,
    avg_wind_mph=DOUBLE,
    max_pm25=DOUBLE,
    avg_pm25=DOUBLE,
    alert_count=LONG,
    alert_pct=DOUBLE,
)
SENSOR_MART = schema_of(
    run_date=DATE,
    sensor_id=STRING,
    zone_id=STRING,
    date=DATE,
    reading_count=LONG,
    avg_temp_f=DOUBLE,
    max_temp_f=DOUBLE,
    min_humidity_pct=DOUBLE,
    max_pm25=DOUBLE,
    min_battery_pct=DOUBLE,
    alert_count=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
