"""Audits of Bronze documents: freshness, JSON validity, volume, schema drift and rerun differences."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    posexplode_outer,
    row_number,
    when,
)

from sensorlake.bronze.documents import (
    FEED_DAY_KEYS,
    parse_readings_as_maps,
    parse_readings_array,
    get_latest_documents,
    parse_document_shallow,
    extract_raw_fields,
    find_superseded_keys,
)
from sensorlake.functions.clock import (
    SECONDS_PER_DAY,
    delivery_deadline,
    seconds_between,
    utc_date,
)
from sensorlake.functions.metrics import METRIC_NAMES
from sensorlake.functions.parsing import (
    parse_timestamp,
    parse_integer,
    parse_date_prefix,
)
from sensorlake.operators.days import days_frame, cross_join_days, collect_run_dates
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.operators.tasks import repartition_if_small_scan
from sensorlake.quality.checks import MAX_VOLUME_PCT, MIN_VOLUME_PCT, Expectations
from sensorlake.schemas import DATE, READING_FIELDS, STRING, schema_of
from sensorlake.silver.casting import cast_metrics
from sensorlake.sources.lake import Lake
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.scratch import materialize

UNUSABLE_STATUSES = ("malformed", "no_readings")


def triage(documents: DataFrame) -> DataFrame:
    """Classify each file as malformed, no_readings, empty or ok, and compare its declared and actual reading counts."""
    file_stats = (
        repartition_if_small_scan(documents)
        .select("object_key", parse_document_shallow().alias("document"))
        .select(
            "object_key",
            col("document").isNull().alias("malformed"),
            parse_integer("document.reading_count").alias("declared_count"),
            array_size("document.readings").cast("long").alias("actual_count"),
        )
    )
    superseded = find_superseded_keys(documents).withColumn("superseded", lit(True))
    return file_stats.join(superseded, "object_key", "left").selectExpr(
        "object_key",
        """CASE WHEN malformed THEN 'malformed'
                WHEN actual_count IS NULL THEN 'no_readings'
                WHEN actual_count = 0 THEN 'empty'
                ELSE 'ok' END AS status""",
        "superseded IS NOT NULL AS superseded",
        "declared_count",
        "actual_count",
        "declared_count = actual_count AS count_matches",
    )


def get_quarantine_table(lake: Lake) -> PartitionedTable:
    """Return the quarantine table, which stores copies of unusable files partitioned by day."""
    return lake.table(
        "quarantine/documents",
        schema_of(run_date=DATE, object_key=STRING, status=STRING, body=STRING),
    )


def quarantine_unusable(lake: Lake, documents: DataFrame) -> DataFrame:
    """Copy unusable files to the quarantine table unchanged, and return the triage results for all files."""
    triage_results = materialize(triage(documents))
    unusable = triage_results.filter(col("status").isin(*UNUSABLE_STATUSES)).select(
        "object_key", "status"
    )
    get_quarantine_table(lake).replace(
        documents.join(broadcast_if_small(unusable), "object_key"),
        collect_run_dates(documents),
    )
    return triage_results


def check_document_volumes(
    documents: DataFrame, defaults: Expectations = Expectations()
) -> DataFrame:
    """Check each usable file's reading count against the expected range derived from its header."""

    def header_value_or_default(name: str) -> Column:
        value = parse_integer(name)
        return when(value > 0, value).otherwise(getattr(defaults, name)).alias(name)

    def build_bound_sql(percent: int) -> str:
        # Decimal arithmetic stays exact and avoids overflow for any header value.
        scaled = (
            f"CAST(sensor_count AS decimal(19, 0)) * {SECONDS_PER_DAY * percent // 100}"
        )
        return f"try_cast(({scaled} - {scaled} % interval_seconds) / interval_seconds AS bigint)"

    return (
        repartition_if_small_scan(documents)
        .select("object_key", inline(array(parse_document_shallow())))
        .filter("readings IS NOT NULL")
        .select(
            "object_key",
            header_value_or_default("sensor_count"),
            header_value_or_default("interval_seconds"),
            "readings",
        )
        .selectExpr(
            "object_key",
            "sensor_count",
            "interval_seconds",
            f"{build_bound_sql(MIN_VOLUME_PCT)} AS expected_min",
            f"{build_bound_sql(MAX_VOLUME_PCT)} AS expected_max",
            "bigint(size(readings)) AS actual_count",
            """CASE WHEN expected_min IS NULL OR actual_count < expected_min THEN 'low'
                    WHEN actual_count > expected_max THEN 'high'
                    ELSE 'ok' END AS verdict""",
        )
    )


def summarise_day_filter(documents: DataFrame) -> DataFrame:
    """Count the readings that Silver keeps or drops, by reason, in the latest document for each feed and day."""
    # The outer explode preserves documents without readings as a single row with a null position.
    raw_timestamps = get_latest_documents(documents).select(
        *FEED_DAY_KEYS,
        posexplode_outer(
            parse_readings_array(schema_of(timestamp=STRING))["timestamp"]
        ).alias("position", "text"),
    )
    parsed_dates = raw_timestamps.withColumns(
        {
            "written": parse_date_prefix("text"),
            "measured": utc_date(parse_timestamp("text")),
        }
    )
    conditions = {
        "total": "position IS NOT NULL",
        "kept": "written = run_date",
        "dropped_earlier": "written < run_date",
        "dropped_later": "written > run_date",
        "dropped_undated": "position IS NOT NULL AND written IS NULL",
        "kept_unreadable": "written = run_date AND measured IS NULL",
        "kept_other_utc_day": "written = run_date AND measured != run_date",
    }
    return parsed_dates.groupBy(*FEED_DAY_KEYS).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )


def profile_field_types(documents: DataFrame) -> DataFrame:
    """Profile field presence and JSON types in the raw readings per day. A fixed schema would hide drift in both."""
    known_fields = lit(list(READING_FIELDS))
    reading_maps = (
        repartition_if_small_scan(documents)
        .select(
            "run_date", "object_key", explode(parse_readings_as_maps()).alias("fields")
        )
        .filter("fields IS NOT NULL")
    )
    json_type_sql = """CASE left(schema_of_variant(coalesce(value, parse_json('null'))), 3)
        WHEN 'STR' THEN 'string' WHEN 'BOO' THEN 'boolean' WHEN 'OBJ' THEN 'object'
        WHEN 'ARR' THEN 'array' WHEN 'VOI' THEN 'null' ELSE 'number' END"""
    # A file's readings have few distinct schemas, so pre-aggregate by schema before exploding into fields.
    schema_counts = reading_maps.groupBy(
        "run_date",
        "object_key",
        map_keys("fields").alias("names"),
        expr(f"transform(map_values(fields), value -> {json_type_sql})").alias("kind"),
    ).count()
    # arrays_zip pads the shorter array of types, so known fields missing from a reading get a null type.
    all_names = concat("names", array_except(known_fields, "names")).alias("field_name")
    return (
        schema_counts.select(
            "run_date",
            "object_key",
            "count",
            inline(array_distinct(arrays_zip(all_names, "kind"))),
        )
        .groupBy(
            "run_date",
            "field_name",
            coalesce("kind", lit("absent")).alias("kind"),
            col("field_name").isin(*READING_FIELDS).alias("known"),
        )
        .agg(
            F.sum("count").alias("element_count"),
            count_distinct("object_key").alias("file_count"),
        )
    )


def diff_reruns(documents: DataFrame) -> DataFrame:
    """Compare the readings in the two latest documents for each feed and day that was rerun."""
    newest_first = Window.partitionBy(*FEED_DAY_KEYS).orderBy(desc("object_key"))
    reruns = materialize(
        documents.select(
            *FEED_DAY_KEYS, "object_key", row_number().over(newest_first).alias("age")
        )
        .filter("age <= 2")
        .groupBy(*FEED_DAY_KEYS)
        .agg(F.min("object_key").alias("old_key"), F.max("object_key").alias("new_key"))
        .filter("old_key != new_key")
    )
    keys_to_compare = reruns.select(
        "new_key", explode(array("old_key", "new_key")).alias("object_key")
    )
    readings = (
        repartition_if_small_scan(
            documents.join(broadcast_if_small(keys_to_compare), "object_key"),
            scan=documents,
        )
        .select(
            "new_key",
            expr("object_key = new_key AS is_new"),
            explode(parse_readings_array()).alias("element"),
        )
        .select("new_key", "is_new", *extract_raw_fields("element"))
        .dropna(subset=["sensor_id", "timestamp"])
        .withColumns(cast_metrics())
    )
    reading_key = ("new_key", "sensor_id", "timestamp")
    reading_changes = (
        readings.groupBy(*reading_key, "wildfire_risk", *METRIC_NAMES)
        .agg(expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new"))
        .groupBy(*reading_key)
        .agg(expr("""CASE WHEN NOT bool_or(in_old) THEN 'added'
                           WHEN NOT bool_or(in_new) THEN 'removed'
                           WHEN bool_and(in_old AND in_new) THEN 'unchanged'
                           ELSE 'changed' END AS change"""))
    )
    change_types = ["added", "removed", "changed", "unchanged"]
    counts = reading_changes.groupBy("new_key").agg(
        *(count_if(col("change") == name).alias(name) for name in change_types)
    )
    return (
        reruns.join(counts, "new_key", "left")
        .fillna(0, change_types)
        .select(*reruns.columns, *change_types)
    )


def check_freshness(
    documents: DataFrame, sensors: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Report whether the first document for each feed and day was on time, late or missing.

    If `days` is omitted, check every day for which any feed has landed a document.
    """
    expected_days = (
        documents if days is None else days_frame(documents.sparkSession, days)
    )
    feeds = documents.select("feed_id").union(sensors.select("feed_id")).distinct()
    arrivals = documents.groupBy(*FEED_DAY_KEYS).agg(
        count("*").alias("file_count"), F.min("landed_at").alias("first_landed_at")
    )
    landed_at = col("first_landed_at")
    deadline = delivery_deadline("run_date")
    return (
        cross_join_days(feeds, expected_days)
        .join(arrivals, list(FEED_DAY_KEYS), "left")
        .fillna(0, ["file_count"])
        .withColumns(
            {
                "status": when(landed_at <= deadline, "on_time")
                .when(landed_at > deadline, "late")
                .otherwise("missing"),
                "seconds_late": when(landed_at <= deadline, 0).otherwise(
                    seconds_between(deadline, landed_at)
                ),
            }
        )
    )
