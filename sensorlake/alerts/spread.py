"""Spatial alert analysis: daily clusters and propagation between nearby sensors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_distinct,
    isnull,
    lag,
    unix_micros,
    xxhash64,
)

from sensorlake.fleet.series import filter_sensor_readings
from sensorlake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    follows_within,
    utc_date,
)
from sensorlake.functions.ratings import is_alert
from sensorlake.operators.graphs import connected_components, trace_origins
from sensorlake.operators.joins import join_null_safe
from sensorlake.operators.sequences import aggregate_time_slots
from sensorlake.operators.spatial import build_neighbourhoods, get_located_sensors
from sensorlake.sources.scratch import materialize


def danger_areas(
    readings: DataFrame, sensors: DataFrame, radius_km: float = 2.0
) -> DataFrame:
    """Cluster each date's neighbouring alerting sensors into connected components, keyed by their lowest sensor_id."""
    located_sensors = get_located_sensors(sensors)
    neighbourhoods = build_neighbourhoods(located_sensors, radius_km)
    daily_alerts = (
        filter_sensor_readings(readings)
        .filter(is_alert())
        .select(utc_date().alias("date"), "sensor_id")
        .distinct()
    )
    daily_alerts = materialize(
        daily_alerts.join(
            located_sensors.select("sensor_id", "zone_id", "site"), "sensor_id"
        )
    )

    # A site's node id is its lowest alerting sensor_id, prefixed with the date so that one graph covers all dates.
    sites = daily_alerts.groupBy("date", "site").agg(
        concat_ws(" ", "date", F.min("sensor_id")).alias("node")
    )
    groups = (
        sites.join(neighbourhoods.members, "site")
        .groupBy("date", "group")
        .agg(F.min("node").alias("neighbour"))
    )
    edges = join_null_safe(
        sites.join(neighbourhoods.links, "site"), groups, ["date", "group"]
    ).filter("node != neighbour")
    components = connected_components(
        edges.select("node", "neighbour", xxhash64("date", "tile").alias("locality"))
    )
    site_clusters = sites.join(components, "node", "left").selectExpr(
        "date",
        "site",
        "substr(coalesce(root, node), instr(node, ' ') + 1) AS cluster_id",
    )

    members = join_null_safe(daily_alerts, site_clusters, ["date", "site"])
    cluster_sizes = members.groupBy("date", "cluster_id").agg(
        count("*").alias("cluster_size"), count_distinct("zone_id").alias("zone_count")
    )
    return join_null_safe(
        members.select("date", "sensor_id", "cluster_id"),
        cluster_sizes,
        ["date", "cluster_id"],
    )


def find_alert_onsets(
    readings: DataFrame, gap_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return (sensor_id, onset_at) for alerts with no alert from the same sensor in the preceding `gap_seconds`."""
    slots = aggregate_time_slots(
        filter_sensor_readings(readings).filter(is_alert()), ["sensor_id"], gap_seconds
    )
    return (
        slots.withColumn(
            "previous_at",
            lag("last_at").over(Window.partitionBy("sensor_id").orderBy("slot")),
        )
        .filter(
            isnull("previous_at")
            | ~follows_within("previous_at", "first_at", gap_seconds)
        )
        .selectExpr("sensor_id", "first_at AS onset_at")
    )


def trace_waves(
    readings: DataFrame,
    sensors: DataFrame,
    radius_km: float = 2.0,
    reach_seconds: int = 3 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Trace each alert onset back through nearby, earlier onsets, and return its earliest origin and hop count."""
    located_sensors = get_located_sensors(sensors)
    onsets = find_alert_onsets(readings).withColumn("at", unix_micros("onset_at"))
    site_onsets = materialize(
        onsets.join(located_sensors.select("sensor_id", "site"), "sensor_id")
    )
    events = site_onsets.groupBy("site", "at").agg(F.min("sensor_id").alias("name"))
    origins = trace_origins(
        events, build_neighbourhoods(located_sensors, radius_km), reach_seconds
    )
    return site_onsets.join(origins, ["site", "at"]).selectExpr(
        "sensor_id",
        "onset_at",
        "if(hops = 0, sensor_id, origin_name) AS origin_sensor_id",
        "timestamp_micros(origin_at) AS origin_at",
        "int(hops) AS hops",
    )
