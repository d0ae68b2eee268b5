"""Tests for the shuffle behaviour of valid-row filtering and quarantine, plus sample readings for the Gold marts."""

import math
from sensorlake.operators.joins import BROADCAST_LIMIT_SETTING, split_by_bloom_filter
from sensorlake.silver.repair import (
    filter_valid_rows,
    accepted_readings_table,
    quarantine_bad_rows,
)
from tests.builders import DAY_1, make_dataframe, reading, settings, values

_MEASUREMENT_COLUMNS = (
    "temperature_f",
    "humidity_pct",
    "wind_speed_mph",
    "pm25_ugm3",
    "battery_pct",
    "wildfire_risk",
)
AFTERNOON_READINGS = [
    reading(sensor_id, hour, **dict(zip(_MEASUREMENT_COLUMNS, measurements)))
    for sensor_id, hour, *measurements in [
        ("A", 13, 70.25, 50.0, 4.0, 9.0, 77.0, "LOW"),
        ("A", 14, 75.0, 42.0, 7.0, 11.0, 76.5, None),
        ("B", 13, 101.25, 15.0, 21.0, 140.0, 60.0, "HIGH"),
        ("B", 14, 106.0, 12.0, 30.0, 310.0, 59.5, "CRITICAL"),
    ]
]


def test_filter_valid_rows_does_not_shuffle_readings(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        valid_df = filter_valid_rows(make_dataframe(spark, map(reading, "AAB")))
        valid_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert values(valid_df, "sensor_id") == ["B"]


def test_bloom_filter_prunes_join_input_when_duplicates_exceed_broadcast_limit(
    spark, lake
):
    duplicate_ids = [None, *(f"R{n}" for n in range(300))]
    unique_ids = sorted(f"S{n}" for n in range(3_000))
    readings_df = make_dataframe(spark, map(reading, 2 * duplicate_ids + unique_ids))
    with settings(spark, {BROADCAST_LIMIT_SETTING: 6_400}):
        _, candidates_df = split_by_bloom_filter(
            readings_df,
            make_dataframe(spark, map(reading, duplicate_ids)).select(
                "sensor_id", "timestamp"
            ),
        )
        assert (
            set(duplicate_ids) <= set(values(candidates_df, "sensor_id"))
            and candidates_df.count() < 2 * len(duplicate_ids) + 100
        )
        assert values(filter_valid_rows(readings_df), "sensor_id") == unique_ids
        quarantine_bad_rows(lake, readings_df, [DAY_1])
    assert values(accepted_readings_table(lake).read(), "sensor_id") == unique_ids
