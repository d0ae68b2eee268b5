"""Boundary tests for the sensor health reports, using hand-calculated expected values."""

import pytest

from sensorlake.fleet import battery, coverage, registry, thermometers
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    make_dataframe,
    reading,
    sensor,
    values,
)


def make_sensor_series(spark, column: str, values_by_hour: dict):
    """Build a DataFrame of one sensor's readings with `column` set to the given value at each hour."""
    return make_dataframe(
        spark,
        [
            reading(hours=hour, **{column: value})
            for hour, value in values_by_hour.items()
        ],
    )


def test_completeness_counts_hours_and_includes_days_without_readings(spark):
    readings_df = make_sensor_series(
        spark, "battery_pct", {0: 90, 0.5: 90, 1: None, 48: 90}
    )
    report_df = coverage.completeness(
        readings_df, make_dataframe(spark, [sensor("S1")], "sensors")
    )
    actual = values(
        report_df, "date", "reading_count", "hours_reported", "hours_complete"
    )
    assert actual == [(DAY_1, 3, 2, 1), (DAY_2, 0, 0, 0), (DAY_3, 1, 1, 1)]


def test_finds_closed_and_ongoing_outages_over_ninety_minutes(spark):
    rows = [reading("A", 0), reading("A", 1.5), reading("A", 4), reading("B", 1)]
    actual = values(
        coverage.find_outages(make_dataframe(spark, rows)),
        "sensor_id",
        "gap_start",
        "gap_end",
        "gap_seconds",
    )
    assert actual == [("A", at(1.5), at(4), 9000), ("B", at(1), None, 10800)]


def test_interpolates_gaps_of_at_most_six_hours(spark):
    hourly_df = coverage.interpolate_hourly_temperatures(
        make_sensor_series(spark, "temperature_f", {20: 60, 27: 74, 35: 0})
    )
    interpolated = values(hourly_df.filter("filled"), "hour_start", "temperature_f")
    assert interpolated == [(at(20 + step), 60 + 2 * step) for step in range(1, 7)]


def test_selects_three_nearest_reporting_sensors_as_backups(spark):
    distances = {"silent": 0, "b": 1, "a": 1, "c": 4.9, "d": 4.95, "remote": 10}
    sensors_df = make_dataframe(
        spark, [sensor(sensor_id, km) for sensor_id, km in distances.items()], "sensors"
    )
    backups_df = coverage.find_nearest_backups(
        make_dataframe(spark, map(reading, "abcd")), sensors_df
    )
    actual = values(backups_df, "sensor_id", "place", "backup_id")
    assert actual == [
        ("remote", 0, None),
        ("silent", 1, "a"),
        ("silent", 2, "b"),
        ("silent", 3, "c"),
    ]


def test_finds_backups_inside_and_near_dense_cluster(spark):
    cluster = [sensor(f"C{i:03d}", i / 500) for i in range(999)]
    sensors_df = make_dataframe(
        spark, [*cluster, sensor("amid", 1.0001), sensor("beside", -4.9)], "sensors"
    )
    backups_df = coverage.find_nearest_backups(
        make_dataframe(spark, [reading(row["sensor_id"]) for row in cluster]),
        sensors_df,
    )
    actual = [
        backup_id
        for *_, backup_id in values(backups_df, "sensor_id", "place", "backup_id")
    ]
    assert actual == ["C500", "C501", "C499", "C000", "C001", "C002"]


def test_registry_reconciliation_classifies_each_mismatch(spark):
    sensors_df = make_dataframe(
        spark, map(sensor, ["fine", "moved", "mute"]), "sensors"
    )
    rows = [
        reading("fine"),
        reading("moved"),
        reading("moved", 1, zone_id="Z2"),
        reading("Fine"),
    ]
    statuses = dict(
        values(
            registry.reconcile_registry(make_dataframe(spark, rows), sensors_df),
            "sensor_id",
            "status",
        )
    )
    assert statuses == {
        "fine": "ok",
        "moved": "zone_differs",
        "mute": "never_reported",
        "Fine": "unlisted",
    }


def test_returning_to_zone_starts_new_period(spark):
    periods_df = registry.build_zone_periods(
        make_sensor_series(
            spark, "zone_id", {0: "Z1", 100: "Z1", 101: "Z2", 102: None, 103: "Z1"}
        )
    )
    assert values(
        periods_df, "version", "zone_id", "valid_from", "valid_to", "instant_count"
    ) == [
        (1, "Z1", at(0), at(101), 2),
        (2, "Z2", at(101), at(103), 1),
        (3, "Z1", at(103), None, 1),
    ]


def test_battery_drain_is_measured_since_last_recharge(spark):
    levels = {0: 10.3, 1: 30.3, 2: 30.0} | {
        12 + hour: 90 - hour / 12 for hour in range(37)
    }
    (row,) = battery.forecast_battery_drain(
        make_sensor_series(spark, "battery_pct", levels)
    ).collect()
    assert (row.recharge_count, row.point_count) == (1, 37)
    assert (row.drain_per_day, row.days_left) == pytest.approx((2, 43.5))


def test_stuck_run_requires_six_equal_values_and_ignores_invalid_readings(spark):
    temperatures = dict(
        enumerate([70, 70, 70, 999, 70, 70, 70, 71, 71, 71, 71, 71], start=21)
    )
    runs_df = thermometers.stuck_runs(
        make_sensor_series(spark, "temperature_f", temperatures)
    )
    assert values(runs_df, "started_at", "ended_at", "point_count") == [
        (at(21), at(27), 6)
    ]


def test_spike_differs_from_both_close_neighbours_by_over_fifteen_degrees(spark):
    temperatures = {
        0: 60.01,
        1: 75.01,
        2: 60.01,
        22: 60,
        24: 44.99,
        26: 60,
        30: 99,
        31: 60,
    }
    spikes_df = thermometers.spikes(
        make_sensor_series(spark, "temperature_f", temperatures)
    )
    assert values(spikes_df, "timestamp", "direction") == [(at(24), "down")]


def test_peer_bias_uses_only_hours_with_at_least_three_sensors(spark):
    rows = [
        reading(sensor_id, temperature_f=value)
        for sensor_id, value in {"A": 65.0, "B": 70.0, "C": 75.5}.items()
    ]
    bias_df = thermometers.compute_peer_bias(
        make_dataframe(
            spark, [*rows, reading("A", 1, temperature_f=0.0), reading("B", 1)]
        )
    )
    assert values(bias_df, "sensor_id", "hour_count", "suspect") == [
        ("A", 1, False),
        ("B", 1, False),
        ("C", 1, True),
    ]
