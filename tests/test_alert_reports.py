"""Tests for the alert reports, covering hand-computed examples, boundary conditions and dense sensor clusters."""

import random
import re

import pytest

from sensorlake.alerts.episodes import build_alert_episodes, compute_risk_transitions
from sensorlake.alerts.spread import danger_areas, trace_waves
from sensorlake.alerts.witnesses import corroborate
from sensorlake.operators.spatial import DENSE_CELL_THRESHOLD
from sensorlake.plain_sql import load_statement
from tests.builders import make_arrow_table, at, make_dataframe, reading, sensor, values
from tests.compare import assert_same_rows, run_sql


def rated(spark, risk_by_hour: dict):
    """Build a readings DataFrame for one sensor with the given risk rating at each hour."""
    return make_dataframe(
        spark,
        [
            reading(hours=hour, wildfire_risk=rating)
            for hour, rating in risk_by_hour.items()
        ],
    )


def make_collinear_alerts_and_registry(spark, **alert_hours: list[float]):
    """Build alert and sensor registry DataFrames, with A, B and C spaced 1.9 km apart and D 2.1 km beyond C."""
    rows = [
        reading(sensor_id, hour, wildfire_risk="HIGH")
        for sensor_id, hours in alert_hours.items()
        for hour in hours
    ]
    return make_dataframe(spark, rows), make_dataframe(
        spark, map(sensor, "ABCD", [0, 1.9, 3.8, 5.9]), "sensors"
    )


def test_episode_ending_is_cleared_signal_lost_or_open(spark):
    result_df = build_alert_episodes(
        rated(
            spark,
            {23: "HIGH", 24: None, 25: "CRITICAL", 27: "LOW", 28: "HIGH", 30.5: "HIGH"},
        )
    )
    assert values(result_df, "started_at", "ended_at", "critical_count", "ending") == [
        (at(23), at(25), 1, "cleared"),
        (at(28), at(28), 0, "signal_lost"),
        (at(30.5), at(30.5), 0, "open"),
    ]


def test_transitions_skip_unknown_ratings_and_long_gaps(spark):
    result_df = compute_risk_transitions(
        rated(spark, {0: "LOW", 1: "LOW", 2: "unknown", 3: "HIGH", 6: "CRITICAL"})
    )
    assert values(result_df, "from_risk", "to_risk", "probability") == [
        ("LOW", "HIGH", 0.5),
        ("LOW", "LOW", 0.5),
    ]


def test_corroboration_counts_distinct_other_sensors_within_radius_and_time_window(
    spark,
):
    result_df = corroborate(
        *make_collinear_alerts_and_registry(
            spark, A=[23, 23.5], B=[24], C=[25.5], D=[25.5]
        )
    )
    assert values(
        result_df, "sensor_id", "timestamp", "witness_count", "first_witness_at"
    ) == [
        ("A", at(23), 1, at(24)),
        ("A", at(23.5), 1, at(24)),
        ("B", at(24), 1, at(23)),
        ("C", at(25.5), 0, None),
        ("D", at(25.5), 0, None),
    ]


def test_clusters_connect_only_through_alerting_sensors(spark):
    result_df = danger_areas(
        *make_collinear_alerts_and_registry(spark, A=[0, 24], B=[5], C=[9, 24], D=[9])
    )
    clusters = [
        row[1:]
        for row in values(result_df, "date", "sensor_id", "cluster_id", "cluster_size")
    ]
    assert clusters == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("A", "A", 1),
        ("C", "C", 1),
    ]


def test_alerts_propagate_forward_in_time_and_only_through_onsets(spark):
    result_df = trace_waves(
        *make_collinear_alerts_and_registry(spark, C=[0, 24], B=[3], A=[5], D=[1])
    )
    assert values(result_df, "onset_at", "sensor_id", "origin_sensor_id", "hops") == [
        (at(0), "C", "C", 0),
        (at(1), "D", "D", 0),
        (at(3), "B", "C", 1),
        (at(5), "A", "C", 2),
    ]


@pytest.mark.parametrize(
    "report, sql_name",
    [
        (corroborate, "corroborated_alerts"),
        (danger_areas, "alert_clusters"),
        (trace_waves, "alert_spread_tracing"),
    ],
)
def test_dense_cell_results_match_pairwise_sql(spark, report, sql_name):
    rng = random.Random(12)
    offsets_km = [rng.gauss(0, 0.2) for _ in range(3 * DENSE_CELL_THRESHOLD)] + [
        rng.uniform(-12, 12) for _ in range(30)
    ]
    sensors = [
        sensor(f"S{index}", km, longitude=rng.gauss(-110, 0.002))
        for index, km in enumerate(offsets_km)
    ]
    alerts = [
        reading(row["sensor_id"], rng.randrange(600) / 2, wildfire_risk="HIGH")
        for row in sensors * 2
    ]
    tables = {
        "sensors": make_arrow_table("sensors", sensors),
        "readings": make_arrow_table("readings", alerts),
    }
    result_df = report(
        make_dataframe(spark, alerts), make_dataframe(spark, sensors, "sensors")
    )
    assert_same_rows(result_df, run_sql(load_statement(sql_name), tables))


@pytest.mark.parametrize("hours", [100, 200])
def test_timeline_sort_partitions_scale_with_alert_count(
    spark, monkeypatch, capsys, hours
):
    monkeypatch.setattr("sensorlake.alerts.witnesses._MARKS_PER_TASK", 4, raising=False)
    result_df = corroborate(
        *make_collinear_alerts_and_registry(spark, A=range(hours), B=range(hours))
    )
    result_df.explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(group#\d+, slice#\d+L, (\d+)\)", capsys.readouterr().out
    )
    assert int(num_partitions) >= 2 * hours * 3 // 4
    assert values(result_df, "witness_count") == [1] * 2 * hours
