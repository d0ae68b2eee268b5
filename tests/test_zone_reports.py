"""Test zone reports and map layers against hand-calculated results."""

from datetime import date

import pytest

from sensorlake.maps.grids import aggregate_risk_by_cell, smoke_surface
from sensorlake.zones import danger, smoke, weather
from tests.builders import DAY_1, at, make_dataframe, reading, sensor, values


def test_period_rollup_averages_over_readings_not_zones(spark):
    rows = [reading("A", hour, temperature_f=60.0) for hour in (-1, 0, 1, 2)]
    rows += [
        reading("A", zone_id="Z2", temperature_f=100.0),
        reading("B", zone_id="Z2", temperature_f=999.0),
    ]
    network_weekly_df = weather.compute_period_rollup(
        make_dataframe(spark, rows)
    ).filter("zone_id IS NULL AND grain = 'week'")
    assert values(
        network_weekly_df, "period_start", "reading_count", "sensor_count", "avg_temp_f"
    ) == [
        (date(2025, 8, 25), 1, 1, 60.0),
        (DAY_1, 5, 2, 70.0),
    ]


def test_daily_peak_ties_resolve_to_earliest_valid_reading(spark):
    rows = [
        reading(sensor_id, hour, temperature_f=90.0)
        for sensor_id, hour in [("A", 5), ("C", 3), ("B", 3)]
    ]
    rows.append(reading("D", 9, temperature_f=161.0, humidity_pct=3.0))
    peaks_df = weather.find_daily_peaks(make_dataframe(spark, rows)).filter(
        "metric IN ('temperature_f', 'humidity_pct')"
    )
    assert values(peaks_df, "peak_value", "peak_at", "sensor_id") == [
        (3.0, at(9), "D"),
        (90.0, at(3), "B"),
    ]


def test_hourly_median_includes_duplicates_and_ignores_invalid_values(spark):
    rows = [
        reading(hours=24 * day + 6, temperature_f=value)
        for day, value in enumerate([50, 50, 60, 100, None, 900])
    ]
    (row,) = weather.compute_hourly_profile(make_dataframe(spark, rows)).collect()
    assert (row.utc_hour, row.reading_count, row.avg_temp_f, row.median_temp_f) == (
        6,
        6,
        65.0,
        55.0,
    )


def test_correlation_is_null_for_constant_metric(spark):
    rows = [
        reading(temperature_f=60.0 + step, humidity_pct=50.0 - 2 * step)
        for step in range(3)
    ]
    correlations = values(
        weather.metric_correlations(make_dataframe(spark, rows)), "correlation"
    )
    assert correlations == [*[None] * 5, pytest.approx(-1)]


def test_streak_resets_on_day_without_readings_or_alerts(spark):
    ratings = {0: "HIGH", 1: "HIGH", 3: "CRITICAL", 4: "LOW", 7: "HIGH"}
    rows = [
        reading(hours=24 * day, wildfire_risk=rating) for day, rating in ratings.items()
    ]
    actual = values(
        danger.compute_trailing_week(make_dataframe(spark, rows)),
        "date",
        "streak_days",
        "week_days",
    )
    assert [row[1:] for row in actual] == [(1, 1), (2, 2), (1, 3), (0, 4), (1, 4)]


def test_zones_rank_by_alert_share_then_critical_count_then_id(spark):
    ratings = {
        "a": ["HIGH", "HIGH", "LOW"],
        "b": ["HIGH"],
        "c": ["CRITICAL"],
        "B": ["HIGH", None],
        "calm": ["LOW"],
    }
    rows = [
        reading(zone_id=zone, wildfire_risk=rating)
        for zone in ratings
        for rating in ratings[zone]
    ]
    ranking = values(
        danger.rank_zones_by_alert_share(make_dataframe(spark, rows)),
        "place",
        "zone_id",
    )
    assert ranking == [(1, "c"), (2, "B"), (3, "b"), (4, "a")]


def test_daily_pm25_requires_eighteen_hours_and_weights_hours_equally(spark):
    rows = [reading(hours=hour) for hour in range(1, 18)] + [
        reading(pm25_ugm3=190.0)
    ] * 50
    exposure_df = smoke.compute_trailing_exposure(make_dataframe(spark, rows)).filter(
        "hours_covered >= 17"
    )
    assert values(exposure_df, "hours_covered", "day_pm25", "peak_hour_pm25") == [
        (17, None, 190.0),
        (18, 20.0, 190.0),
    ]


def test_grid_cells_use_floor_rounding_and_exclude_failed_gps_fixes(spark):
    rows = [
        reading(latitude=0.3, longitude=-0.01, wildfire_risk="high"),
        reading(latitude=0.0, longitude=0.0),
    ]
    cells = values(
        aggregate_risk_by_cell(make_dataframe(spark, rows)),
        "cells_per_degree",
        "cell_y",
        "cell_x",
        "other_count",
    )
    assert cells == [(2, 0, -1, 1), (8, 2, -1, 1), (32, 9, -1, 1)]


def test_smoke_is_weighted_by_inverse_squared_distance_across_the_antimeridian(spark):
    sensors = [
        sensor("near", latitude=0.0, longitude=179.99),
        sensor("far", latitude=0.0, longitude=-179.98),
    ]
    readings_df = make_dataframe(
        spark, [reading("near", pm25_ugm3=10.0), reading("far", pm25_ugm3=60.0)]
    )
    grid_point = (
        smoke_surface(readings_df, make_dataframe(spark, sensors, "sensors"))
        .filter("grid_y = 0 AND grid_x = -11520")
        .first()
    )
    assert (grid_point.sensor_count, grid_point.pm25_estimate) == (2, pytest.approx(20))


def test_extreme_pm25_outlier_is_clipped_in_one_iteration_but_included_in_correlation(
    spark,
):
    rows = [reading(hours=hour, pm25_ugm3=10.0 + hour % 2 * 2) for hour in range(240)]
    readings_df = make_dataframe(
        spark, [*rows, reading(pm25_ugm3=1e200, temperature_f=90.0)]
    )
    assert values(
        smoke.compute_smoke_baseline(readings_df),
        "rounds",
        "baseline_pm25",
        "stddev_pm25",
    ) == [(1, 11.0, 1.0)]
    correlation_df = weather.metric_correlations(readings_df).filter(
        "metric_a = 'pm25_ugm3' AND metric_b = 'temperature_f'"
    )
    assert values(correlation_df, "correlation") == [pytest.approx(1.0)]
