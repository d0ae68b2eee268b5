"""Tests for the document, feed and data quality reports on hand-computed examples. All invalid data is synthetic."""

import math
from datetime import date

from sensorlake.bronze import audits
from sensorlake.quality import feeds, monitoring
from sensorlake.quality.rules import evaluate_rules
from tests.builders import (
    DAY_2,
    DAY_3,
    at,
    delivery,
    document,
    element,
    make_dataframe,
    reading,
    sensor,
    values,
)


def test_invalid_header_value_falls_back_to_default(spark):
    body = {"sensor_count": "2", "interval_seconds": 0, "readings": []}
    report_df = audits.check_document_volumes(
        make_dataframe(spark, [document(body)], "bronze_files")
    )
    assert values(
        report_df, "interval_seconds", "expected_min", "expected_max", "verdict"
    ) == [(300, 460, 691, "low")]


def test_schema_drift_profile_reports_json_types_before_casting(spark):
    bodies = [
        '{"readings": [7, {"latitude": NaN, "x": []}, {"latitude": "1"}]}',
        '{"readings": [{"x": 1, "x": 2}]}',
    ]
    docs_df = make_dataframe(
        spark,
        [document(body, feed_id=str(len(body))) for body in bodies],
        "bronze_files",
    )
    field_types_df = audits.profile_field_types(docs_df).filter(
        "field_name IN ('latitude', 'x')"
    )
    assert values(field_types_df, "field_name", "kind", "element_count") == [
        ("latitude", "absent", 1),
        ("latitude", "number", 1),
        ("latitude", "string", 1),
        ("x", "array", 1),
        ("x", "number", 1),
    ]


def test_rerun_diff_compares_values_after_casting(spark):
    original_doc = document(
        [element("same", temperature_f=70.004), element("changed"), element("gone")]
    )
    rerun_doc = document(
        [element("same", temperature_f="70"), element("changed", wildfire_risk=None)],
        clock="060000",
    )
    diff_df = audits.diff_reruns(
        make_dataframe(spark, [original_doc, rerun_doc], "bronze_files")
    )
    assert values(diff_df, "added", "removed", "changed", "unchanged") == [(0, 1, 1, 1)]


def test_document_arriving_at_deadline_is_on_time(spark):
    arrival_times = {"punctual": at(25), "tardy": at(25, milliseconds=1500)}
    docs_df = make_dataframe(
        spark,
        [
            document([], feed_id=feed, landed_at=time)
            for feed, time in arrival_times.items()
        ],
        "bronze_files",
    )
    report_df = audits.check_freshness(
        docs_df, make_dataframe(spark, [sensor("S1")], "sensors")
    )
    assert values(report_df, "status", "seconds_late") == [
        ("late", 1),
        ("missing", None),
        ("on_time", 0),
    ]


def test_nulls_are_counted_separately_from_cast_failures(spark):
    raw_values = ["n/a", "ERR", "n/a", "ERR", None, " 5e1 ", "NaN"]
    rows = [delivery(seq, humidity_pct=value) for seq, value in enumerate(raw_values)]
    report_df = feeds.summarise_cast_failures(
        make_dataframe(spark, rows, "feed_readings")
    ).filter("field_name = 'humidity_pct'")
    assert values(
        report_df, "null_count", "unreadable_count", "top_bad_text", "top_bad_count"
    ) == [(1, 4, "ERR", 2)]


def test_reports_feed_arrival_lag_and_out_of_order_records(spark):
    timings = [(1, 5, 4), (2, 5, 6), (10**9, 3, 5), (10**12, 4, 26)]
    rows = [
        delivery(seq, hours=event_hour, received_at=at(arrival_hour))
        for seq, event_hour, arrival_hour in timings
    ]
    report_df = feeds.compute_arrival_lag(make_dataframe(spark, rows, "feed_readings"))
    assert values(
        report_df, "median_lag", "p95_lag", "out_of_order", "after_deadline"
    ) == [(3600, 22 * 3600, 2, 1)]


def test_metric_is_degraded_only_when_bad_value_rate_exceeds_twice_baseline(spark):
    daily_levels = [
        [None] * null_count + [50.0] * (8 - null_count) for null_count in (1, 2, 4)
    ]
    rows = [
        reading(hours=24 * day, battery_pct=level)
        for day, levels in enumerate(daily_levels)
        for level in levels
    ]
    trend_df = monitoring.compute_bad_value_trend(make_dataframe(spark, rows))
    assert values(
        trend_df.filter("degraded"), "run_date", "metric", "baseline_rate"
    ) == [(DAY_3, "battery_pct", 3 / 16)]


def test_missing_dates_are_merged_into_ranges_excluding_latest_date(spark):
    readings_df = make_dataframe(spark, [reading(), reading(hours=4 * 24)])
    ranges_df = monitoring.find_missing_date_ranges(
        readings_df,
        make_dataframe(spark, [document([]), document([], DAY_2)], "bronze_files"),
    )
    day_4 = date(2025, 9, 4)
    assert values(ranges_df, *ranges_df.columns) == [
        ("bronze", DAY_3, day_4, 2, 0),
        ("silver", DAY_2, day_4, 3, 1),
    ]


def test_quality_rules_apply_configured_bounds_and_zones(spark):
    metric = "wind_speed_mph"
    columns = ("rule_id", "metric", "zone_id", "min_value", "max_value")
    rules = [
        (1, metric, None, 5, None),
        (2, metric, None, None, 5),
        (3, metric, "Z9", 0, 0),
        (4, "ozone", None, 0, 1),
    ]
    readings_df = make_dataframe(
        spark, [reading(wind_speed_mph=value) for value in (5.0, math.nan, None)]
    )
    result_df = evaluate_rules(
        readings_df,
        make_dataframe(
            spark, [dict(zip(columns, rule)) for rule in rules], "quality_rules"
        ),
    )
    assert values(result_df, "rule_id", "checked", "violations", "status") == [
        (1, 2, 0, "passed"),
        (2, 2, 1, "failed"),
        (3, 0, 0, "passed"),
        (4, None, None, "invalid_rule"),
    ]
