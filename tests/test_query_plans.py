"""Tests for the physical plan properties that keep the core jobs efficient on large tables."""

import re

import pytest

from sensorlake.fleet import coverage, thermometers
from sensorlake.maps.grids import smoke_surface
from sensorlake.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from sensorlake.operators.tasks import repartition_if_small_scan
from sensorlake.quality.rules import evaluate_rules
from sensorlake.silver.casting import cast_readings
from sensorlake.sources.tables import read_table
from sensorlake.zones.danger import rank_zones_by_alert_share
from tests.builders import settings


@pytest.fixture
def table(spark, sample_data):
    return lambda name: read_table(spark, str(sample_data / "sf0.001"), name)


@pytest.fixture
def plan_of(spark, capsys):
    """Provide a helper that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        },
    ):
        yield explain


def test_repartitions_only_scans_with_few_splits(spark, table, plan_of):
    assert (
        "Exchange" in plan_of(repartition_if_small_scan(table("bronze_files")))
        or spark.sparkContext.defaultParallelism == 1
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        assert "Exchange" not in plan_of(
            repartition_if_small_scan(table("bronze_files"))
        )


def test_cast_readings_uses_whole_stage_codegen(table, plan_of):
    assert "*(1) Project" in plan_of(cast_readings(table("feed_readings")))


def test_ranking_applies_window_group_limit_before_shuffle(table, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(rank_zones_by_alert_share(table("readings"))),
    )


@pytest.mark.parametrize("report", [thermometers.stuck_runs, thermometers.spikes])
def test_windows_are_partitioned_by_sensor_and_time_slice(table, plan_of, report):
    windows = [
        line
        for line in plan_of(report(table("readings"))).splitlines()
        if "+- Window " in line
    ]
    assert windows and all(
        re.search(r"\], \[sensor_id#\d+, slice#\d+L\]", window) for window in windows
    )


@pytest.mark.parametrize(
    "report, other",
    [
        (coverage.completeness, "sensors"),
        (smoke_surface, "sensors"),
        (evaluate_rules, "quality_rules"),
    ],
)
def test_reports_over_all_combinations_avoid_cross_joins(table, plan_of, report, other):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(report(table("readings"), table(other)))
    )


@pytest.mark.parametrize(
    "limit_bytes, join", [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_limit(
    spark, table, plan_of, limit_bytes, join
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit_bytes}):
        assert join in plan_of(
            table("readings").join(broadcast_if_small(table("sensors")), "sensor_id")
        )
