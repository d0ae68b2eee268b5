"""Tests comparing the skew-resistant operators with naive reference implementations.

Thresholds are set low so that small inputs exercise the code paths intended for large datasets.
"""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array

from sensorlake.operators.clipping import sigma_clip
from sensorlake.operators.days import is_clustered_by_day
from sensorlake.operators.graphs import connected_components, trace_origins
from sensorlake.operators.repeats import find_duplicate_timestamps
from sensorlake.operators.sequences import (
    find_runs,
    with_max_before,
    with_adjacent_values,
    with_sum_before,
)
from sensorlake.operators.spatial import (
    find_nearest_candidates,
    build_neighbourhoods,
    get_located_sensors,
)
from tests.builders import at, make_dataframe, sensor, settings, values

HOUR_MICROS = 3_600_000_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


@pytest.fixture(scope="module")
def series() -> list[tuple[float, int]]:
    """(hour, value) pairs with multi-day runs, single-point runs and gaps of varying length."""
    rng = random.Random(5)
    levels = [
        level % 3 for level in range(60) for _ in range(rng.choice([1, 1, 2, 7, 80]))
    ]
    return list(
        zip(
            accumulate(rng.choice([0.5, 1, 1, 2] * 9 + [3, 60]) for _ in levels), levels
        )
    )


@pytest.fixture(scope="module")
def points(spark, series):
    return table(
        spark,
        "key timestamp level",
        [("k", at(hours), level) for hours, level in series],
    )


@pytest.mark.parametrize("max_gap_hours", [None, 2])
def test_runs_are_merged_across_time_slices(series, points, max_gap_hours):
    runs = []
    for index, (hours, level) in enumerate(series):
        prev_hours, prev_level = series[index - 1]
        if (
            not index
            or level != prev_level
            or hours - prev_hours > (max_gap_hours or math.inf)
        ):
            runs.append([])
        runs[-1].append(at(hours))
    next_starts = [run[0] for run in runs[1:]] + [None]
    expected = [
        (run[0], run[-1], len(run), next_at)
        for run, next_at in zip(runs, next_starts)
        if len(run) >= 3
    ]

    runs_df = find_runs(
        points,
        "key",
        "level",
        max_gap_hours and max_gap_hours * 3600,
        keep="point_count >= 3",
    )
    assert (
        values(runs_df, "started_at", "ended_at", "point_count", "next_at") == expected
    )


def test_finds_adjacent_values_across_midnight(series, points):
    def get_adjacent_value(index: int, offset: int):
        if (
            0 <= index + offset < len(series)
            and abs(series[index + offset][0] - series[index][0]) <= 2
        ):
            return series[index + offset][1]
        return None

    expected = [
        (at(hours), get_adjacent_value(i, -1), get_adjacent_value(i, 1))
        for i, (hours, _) in enumerate(series)
    ]
    assert (
        values(
            with_adjacent_values(points, ["key"], "level", 7200),
            "timestamp",
            "previous",
            "next",
        )
        == expected
    )


def test_running_sum_and_max_carry_across_blocks(spark):
    amounts = random.Random(2).choices(range(-50, 99), k=200)
    df = table(
        spark, "key position amount", [("k", *entry) for entry in enumerate(amounts)]
    )
    args = ("key", ["position"], expr("position div 7"), col("amount"))
    result_df = with_max_before(with_sum_before(df, *args), *args)
    expected = zip(
        range(200), [0, *accumulate(amounts)], [None, *accumulate(amounts, max)]
    )
    assert values(result_df, "position", "sum_before", "max_before") == list(expected)


def test_counts_duplicates_for_aligned_and_unaligned_timestamps(spark):
    rng = random.Random(7)
    offsets = [
        {},
        {"minutes": 5},
        {"minutes": 7},
        {"microseconds": 1},
        {"days": -30_000, "minutes": 55},
    ]
    timestamps = [
        None,
        *(at(hours, **offset) for hours in range(50) for offset in offsets),
    ]
    keys = [
        (rng.choice(["A", "B", None]), rng.choice(timestamps)) for _ in range(900)
    ] + [(None, None)] * 2
    duplicates_df = find_duplicate_timestamps(
        table(spark, "key timestamp", keys), ["key"]
    )
    actual = {
        (key, timestamp): count
        for key, timestamp, count in values(duplicates_df, *duplicates_df.columns)
    }
    assert actual == {key: count for key, count in Counter(keys).items() if count > 1}


@pytest.mark.parametrize(
    "day_number, expected", [("id div 1000", True), ("id % 100", False)]
)
def test_detects_clustering_by_day(spark, day_number, expected):
    df = spark.range(
        100_000, numPartitions=2 * spark.sparkContext.defaultParallelism + 2
    )
    assert (
        is_clustered_by_day(
            df.selectExpr(f"date_from_unix_date(int({day_number})) AS run_date")
        )
        == expected
    )


def test_sigma_clip_iterates_until_convergence(spark):
    rng = random.Random(4)
    groups = {
        "flat": [0.1] * 30,
        "plume": [round(rng.gauss(12, 2), 1) for _ in range(300)]
        + [40.0, 150.0, 900.0],
    }
    groups |= {
        "absurd": [10.0, 12.0] * 120 + [1e200],
        "offset": [0.0] + [1e12, 1e12 + 1] * 40,
    }
    df = table(
        spark,
        "key value",
        [(key, value) for key, group in groups.items() for value in group],
    )
    actual = {row.key: row for row in sigma_clip(df, 3).collect()}

    for key, inliers in groups.items():
        for passes in range(len(inliers)):
            mean, stddev, prev_count = (
                statistics.mean(inliers),
                statistics.pstdev(inliers),
                len(inliers),
            )
            inliers = [value for value in inliers if abs(value - mean) <= 3 * stddev]
            if len(inliers) == prev_count:
                assert actual[key][1:] == pytest.approx(
                    (len(groups[key]), prev_count, passes, mean, stddev, max(inliers))
                )
                break


def test_connected_components_merges_long_chains_across_partitions(spark):
    rng = random.Random(6)
    nodes = [f"n{i:03d}" for i in rng.sample(range(120), 120)]
    chains = [nodes[:90], nodes[90:]]
    edges = [
        (*pair, rng.randrange(50)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with settings(spark, NO_COALESCE_CONF):
        components_df = connected_components(
            table(spark, "node neighbour locality", edges)
        )
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert values(components_df, "node", "root") == expected


def haversine_km(site_a: str, site_b: str) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        [math.radians(float(part)) for part in s.split(",")] for s in (site_a, site_b)
    )
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def test_dense_cluster_neighbourhoods_are_exact_without_enumerating_pairs(spark):
    rng = random.Random(8)
    cluster = [sensor(f"C{i}", rng.uniform(0, 0.05)) for i in range(200)]
    scattered = [
        sensor(f"A{i}", rng.uniform(-3, 3), longitude=-110 + rng.uniform(-0.03, 0.03))
        for i in range(40)
    ]
    sensors_df = get_located_sensors(
        make_dataframe(spark, [*cluster, *scattered, sensor("rim", 2.02)], "sensors")
    )
    neighbourhoods = build_neighbourhoods(sensors_df, radius_km=2, crowd=60)

    sites_by_group = defaultdict(list)
    for site, group in values(neighbourhoods.members, "site", "group"):
        sites_by_group[group].append(site)
    site_group_links = values(neighbourhoods.reach, "site", "group")
    sites = values(sensors_df, "site")
    actual = {
        site: sorted(member for _, group in links for member in sites_by_group[group])
        for site, links in groupby(site_group_links, key=lambda link: link[0])
    }
    assert actual == {
        site: [other for other in sites if haversine_km(site, other) <= 2]
        for site in sites
    }
    assert len(site_group_links) < sum(map(len, actual.values())) / 4


def test_traces_event_origin_across_tiles_and_weeks(spark):
    sensors_df = get_located_sensors(
        make_dataframe(
            spark, [sensor(f"S{i:03d}", 1.9 * i) for i in range(70)], "sensors"
        )
    )
    sites = [site for _, site in values(sensors_df, "sensor_id", "site")]
    events = [
        (site, 3 * HOUR_MICROS * hop, f"S{hop:03d}") for hop, site in enumerate(sites)
    ]
    with settings(spark, NO_COALESCE_CONF):
        origins_df = trace_origins(
            table(spark, "site at name", events),
            build_neighbourhoods(sensors_df, 2),
            3 * 3600,
        )
    assert values(origins_df, "origin_name", "hops") == [
        ("S000", hop) for hop in range(70)
    ]


def test_nearest_neighbour_search_between_dense_clusters_avoids_all_pairs(spark):
    rng, cluster_size = random.Random(3), 3_000

    def make_cluster(north_km: float):
        locations = [
            (north_km + rng.uniform(0, 0.15), -110 + rng.uniform(0, 0.002))
            for _ in range(cluster_size)
        ]
        rows = [sensor("any", km, longitude=longitude) for km, longitude in locations]
        return get_located_sensors(make_dataframe(spark, rows, "sensors")).select(
            "site", "latitude", "longitude"
        )

    inactive_df = make_cluster(0)
    active_df = make_cluster(3).toDF("near_site", "near_latitude", "near_longitude")
    by_site = find_nearest_candidates(
        inactive_df, active_df, radius_km=5, count=3, on=[]
    ).groupBy("site")
    nearest_distances = F.slice(sort_array(collect_list("distance_km")), 1, 3)
    actual = by_site.agg(F.count("*"), nearest_distances).collect()
    active_sites = values(active_df, "near_site")
    assert (
        len(actual) == cluster_size
        and sum(pair_count for _, pair_count, _ in actual) < 200 * cluster_size
    )
    for site, _, distances in actual[:40]:
        assert distances == pytest.approx(
            sorted(haversine_km(site, other) for other in active_sites)[:3], abs=1e-9
        )


@pytest.mark.parametrize("rows_per_file, expected", [(100_000, True), (1_000, False)])
def test_multi_day_partitions_count_as_clustered_only_with_enough_rows_per_file(
    spark, rows_per_file, expected
):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    num_days = 10
    df = spark.range(0, num_partitions * num_days * rows_per_file, 1, num_partitions)
    assert (
        is_clustered_by_day(
            df.selectExpr(f"date_from_unix_date(int(id % {num_days})) AS run_date")
        )
        == expected
    )
