"""Radius searches implemented as equi-joins on grid cells.

Sensors with the same coordinates share a `site` and are processed once. In dense areas, sites are processed a whole
cell at a time, so no step enumerates every pair of sites.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from sensorlake.functions.geo import (
    chord_km,
    distance_km,
    to_ecef,
    has_valid_coordinates,
)
from sensorlake.sources.scratch import ScratchFolder, materialize

# A cell with more sites than this is considered dense.
DENSE_CELL_THRESHOLD = 128

_AXES = "xyz"
# A dense cell is recursively split into this many subcells per axis, down to a few millimetres.
_SPLIT_FACTOR = 4
_MAX_DEPTH = 10
# Cells whose bounds are within this tolerance of the radius fall back to the exact distance check.
_MARGIN_KM = 1e-9
_CELLS_PER_TILE = 16


def get_located_sensors(sensors: DataFrame) -> DataFrame:
    """Return the sensors with valid coordinates, adding a `site` key that identifies the location."""
    return sensors.filter(has_valid_coordinates()).withColumn(
        "site", concat_ws(",", "latitude", "longitude")
    )


def _cell(point_col: str, cell_size_km: float) -> Column:
    return struct(
        *(
            floor(col(f"{point_col}.{axis}") / cell_size_km).alias(axis)
            for axis in _AXES
        )
    )


def _explode_candidate_cells(sites: DataFrame, radius_km: float) -> DataFrame:
    """Explode each site into the eight cells its search radius can intersect. Cells are twice the radius wide."""
    cell_size_sql = f"{2 * radius_km!r}d"
    corner_fields = ", ".join(
        f"'{axis}', floor(point.{axis} / {cell_size_sql} - 0.5d)" for axis in _AXES
    )
    cell_fields = ", ".join(
        f"'{axis}', corner.{axis} + bit_get(octant, {bit})"
        for bit, axis in enumerate(_AXES)
    )
    return (
        sites.withColumn("point", to_ecef())
        .withColumn("corner", expr(f"named_struct({corner_fields})"))
        .withColumn("octant", expr("explode(sequence(0, 7))"))
        .withColumn("cell", expr(f"named_struct({cell_fields})"))
        .drop("corner", "octant")
    )


def _with_containing_cell(candidates: DataFrame, radius_km: float) -> DataFrame:
    ecef_df = candidates.withColumn(
        "near_point", to_ecef("near_latitude", "near_longitude")
    )
    return ecef_df.withColumn("cell", _cell("near_point", 2 * radius_km))


def _join_within_radius(
    probes: DataFrame, candidates: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    distance = distance_km("latitude", "longitude", "near_latitude", "near_longitude")
    return (
        probes.join(candidates, [*on, "cell"])
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
    )


def find_nearest_candidates(
    sites: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    count: int,
    on: Sequence[str],
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return site-candidate pairs within the radius, forming a superset of each site's `count` nearest neighbours.

    Candidates are located by near_latitude and near_longitude. Pairs match on the join keys `on` and include
    distance_km. Cells with more than `crowd` candidates are split into subcells, each summarised by its row count
    and bounding box. The farthest corner of a subcell with at least `count` rows gives an upper `bound` on the
    distance to a site's nearest neighbours. Subcells beyond it are pruned, so the number of pairs per site does not
    grow with density.
    """
    join_keys = [*on, "cell"]
    probes = _explode_candidate_cells(sites, radius_km).withColumn(
        "bound", lit(chord_km(radius_km))
    )
    candidates = _with_containing_cell(candidates, radius_km)
    pair_dfs = []
    for depth in range(1, _MAX_DEPTH + 1):
        dense_cells = (
            candidates.groupBy(*join_keys)
            .count()
            .filter(col("count") > crowd // min(depth, _SPLIT_FACTOR))
            .select(*join_keys)
        )
        if dense_cells.isEmpty():
            break
        pair_dfs.append(
            _join_within_radius(
                probes,
                candidates.join(dense_cells, join_keys, "left_anti"),
                radius_km,
                on,
            )
        )
        subcell = _cell("near_point", 2 * radius_km / _SPLIT_FACTOR**depth)
        candidates = materialize(
            candidates.join(dense_cells, join_keys).withColumn("part", subcell)
        )

        subcell_bound = when(col("size") >= count, _max_distance_to_box())
        upper_bound = least(
            "bound", F.min(subcell_bound).over(Window.partitionBy(*on, "site"))
        )
        intersections = probes.join(_bounding_boxes(candidates, *on), join_keys).filter(
            _min_distance_to_box() <= col("bound") + _MARGIN_KM
        )
        remaining_subcells = intersections.withColumn("bound", upper_bound).filter(
            _min_distance_to_box() <= col("bound") + _MARGIN_KM
        )
        probes = materialize(
            remaining_subcells.withColumn("cell", col("part")).select(*probes.columns)
        )
        candidates = (
            candidates.drop("cell")
            .withColumnRenamed("part", "cell")
            .join(probes.select(*join_keys).distinct(), join_keys)
        )
    pairs = reduce(
        DataFrame.unionByName,
        pair_dfs,
        _join_within_radius(probes, candidates, radius_km, on),
    )
    chord = sqrt(
        expr(" + ".join(f"pow(point.{axis} - near_point.{axis}, 2)" for axis in _AXES))
    )
    return pairs.filter(chord <= col("bound") + _MARGIN_KM).drop(
        "cell", "point", "near_point", "bound"
    )


@dataclass(frozen=True)
class Neighbourhoods:
    """The sites within a radius of each site, stored compactly as groups of sites.

    `links` has the columns site, group, tile and is_member. Rows where is_member is true assign a site to a group;
    the other rows mean that the whole group is within the site's radius. The groups within a site's radius are
    disjoint and together contain exactly the sites in that radius, including the site itself. All members of a group
    are within the radius of each other. Nearby groups usually share a `tile`.
    """

    links: DataFrame

    @property
    def members(self) -> DataFrame:
        return self.links.filter("is_member").select("site", "group")

    @property
    def reach(self) -> DataFrame:
        return self.links.filter("NOT is_member").select("site", "group")


def build_neighbourhoods(
    located_sensors: DataFrame, radius_km: float, crowd: int = DENSE_CELL_THRESHOLD
) -> Neighbourhoods:
    """Build the neighbourhood of every site. Outside dense cells, each site is its own group.

    Cells with more than `crowd` sites are split into subcells. A subcell entirely within a site's radius is linked
    to the site as one group, a subcell entirely outside is pruned, and only subcells on the boundary are refined.
    """
    sites = located_sensors.select("site", "latitude", "longitude").distinct()
    probes = _explode_candidate_cells(sites, radius_km)
    candidates = _with_containing_cell(
        sites.toDF("near_site", "near_latitude", "near_longitude"), radius_km
    )
    candidates = candidates.withColumn(
        "tile", xxhash64(_cell("near_point", 2 * radius_km * _CELLS_PER_TILE))
    )
    with ScratchFolder(located_sensors.sparkSession, "cells") as scratch:
        member_dfs = [candidates.select("near_site", "near_site", "tile")]
        neighbour_dfs = []
        for depth in range(1, _MAX_DEPTH + 1):
            dense_cells = (
                candidates.groupBy("cell")
                .count()
                .filter(col("count") > crowd)
                .select("cell")
            )
            if dense_cells.isEmpty():
                break
            dense_cells = scratch.store(dense_cells)
            sparse_candidates = candidates.join(dense_cells, "cell", "left_anti")
            neighbour_dfs.append(
                _join_within_radius(probes, sparse_candidates, radius_km).select(
                    "site", "near_site", "tile"
                )
            )

            candidates = candidates.join(dense_cells, "cell").withColumn(
                "part", _cell("near_point", 2 * radius_km / _SPLIT_FACTOR**depth)
            )
            group_id = concat_ws(":", lit(depth), "part.x", "part.y", "part.z")
            intersections = scratch.store(
                _join_intersecting_subcells(
                    probes,
                    scratch.store(_bounding_boxes(candidates, "tile")),
                    radius_km,
                )
            )
            member_dfs.append(candidates.select("near_site", group_id, "tile"))
            neighbour_dfs.append(
                intersections.filter("inside").select("site", group_id, "tile")
            )

            probes = intersections.filter("NOT inside").selectExpr(
                "site", "latitude", "longitude", "point", "part AS cell"
            )
            candidates = candidates.drop("cell").withColumnRenamed("part", "cell")
            candidates = scratch.store(
                candidates.join(probes.select("cell").distinct(), "cell")
            )
        neighbour_dfs.append(
            _join_within_radius(probes, candidates, radius_km).select(
                "site", "near_site", "tile"
            )
        )
        return Neighbourhoods(
            materialize(
                _build_links(member_dfs, is_member=True).union(
                    _build_links(neighbour_dfs, is_member=False)
                )
            )
        )


def _build_links(link_dfs: list[DataFrame], is_member: bool) -> DataFrame:
    return (
        reduce(DataFrame.union, link_dfs)
        .toDF("site", "group", "tile")
        .withColumn("is_member", lit(is_member))
    )


def _bounding_boxes(candidates: DataFrame, *extra_group_cols: str) -> DataFrame:
    bound_exprs = [
        expr(f"{agg_name}(near_point.{axis}) AS {agg_name}_{axis}")
        for axis in _AXES
        for agg_name in ("min", "max")
    ]
    return candidates.groupBy("cell", "part", *extra_group_cols).agg(
        *bound_exprs, F.count("*").alias("size")
    )


def _min_distance_to_box() -> Column:
    """Return the minimum Euclidean distance from the row's point to its bounding box."""
    squared_deltas = (
        f"pow(greatest(min_{axis} - point.{axis}, point.{axis} - max_{axis}, 0), 2)"
        for axis in _AXES
    )
    return sqrt(expr(" + ".join(squared_deltas)))


def _max_distance_to_box() -> Column:
    squared_deltas = (
        f"pow(greatest(point.{axis} - min_{axis}, max_{axis} - point.{axis}), 2)"
        for axis in _AXES
    )
    return sqrt(expr(" + ".join(squared_deltas)))


def _join_intersecting_subcells(
    probes: DataFrame, boxes: DataFrame, radius_km: float
) -> DataFrame:
    """Join each probe to the subcells of its cell that intersect its radius. `inside` flags fully contained ones."""
    chord = chord_km(radius_km)
    is_inside = (_max_distance_to_box() <= chord - _MARGIN_KM).alias("inside")
    return (
        probes.join(boxes, "cell")
        .filter(_min_distance_to_box() <= chord + _MARGIN_KM)
        .select("site", "latitude", "longitude", "point", "part", "tile", is_inside)
    )
