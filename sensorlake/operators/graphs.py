"""Iterative graph algorithms for paths of any length: connected components and origin tracing for spreading events.

Both iterate until convergence. Each iteration is checkpointed to shared storage, which keeps query plans short and
limits recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, struct, when

from sensorlake.functions.clock import MICROS_PER_SECOND
from sensorlake.operators import graph_tasks
from sensorlake.operators.counters import Counters
from sensorlake.operators.joins import join_null_safe
from sensorlake.operators.spatial import Neighbourhoods
from sensorlake.operators.tasks import bind_for_executors
from sensorlake.sources.scratch import IterationState, ScratchFolder

_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame,
    scratch: ScratchFolder | None = None,
    edge_count: int | None = None,
) -> DataFrame:
    """Map each `node` to the smallest node (`root`) in its component, given edges (node, neighbour, locality) with
    string or numeric node IDs. Roots themselves have no row. The result is stored under `scratch`, if given.

    Edges with the same locality are first collapsed within tasks. Components that span tasks are then merged by
    alternating large-star and small-star steps (Kiveris et al., 2014), with an iteration count logarithmic in the path
    length. If `edge_count` is given, partitions are coalesced to fill each task, which saves iterations.
    """
    state = IterationState(edges.sparkSession, "components", scratch)
    rebalanced = edges.hint("rebalance", "locality")
    if edge_count is not None:
        rebalanced = rebalanced.coalesce(edge_count // _EDGES_PER_TASK + 1)
    sorted_edges = rebalanced.sortWithinPartitions("locality").selectExpr(
        "node", "neighbour AS root"
    )
    stars = state.store(
        sorted_edges.mapInArrow(
            bind_for_executors(graph_tasks.collapse_to_stars), sorted_edges.schema
        )
    )
    while not _is_star_forest(stars):
        stars = state.store(_small_star(_large_star(stars)))
    return stars


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, points)")
    degrees = endpoints.groupBy("name").agg(
        bool_or("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points AND edges > 1").isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_null_safe(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_null_safe(edges, _min_root_per_node(edges), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def trace_origins(
    events: DataFrame, neighbourhoods: Neighbourhoods, max_gap_seconds: int
) -> DataFrame:
    """Find the earliest ancestor of each event (site, at in microseconds, name). Events must be unique by site and time.

    An event's successors are the events at neighbouring sites that occur strictly later, by at most `max_gap_seconds`.
    Returns site, at, origin_at, origin_name (ties go to the smallest name) and the minimum `hops` from the origin.

    In each iteration, only events whose origin has just improved propagate it: to their successors, and to all events
    that have them as origin. The latter (pointer jumping) doubles the distance covered, so long paths converge quickly.
    """
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    origin = struct("origin_at", "origin_name", "hops")
    state = IterationState(events.sparkSession, "origins")
    with ScratchFolder(events.sparkSession, "listening") as scratch:
        events = scratch.store(events)
        slots = events.join(neighbourhoods.members, "site").selectExpr(
            "group", f"explode({_time_slots_sql(max_gap_micros)}) AS slot"
        )
        reachable = events.join(neighbourhoods.reach, "site").withColumn(
            "slot", expr(f"{_time_slots_sql(max_gap_micros)}[0]")
        )
        targets = scratch.store(
            reachable.join(slots.distinct(), ["group", "slot"], "left_semi").drop(
                "name"
            )
        )
        origins = changed = events.selectExpr(
            "*", "at AS origin_at", "name AS origin_name", "0L AS hops"
        )
        while True:
            propagated = _propagate_origins(
                changed.join(neighbourhoods.members, "site"), targets, max_gap_micros
            )
            origin_updates = changed.filter("hops > 0").select(
                col("at").alias("origin_at"),
                col("name").alias("origin_name"),
                origin.alias("onward"),
            )
            inherited = origins.join(
                origin_updates, ["origin_at", "origin_name"]
            ).selectExpr(
                "site",
                "at",
                "onward.origin_at",
                "onward.origin_name",
                "onward.hops + hops AS hops",
            )
            candidates = origins.unionByName(
                propagated.unionByName(inherited), allowMissingColumns=True
            )
            improved = F.min(origin) < F.min(when(col("name").isNotNull(), origin))
            merged = candidates.groupBy("site", "at").agg(
                F.max("name").alias("name"),
                F.min(origin).alias("best"),
                improved.alias("improved"),
            )
            counters = Counters(improved=count_if("improved"))
            checkpoint = state.store(
                counters.watch(merged).select(
                    "site", "at", "name", "best.*", "improved"
                )
            )
            origins, changed = checkpoint.drop("improved"), checkpoint.filter(
                "improved"
            )
            if not counters.read()["improved"]:
                return origins.drop("name")


def _time_slots_sql(max_gap_micros: int) -> str:
    """Return SQL for an event's time slot and the next. Slots are `max_gap_micros` wide, so these hold all successors."""
    return f"transform(array(0, 1), later -> (at - pmod(at, {max_gap_micros})) div {max_gap_micros} + later)"


def _propagate_origins(
    sources: DataFrame, targets: DataFrame, max_gap_micros: int
) -> DataFrame:
    """For each target event and group, find the best origin among its predecessors in `sources`, adding one hop.

    Predecessors are the earlier sources in the same slot and those in the previous slot within `max_gap_micros`. Each
    case is a running minimum over the distinct timestamps of one group and slot, which avoids a pairwise join.
    """
    origin = struct("origin_at", "origin_name", expr("hops + 1 AS hops"))
    origins_by_time = sources.groupBy("group", "at").agg(F.min(origin).alias("origin"))
    source_rows = origins_by_time.selectExpr(
        "*", f"posexplode({_time_slots_sql(max_gap_micros)}) AS (side, slot)"
    ).selectExpr(
        "group",
        "slot",
        "side",
        f"if(side = 0, at + 1, -at - {max_gap_micros}) AS turn",
        "origin",
    )
    target_times = (
        targets.join(source_rows, ["group", "slot"], "left_semi")
        .select("group", "slot", "at")
        .distinct()
    )
    probe_rows = target_times.selectExpr(
        "*", "posexplode(array(at, -at)) AS (side, turn)"
    )
    best_origin = F.min("origin").over(
        Window.partitionBy("group", "slot", "side").orderBy("turn")
    )
    resolved = (
        source_rows.unionByName(probe_rows, allowMissingColumns=True)
        .select("group", "at", best_origin.alias("origin"))
        .dropna()
    )
    return targets.join(resolved, ["group", "at"]).select("site", "at", "origin.*")
