"""Distance-based clustering of points without enumerating all point pairs.

The grid is fine enough that all points in a cube are within the radius of each other. Points with the same cube
and label therefore collapse into one graph node, and the problem reduces to finding which nearby nodes have any
pair of points within the radius (Gan and Tao, "DBSCAN revisited", 2015).
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    xxhash64,
)

from fairweather.execution import materialize, materialize_with_metric
from fairweather.functions import geo
from fairweather.operators.components import connected_components, with_sparse_component
from fairweather.operators.joins import approx_semi_join, lookup_join
from fairweather.operators.nearest import nearest

# Side length, in cubes, of the blocks that join points to nodes. A power of two keeps both grids aligned.
_CUBES_PER_BLOCK = 16


def _with_identity_relation(points: DataFrame) -> DataFrame:
    return points.withColumn("related", col("label"))


def cluster_by_proximity(
    points: DataFrame,
    radius_m: float,
    expand_labels: Callable[[DataFrame], DataFrame] = _with_identity_relation,
) -> DataFrame:
    """Add a ``component`` column to points with valid ``lat`` and ``lon`` and a non-null string ``label``.

    Two points are connected if they are at most ``radius_m`` apart and the label of one is related to that
    of the other. ``expand_labels`` must return one row per input row and ``related`` label, including the
    row's own label. The points and their labels are read several times, so materialize expensive inputs.
    """
    side_m = (geo.arc_to_chord_m(radius_m) - geo.DISTANCE_TOLERANCE_M) / math.sqrt(3)
    node_id = concat_ws(":", *geo.cube_index(side_m), "label")
    indexed = points.withColumns(geo.to_cartesian()).withColumn("node", node_id)
    edges = _build_edges(
        indexed.select("node", "label", "lat", "lon", *geo.CARTESIAN_COLUMNS),
        radius_m,
        side_m,
        expand_labels,
    )
    return with_sparse_component(
        indexed.drop(*geo.CARTESIAN_COLUMNS), "node", connected_components(edges)
    ).drop("node")


def mark_isolated(
    points: DataFrame, radius_m: float, kind: Column, width_in_radii: int
) -> DataFrame:
    """Add an ``isolated`` flag that is true only if no other point of the same ``kind`` is within ``radius_m``.

    This prefilter needs only a count per grid cube and lets most points in sparse data skip the edge search.
    Wider cubes are cheaper but miss more isolated points. Points with a null kind or invalid coordinates are isolated.
    """
    search_radius_m = geo.arc_to_chord_m(radius_m) + geo.DISTANCE_TOLERANCE_M
    side_m = search_radius_m * width_in_radii
    is_eligible = geo.is_valid_coordinate() & kind.isNotNull()
    projected = points.withColumns(geo.to_cartesian())

    probes = projected.filter(is_eligible).withColumn(
        "_cube", explode(geo.neighbor_cube_keys(search_radius_m, side_m))
    )
    shared_keys = (
        probes.groupBy(xxhash64("_cube", kind).alias("_site"))
        .count()
        .filter("count > 1")
    )
    joined = lookup_join(
        projected.withColumn("_site", xxhash64(geo.cube_key(side_m), kind)),
        shared_keys,
        ["_site"],
        "left",
    )
    return joined.select(
        *points.columns, (~is_eligible | col("count").isNull()).alias("isolated")
    )


def _build_edges(
    points: DataFrame,
    radius_m: float,
    side_m: float,
    expand_labels: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (src, dst) edges between nodes that contain a connected pair of points."""
    search_radius_m = geo.arc_to_chord_m(radius_m) + geo.DISTANCE_TOLERANCE_M
    block_m = side_m * _CUBES_PER_BLOCK
    probes = expand_labels(points).withColumn(
        "block", explode(geo.neighbor_cube_keys(search_radius_m, block_m))
    )

    # A site is a (label, block) key. Most are probed only by the one point they contain, so prune them before the join.
    probe_key = xxhash64("related", "block")
    point_key = xxhash64("label", geo.cube_key(block_m))
    is_shared = (count("*") > 1) & bool_or(probe_key == point_key)
    shared_keys = materialize(
        probes.groupBy(probe_key.alias("site"))
        .agg(is_shared.alias("shared"))
        .filter("shared")
    )
    probes = approx_semi_join(probes, probe_key, shared_keys.select("site"))
    node_points = approx_semi_join(points, point_key, shared_keys.select("site"))
    nodes = node_points.groupBy(
        col("node").alias("dst"),
        col("label").alias("related"),
        geo.cube_key(block_m).alias("block"),
    ).agg(
        *geo.bounding_box(),
        first("lat").alias("sample_lat"),
        first("lon").alias("sample_lon")
    )

    # Nodes with the same label match in both directions, so keep only one.
    is_canonical = (col("label") != col("related")) | (col("node") < col("dst"))
    joined = lookup_join(probes, nodes.hint("merge"), ["related", "block"])
    candidates = joined.filter(
        is_canonical & (geo.min_bbox_distance_m() <= search_radius_m)
    )
    is_confirmed = (
        geo.haversine_distance_m("lat", "lon", "sample_lat", "sample_lon") <= radius_m
    )
    candidates, unconfirmed_count = materialize_with_metric(
        candidates.select(
            col("node").alias("src"), "dst", "lat", "lon", is_confirmed.alias("proven")
        ),
        count_if(~col("proven")),
    )
    edges = candidates.filter("proven").select("src", "dst").distinct()
    if not unconfirmed_count:
        return edges

    # These points are in range of a node's bounding box but not its sample point, so check the node's nearest point.
    unconfirmed = lookup_join(
        candidates.filter(~col("proven")), edges, ["src", "dst"], "left_anti"
    )
    unconfirmed = materialize(unconfirmed.distinct())
    target_points = approx_semi_join(points, col("node"), unconfirmed.select("dst"))
    nearest_matches = nearest(
        unconfirmed.withColumn("spot", array("lat", "lon")),
        target_points.select(col("node").alias("dst"), "lat", "lon"),
        origin_key=["src", "dst", "spot"],
        target_key="dst",
        radius_m=radius_m,
        on=["dst"],
    )
    return edges.union(nearest_matches.select("src", "dst").distinct())
