"""Exact k-nearest-neighbour join on geographic coordinates.

Origins and targets are joined on the cubes of a 3D grid. Skewed cubes that would produce too many pairs,
such as the centre of a large city, are subdivided. Each origin then uses the target count and bounding box
of each subcube to prune those that cannot contain one of its nearest neighbours. The work per origin
therefore depends on the number of neighbours requested, not on the local density.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from fairweather.execution import (
    materialize,
    materialize_with_metric,
    repartition_if_needed,
)
from fairweather.functions import geo
from fairweather.operators.joins import (
    BYTES_PER_VALUE,
    broadcast_if_small,
    choose_join_strategy,
    approx_semi_join,
    materialize_for_join,
    prefilter_by_keys,
    union_all,
)
from fairweather.operators.ranking import top_n_per_group

# A cube with more candidate pairs than this is considered skewed.
MAX_PAIRS_PER_CUBE = 200_000

# Subdividing costs several Spark jobs, so it stops once the divisible skewed cubes total at most this many pairs.
MAX_PAIRS_PER_LEVEL = 10_000_000

_SMALL_TARGET_COUNT = 32
_SUBDIVISIONS = 4
_MIN_CUBE_SIDE_M = 1e-4


def nearest(
    origins: DataFrame,
    targets: DataFrame,
    *,
    origin_key: Sequence[str],
    target_key: str,
    k: int = 1,
    radius_m: float = math.inf,
    on: Sequence[str] = (),
    pairs_per_cube: int = MAX_PAIRS_PER_CUBE,
    pairs_per_level: int = MAX_PAIRS_PER_LEVEL,
) -> DataFrame:
    """Join each origin to its ``k`` nearest targets within ``radius_m`` that match on the ``on`` columns.

    Both sides need ``lat`` and ``lon``; rows with invalid coordinates are dropped. Ties are broken by minimum
    ``target_key``. The result has the origin's other columns, all target columns, ``dist`` in metres and
    a 1-based ``position``. ``origins`` is read more than once, so materialize it if it is expensive.
    """
    search_radius_m, side_m = _grid_dimensions(radius_m)
    join_keys = [*on, "_cube"]
    probes = _with_position(origins).withColumn(
        "_cube", explode(geo.neighbor_cube_keys(search_radius_m, side_m))
    )
    probes = probes.withColumnsRenamed({"lat": "_origin_lat", "lon": "_origin_lon"})
    targets, strategy = materialize_for_join(targets)
    points = _with_position(targets).withColumn("_cube", geo.cube_key(side_m))

    pair_dfs = []
    same_cube = xxhash64(*join_keys) == col("_site")
    for level in itertools.count():
        skewed_cubes, divisible_pairs, indivisible_pairs = _find_skewed_cubes(
            probes, points, join_keys, k, pairs_per_cube
        )
        should_subdivide = (
            divisible_pairs > pairs_per_level and side_m > _MIN_CUBE_SIDE_M
        )
        probes = repartition_if_needed(probes, *origin_key)

        leaf_points = (
            points.join(skewed_cubes.filter("divisible"), same_cube, "left_anti")
            if should_subdivide
            else points
        )
        if strategy != "broadcast" and (
            indivisible_pairs or (divisible_pairs and not should_subdivide)
        ):
            # A shuffle would send all origins of a skewed cube to one task, so broadcast its targets if they fit.
            pair_dfs.append(
                _join_candidate_pairs(
                    probes,
                    broadcast_if_small(
                        leaf_points.join(skewed_cubes, same_cube, "left_semi")
                    ),
                    join_keys,
                )
            )
            leaf_points = points.join(skewed_cubes, same_cube, "left_anti")
        pair_dfs.append(
            _join_candidate_pairs(probes, leaf_points.hint(strategy), join_keys)
        )
        if not should_subdivide:
            break

        points = points.join(skewed_cubes.filter("divisible"), same_cube, "left_semi")
        if level == 0:
            # Subdividing cannot separate targets with identical coordinates, but only the first k can be selected.
            points = top_n_per_group(points, [*on, "lat", "lon"], [target_key], k).drop(
                "position"
            )
        side_m /= _SUBDIVISIONS
        subcube_points, strategy = materialize_for_join(
            points.withColumn("_part", geo.cube_key(side_m))
        )
        probes = materialize(
            _assign_probes_to_subcubes(
                probes, subcube_points, join_keys, origin_key, k, search_radius_m
            )
        )
        points = subcube_points.drop("_cube").withColumnRenamed("_part", "_cube")

    pairs_within_radius = union_all(pair_dfs).filter(col("dist") <= radius_m)
    return top_n_per_group(pairs_within_radius, origin_key, ["dist", target_key], k)


def prefilter_near_origins(
    targets: DataFrame, origins: DataFrame, radius_m: float
) -> DataFrame:
    """Cheaply drop targets beyond ``radius_m`` of a small set of origins. Some false positives remain."""
    search_radius_m, side_m = _grid_dimensions(radius_m)
    cubes = _with_position(origins).select(
        explode(geo.neighbor_cube_keys(search_radius_m, side_m))
    )
    return prefilter_by_keys(_with_position(targets), geo.cube_key(side_m), cubes).drop(
        *geo.CARTESIAN_COLUMNS
    )


def prefilter_within_radius(
    targets: DataFrame, origins: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Like ``prefilter_near_origins``, but for any number of materialized origins and also matching the ``on`` columns."""
    search_radius_m, side_m = _grid_dimensions(radius_m)
    probes = _with_position(origins).withColumn(
        "_cube", explode(geo.neighbor_cube_keys(search_radius_m, side_m))
    )
    cube_hashes = probes.select(xxhash64(*on, "_cube"))
    return approx_semi_join(
        _with_position(targets), xxhash64(*on, geo.cube_key(side_m)), cube_hashes
    ).drop(*geo.CARTESIAN_COLUMNS)


def _grid_dimensions(radius_m: float) -> tuple[float, float]:
    search_radius_m = geo.arc_to_chord_m(radius_m) + geo.DISTANCE_TOLERANCE_M
    return search_radius_m, min(2 * search_radius_m, geo.EARTH_RADIUS_M + 1)


def _with_position(df: DataFrame) -> DataFrame:
    return df.filter(geo.is_valid_coordinate()).withColumns(geo.to_cartesian())


def _find_skewed_cubes(
    probes: DataFrame,
    points: DataFrame,
    join_keys: list[str],
    k: int,
    pairs_per_cube: int,
) -> tuple[DataFrame, float, float]:
    """Return the skewed cubes, the total pair count of the ``divisible`` ones, and that of the rest.

    Cubes are identified by ``_site``, the hash of their join keys. A cube with few targets is not worth subdividing.
    """
    cube_hash = xxhash64(*join_keys).alias("_site")
    combined = probes.select(cube_hash, lit(False).alias("is_target")).union(
        points.select(cube_hash, lit(True))
    )
    target_count = count_if("is_target")
    origin_count = count_if(~col("is_target"))
    cube_stats = combined.groupBy("_site").agg(
        (target_count.cast("double") * origin_count).alias("pairs"),
        (target_count > max(_SMALL_TARGET_COUNT, 2 * k)).alias("divisible"),
    )
    skewed_cubes, (cube_count, divisible_pairs, indivisible_pairs) = (
        materialize_with_metric(
            cube_stats.filter(col("pairs") > pairs_per_cube),
            expr(
                "struct(count(*), sum(if(divisible, pairs, 0)), sum(if(divisible, 0, pairs)))"
            ),
        )
    )
    return (
        skewed_cubes.hint(choose_join_strategy(cube_count * BYTES_PER_VALUE)),
        divisible_pairs or 0,
        indivisible_pairs or 0,
    )


def _assign_probes_to_subcubes(
    probes: DataFrame,
    subcube_points: DataFrame,
    join_keys: list[str],
    origin_key: Sequence[str],
    k: int,
    search_radius_m: float,
) -> DataFrame:
    """Assign each probe to the subcubes that lie within the upper bound on its origin's k-th neighbour distance."""
    subcube_stats = subcube_points.groupBy(*join_keys, "_part").agg(
        count("*").alias("_targets"), *geo.bounding_box()
    )
    subcube_stats = broadcast_if_small(subcube_stats)
    max_distances = probes.join(subcube_stats, join_keys).select(
        *origin_key, "_targets", geo.max_bbox_distance_m().alias("_far")
    )
    if k > 1:
        cumulative_targets = F.sum("_targets").over(
            Window.partitionBy(*origin_key).orderBy("_far")
        )
        max_distances = max_distances.withColumn(
            "_far", when(cumulative_targets >= k, col("_far"))
        )
    bounds = max_distances.groupBy(*origin_key).agg(
        least(F.min("_far") + geo.DISTANCE_TOLERANCE_M, lit(search_radius_m)).alias(
            "_bound"
        )
    )

    bounded_probes = probes.join(bounds.hint("merge"), list(origin_key))
    candidates = bounded_probes.join(subcube_stats, join_keys).filter(
        geo.min_bbox_distance_m() <= col("_bound")
    )
    return candidates.withColumn("_cube", col("_part")).select(*probes.columns)


def _join_candidate_pairs(
    probes: DataFrame, points: DataFrame, join_keys: list[str]
) -> DataFrame:
    pairs = probes.drop(*geo.CARTESIAN_COLUMNS).join(
        points.drop(*geo.CARTESIAN_COLUMNS), join_keys
    )
    dist = geo.haversine_distance_m("_origin_lat", "_origin_lon", "lat", "lon")
    return pairs.withColumn("dist", dist).drop("_cube", "_origin_lat", "_origin_lon")
