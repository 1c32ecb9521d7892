"""Geospatial expressions on a spherical Earth model.

Spatial joins use the cubes of a 3D grid as join keys. A chord is never longer than its arc, so the
cubes around a point contain all of its neighbours, including at the poles and the antimeridian.
"""

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    atan2,
    avg,
    col,
    cos,
    degrees,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    xxhash64,
)

from fairweather.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_008.8

# Well above the floating-point error of a position and well below any meaningful distance.
DISTANCE_TOLERANCE_M = 1e-6

# Temporary columns that hold Earth-centred Cartesian coordinates in metres.
CARTESIAN_COLUMNS = ("_x", "_y", "_z")


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether latitude and longitude are within range. Null inputs yield false."""
    return ((F.abs(lat) <= 90) & (F.abs(lon) <= 180)).eqNullSafe(True)


def haversine_distance_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance in metres."""
    sin_half_dlat = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlon = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    # For antipodal points, rounding error can push the haversine just above 1.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def grid_cell(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon", decimals: int = 3
) -> dict[str, Column]:
    """Return the ``cell_lat`` and ``cell_lon`` columns: the coordinates rounded half away from zero."""
    return {"cell_lat": F.round(lat, decimals), "cell_lon": F.round(lon, decimals)}


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def to_cartesian(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Convert latitude and longitude to the ``CARTESIAN_COLUMNS`` required by the functions below."""
    lat, lon = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return dict(
        zip(
            CARTESIAN_COLUMNS,
            (xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_M * sin(lat)),
        )
    )


def centroid() -> list[Column]:
    """Return aggregate expressions for the centroid's ``lat`` and ``lon``. Handles the antimeridian correctly."""
    x, y, z = (avg(axis) for axis in CARTESIAN_COLUMNS)
    return [
        degrees(atan2(z, hypot(x, y))).alias("lat"),
        degrees(atan2(y, x)).alias("lon"),
    ]


def cube_index(cube_size_m: float) -> list[Column]:
    """Return the grid coordinates of the cube containing the point."""
    return [floor(col(axis) / cube_size_m) for axis in CARTESIAN_COLUMNS]


def cube_key(cube_size_m: float) -> Column:
    """Return a join key for the cube containing the point."""
    return xxhash64(*cube_index(cube_size_m))


def neighbor_cube_keys(radius_m: float, cube_size_m: float) -> Column:
    """Return the join keys of up to eight cubes that may contain a neighbour within ``radius_m`` of the point."""
    if cube_size_m < 2 * radius_m and cube_size_m <= EARTH_RADIUS_M:
        raise ValueError("A cube must be at least twice as wide as the reach.")
    min_coord = lit(-EARTH_RADIUS_M)
    max_coord = lit(EARTH_RADIUS_M)
    index_bounds = [
        (
            floor(greatest(axis - radius_m, min_coord) / cube_size_m),
            floor(least(axis + radius_m, max_coord) / cube_size_m),
        )
        for axis in map(col, CARTESIAN_COLUMNS)
    ]
    return array_distinct(
        array(*[xxhash64(*corner) for corner in itertools.product(*index_bounds)])
    )


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the min and max of each axis, required by the two functions below."""
    return [
        agg_fn(axis).alias(axis + suffix)
        for axis in CARTESIAN_COLUMNS
        for suffix, agg_fn in (("_low", F.min), ("_high", F.max))
    ]


def min_bbox_distance_m() -> Column:
    """Return a lower bound on the distance from the row's point to any point in its bounding box."""
    return _euclidean_norm(
        f"greatest({axis}_low - {axis}, {axis} - {axis}_high, 0d)"
        for axis in CARTESIAN_COLUMNS
    )


def max_bbox_distance_m() -> Column:
    """Return an upper bound on the distance from the row's point to any point in its bounding box."""
    return _euclidean_norm(
        f"greatest({axis} - {axis}_low, {axis}_high - {axis})"
        for axis in CARTESIAN_COLUMNS
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return sqrt(expr(" + ".join(f"pow({component}, 2)" for component in components)))
