"""Spatial clustering of cities into metropolitan areas and of places into sightseeing districts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
)

from fairweather.execution import materialize
from fairweather.functions.geo import grid_cell, is_valid_coordinate
from fairweather.operators.components import connected_components, with_component
from fairweather.operators.joins import lookup_join
from fairweather.operators.places import SEARCH_RADIUS_M
from fairweather.operators.proximity import cluster_by_proximity


def find_metro_areas(
    catalogue: DataFrame,
    min_population: int = 50_000,
    link_m: float = 2 * SEARCH_RADIUS_M,
) -> DataFrame:
    """Cluster large cities with overlapping search circles into metro areas, each identified by its most populous city."""
    cities = catalogue.filter(
        (col("population") >= min_population) & is_valid_coordinate("lat", "lng")
    )
    points = cities.select(
        "city_id", "population", "lat", col("lng").alias("lon"), lit("").alias("label")
    )
    clustered = cluster_by_proximity(points, link_m)
    areas = clustered.groupBy("component").agg(
        min_by("city_id", struct(-col("population"), "city_id")).alias("metro_id"),
        count("*").alias("metro_cities"),
        F.sum("population").alias("metro_population"),
    )
    return lookup_join(
        clustered.select("component", "city_id"), areas, ["component"]
    ).drop("component")


def find_sightseeing_districts(
    places: DataFrame, decimals: int = 2, min_points: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_points`` places each into districts. Longitudes do not wrap."""
    cells_per_degree = 10**decimals
    # Cell ids are row-major. Rows are padded beyond 360 degrees so that edge cells are not adjacent across the wrap.
    row_width = 360 * cells_per_degree + 3
    row, column = (
        F.round(value * cells_per_degree).cast("bigint")
        for value in grid_cell(decimals=decimals).values()
    )
    cell = (row * row_width + column).alias("cell")

    points = places.filter(is_valid_coordinate()).select("xid", "rate", cell).distinct()
    cells = points.groupBy("cell").agg(
        F.min("xid").alias("xid"),
        count("*").alias("points"),
        F.sum("rate").alias("rate_sum"),
        count("rate").alias("rated"),
    )
    dense_cells = materialize(cells.filter(col("points") >= min_points))

    forward_neighbours = array(
        *[
            col("cell") + offset
            for offset in (1, row_width - 1, row_width, row_width + 1)
        ]
    )
    edges = dense_cells.select(
        col("cell").alias("src"), explode(forward_neighbours).alias("dst")
    ).join(dense_cells.select(col("cell").alias("dst")), "dst", "left_semi")
    districts = with_component(
        dense_cells, "cell", connected_components(edges)
    ).groupBy("component")
    return districts.agg(
        F.min("xid").alias("district_id"),
        count("*").alias("cell_count"),
        F.sum("points").alias("poi_count"),
        try_divide(F.sum("rate_sum"), F.sum("rated")).alias("avg_rate"),
    ).drop("component")
