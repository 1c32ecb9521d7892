"""Test the spatial operators against brute force, with thresholds low enough to exercise every partitioning strategy."""

import itertools
import math
import random
import string

import pytest
from pyspark.sql.functions import col, levenshtein, lit

from fairweather.operators import joins
from fairweather.operators.components import connected_components
from fairweather.operators.nearest import nearest
from fairweather.operators.proximity import cluster_by_proximity
from fairweather.operators.spelling import find_similar_names
from tests.helpers import (
    group_by_label,
    find_connected_components,
    haversine_metres,
    collect_sorted_rows,
)
from tests.made_up import make_df

# Edge cases: the antimeridian, both poles, and a grid corner.
CENTRES = ((10.0, 180.0), (89.999, 0.0), (-90.0, 0.0), (0.0, 0.0))


def make_random_points(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate random (lat, lon) points around CENTRES, with offsets ranging from zero to tens of degrees."""
    points = []
    for _ in range(count):
        (lat, lon), stddev = rng.choice(CENTRES), rng.choice(
            [0, 0.001, 0.003, 0.05, 30]
        )
        lat = max(-90.0, min(90.0, lat + rng.gauss(0, stddev)))
        points.append(
            (
                lat,
                (
                    (lon + rng.gauss(0, stddev) + 180) % 360 - 180
                    if abs(lat) < 90
                    else 0.0
                ),
            )
        )
    return points


@pytest.mark.parametrize(
    ("broadcast_limit", "pairs_per_level"),
    [(joins.MAX_BROADCAST_BYTES, 0), (0, 0), (0, 100_000)],
)
@pytest.mark.parametrize(
    ("k", "radius_m", "on"), [(1, math.inf, []), (7, 3000, []), (2, 400_000, ["side"])]
)
def test_nearest_matches_brute_force(
    spark, monkeypatch, broadcast_limit, pairs_per_level, k, radius_m, on
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(k)
    origins, targets = (
        [(i, i % 2, *point) for i, point in enumerate(make_random_points(rng, n))]
        for n in (300, 900)
    )
    invalid_points = [(-1, 0, None, 0.0), (-2, 0, 91.0, 0.0)]

    actual_df = nearest(
        make_df(
            spark,
            "origin int, side int, lat double, lon double",
            origins + invalid_points,
        ),
        make_df(
            spark,
            f"target int, {'side' if on else 'other'} int, lat double, lon double",
            targets + invalid_points,
        ),
        origin_key=["origin"],
        target_key="target",
        k=k,
        radius_m=radius_m,
        on=on,
        pairs_per_cube=1000,
        pairs_per_level=pairs_per_level,
    )

    expected = []
    for origin, origin_side, *origin_coords in origins:
        candidates = [
            (haversine_metres(*origin_coords, *target_coords), target)
            for target, target_side, *target_coords in targets
            if not on or target_side == origin_side
        ]
        neighbours = sorted(
            candidate for candidate in candidates if candidate[0] <= radius_m
        )[:k]
        expected += [
            (origin, position, target)
            for position, (_, target) in enumerate(neighbours, 1)
        ]
    assert collect_sorted_rows(actual_df, "origin", "position", "target") == expected


def test_proximity_clusters_match_brute_force(spark):
    rng = random.Random(3)
    points = [
        (i, rng.choice("ab"), *point)
        for i, point in enumerate(make_random_points(rng, 900))
    ]
    pairs = itertools.combinations(points, 2)
    edges = [
        (a[0], b[0])
        for a, b in pairs
        if a[1] == b[1] and haversine_metres(*a[2:], *b[2:]) <= 70
    ]

    clustered_df = cluster_by_proximity(
        make_df(spark, "id int, label string, lat double, lon double", points), 70
    )
    assert group_by_label(
        collect_sorted_rows(clustered_df, "id", "component")
    ) == find_connected_components(range(len(points)), edges)


def test_connected_components_handle_long_chain_and_hub_across_partitions(spark):
    rng = random.Random(5)
    chain = list(itertools.pairwise(rng.sample(range(1000), 1000)))
    hub = [(1000, leaf) for leaf in range(1001, 1600)]
    sparse = [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    edges = chain + hub + sparse + sparse[:20] + [(3000, 3000)]

    components_df = connected_components(
        make_df(spark, "src bigint, dst bigint", edges), edges_per_task=300
    )
    assert group_by_label(
        collect_sorted_rows(components_df)
    ) == find_connected_components(itertools.chain(*edges), edges)

    min_labels_df = connected_components(
        make_df(spark, "src bigint, dst bigint", edges),
        edges_per_task=300,
        by_smallest=True,
    )
    assert dict(collect_sorted_rows(min_labels_df)) == {
        node: min(group)
        for group in group_by_label(collect_sorted_rows(components_df))
        for node in group
    }


@pytest.mark.parametrize(
    ("max_edits", "names_per_block"), [(1, 12), (2, 12), (3, 12), (3, 1000)]
)
def test_similar_names_match_brute_force(spark, max_edits, names_per_block):
    rng = random.Random(max_edits)

    def make_random_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    def apply_random_edits(name: str) -> str:
        for _ in range(max_edits):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + make_random_string(string.ascii_uppercase, 1)
                + name[index + rng.randint(0, 1) :]
            )
        return name

    templates = ["{}", "church of {}", "{} hall"] * 40
    names = [
        template.format(make_random_string(*spec))
        for template in templates
        for spec in [("aé🏰 ", 5), (string.ascii_lowercase, 20)]
    ]
    names = {*names, *map(apply_random_edits, names * 2)}
    names_df = make_df(
        spark,
        "name string, lat double, lon double",
        [(name, 0.0, 180.0) for name in names],
    )

    all_pairs_df = names_df.select("name").crossJoin(
        names_df.select(col("name").alias("similar_name"))
    )
    expected_df = all_pairs_df.withColumn("edits", levenshtein("name", "similar_name"))
    actual_df = find_similar_names(
        names_df,
        names_df.withColumn("lon", lit(-179.9999)),
        max_edits,
        50,
        names_per_block,
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.filter(col("edits").between(1, max_edits))
    )
