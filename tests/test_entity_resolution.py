"""Tests for landmark entity resolution against known ground truth. Names and misspellings are synthetic."""

import itertools
import random

import pytest

from fairweather.operators import (
    components,
    entity_resolution,
    joins,
    proximity,
    spelling,
)
from fairweather.operators.entity_resolution import resolve_landmarks
from fairweather.plans.activities import publish_landmarks
from fairweather.queries.places import landmark_entity_resolution
from fairweather.schemas import PLACE_SCHEMA
from fairweather.sources import tables
from fairweather.sources.inputs import read_input
from tests.helpers import group_by_label, collect_sorted_rows
from tests.made_up import make_df, place

TEN_METRES_IN_DEGREES = 0.00009


def test_merges_name_variants_but_not_distinct_neighbours(spark, warehouse):
    variants_by_landmark = {
        "tower": [
            "Arden Tower",
            "Arden Tower",
            "TOWER OF ÁRDEN",
            "Ardn Tower",
            "Arden Tower East Wing",
            "",
        ],
        "castle": ["Замок", "Замок Ruins"],
        "pier_12": ["Harbour Pier 12"],
        "pier_13": ["Harbour Pier 13"],
        "church": ["Church"],
        "saint_ann": ["Church of Saint Ann"],
        "saint_bede": ["Church of the Venerable Bede"],
        "bakery": [None, "", "?"],
        "fountain": [None],
        "dune": ["Old Dune", "OldDune"],
        "arena": ["ヌトマテア", "ヌドマテア", "ヌドマテ"],
        "mill": ["Mill"],
        "hill": ["Hill"],
    }
    places = [
        place(
            f"{landmark}/{i}",
            i * TEN_METRES_IN_DEGREES,
            180.0 * (-1) ** i,
            name,
            rate=i,
            kinds=f"{landmark},historic,sights",
        )
        for landmark, variants in variants_by_landmark.items()
        for i, name in enumerate(variants)
    ]
    places += [
        place("far_tower/0", 1.0, 180.0, "Arden Tower"),
        place("lost_tower/0", None, None, "Arden Tower"),
    ]
    publish_landmarks(warehouse, make_df(spark, PLACE_SCHEMA, places * 2))

    expected_clusters = group_by_label(
        (row["xid"], row["xid"].partition("/")[0]) for row in places
    )
    assert (
        group_by_label(collect_sorted_rows(warehouse.read(tables.LANDMARK_OBJECTS)))
        == expected_clusters
    )

    tower = warehouse.read(tables.LANDMARKS).filter("landmark_id = 'tower/0'").first()
    assert (tower.name, tower.rate, tower.categories, tower.object_count) == (
        "Arden Tower",
        5,
        "historic",
        6,
    )
    assert (tower.lat, abs(tower.lon)) == pytest.approx(
        (2.5 * TEN_METRES_IN_DEGREES, 180)
    )


def test_pairwise_precision_and_recall_are_high_in_dense_area(spark):
    rng = random.Random(11)
    places, ground_truth = [], []
    for landmark in range(600):
        stem = "".join(
            rng.choice("bdklmrst") + rng.choice("aeiou") for _ in range(4)
        ).title()
        kind = rng.choice(["Abbey", "Bridge", "Gallery", "Tower"])
        variants = [
            f"{kind} of {stem}",
            f"{stem} {kind} Annex",
            f"{stem[:3]}{stem[4:]} {kind}",
            f"The {stem} {kind}",
        ]
        lat = 50 + rng.uniform(0, 0.01)
        lon = 8 + rng.uniform(0, 0.01)
        short_name = "".join(
            rng.choices(
                rng.choice(["アケギヤヌフマドメズホテト", "бвгдежзиклмнопр"]), k=6
            )
        )
        names, max_offset = rng.choice(
            [
                *[([f"{stem} {kind}", *rng.sample(variants, rng.randrange(4))], 8)] * 3,
                ([short_name, short_name[1:], None], 5),
                ([None, ""], 5),
            ]
        )
        tags = f"sights,historic,kind_{rng.randrange(1000)}"
        for name in names:
            places.append(
                place(
                    f"N{len(places)}",
                    lat + rng.uniform(0, max_offset * TEN_METRES_IN_DEGREES),
                    lon,
                    name,
                    kinds=tags,
                )
            )
            ground_truth.append((places[-1]["xid"], landmark))

    def get_cluster_pairs(labelled_ids) -> set:
        return {
            pair
            for cluster in group_by_label(labelled_ids)
            for pair in itertools.combinations(sorted(cluster), 2)
        }

    predicted_pairs = get_cluster_pairs(
        collect_sorted_rows(
            resolve_landmarks(make_df(spark, PLACE_SCHEMA, places)), "xid", "component"
        )
    )
    true_pairs = get_cluster_pairs(ground_truth)
    assert len(predicted_pairs & true_pairs) >= 0.98 * max(
        len(predicted_pairs), len(true_pairs)
    )


def test_distant_places_do_not_affect_matching(spark):
    matching_pair = [
        place("a", 0, 0, "Arden Bakery", kinds="bakery"),
        place("b", 0, TEN_METRES_IN_DEGREES, kinds="bakery"),
    ]
    distant_places = [
        place(f"far{i}", 10 + i / 10, 10, kinds="bakery") for i in range(100)
    ]
    clusters = group_by_label(
        collect_sorted_rows(
            resolve_landmarks(
                make_df(spark, PLACE_SCHEMA, matching_pair + distant_places)
            ),
            "xid",
            "component",
        )
    )
    assert {"a", "b"} in clusters and len(clusters) == 101


def test_places_without_nearby_match_are_excluded_from_joins(spark, monkeypatch):
    join_input_counts = []

    def spy_on_join(join_fn):
        def wrapper(left, right, *args, **kwargs):
            join_input_counts.extend([left.count(), right.count()])
            return join_fn(left, right, *args, **kwargs)

        return wrapper

    for module in (components, entity_resolution, joins, proximity):
        monkeypatch.setattr(module, "lookup_join", spy_on_join(module.lookup_join))
    monkeypatch.setattr(
        entity_resolution, "nearest", spy_on_join(entity_resolution.nearest)
    )

    names = ["Arden Tower", "Ardn Tower", "Arden Tower East Wing", None]
    tower_places = [
        place(f"tower{i}", 5, 5 + i * TEN_METRES_IN_DEGREES, name, kinds="tower")
        for i, name in enumerate(names)
    ]
    isolated_places = [
        place(f"far{i}", 10 + i / 20, 10, f"Beacon {i} Tower", kinds="tower")
        for i in range(500)
    ]
    clusters = group_by_label(
        collect_sorted_rows(
            resolve_landmarks(
                make_df(spark, PLACE_SCHEMA, tower_places + isolated_places)
            ),
            "xid",
            "component",
        )
    )
    assert {row["xid"] for row in tower_places} in clusters and len(clusters) == 501
    assert max(join_input_counts) < 50


def test_bigram_signatures_are_shuffled_only_for_oversized_blocks(spark, monkeypatch):
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(60)]
    rows = [
        (name, 40.0 if i < 15 else 50.0, 8.0)
        for i, stem in enumerate(stems)
        for name in (stem, stem[1:])
    ]
    names_df = make_df(spark, "name string, lat double, lon double", rows)
    expected = sorted(
        (*pair, 1)
        for stem in stems
        for pair in itertools.permutations((stem, stem[1:]))
    )

    for max_whole_block, expect_shuffle in ((1000, False), (100, True), (0, True)):
        monkeypatch.setattr(spelling, "MAX_WHOLE_BLOCK", max_whole_block)
        matches_df = spelling.find_similar_names(
            names_df, names_df, 1, 50, names_per_block=10
        )
        assert (
            "hashpartitioning(signature"
            in matches_df._jdf.queryExecution().executedPlan().toString()
        ) == expect_shuffle
        assert collect_sorted_rows(matches_df) == expected


@pytest.mark.parametrize("inputs", ["odd_tables", "empty_tables"])
def test_every_place_belongs_to_exactly_one_landmark(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    landmarks = collect_sorted_rows(
        landmark_entity_resolution(spark, data_dir), "landmark_id", "object_count"
    )
    assert len(dict(landmarks)) == len(landmarks)
    assert (
        sum(count for _, count in landmarks)
        == read_input(spark, data_dir, "poi_places").distinct().count()
    )
