"""Tests for deduplicating and categorising GeoJSON features from attraction searches."""

import itertools
import random

import pytest

from fairweather.operators import activity_documents, attractions, overlap, star
from fairweather.schemas import CITY_SCHEMA, DOCUMENT_SCHEMA
from tests.helpers import assert_same_frames, collect_sorted_rows
from tests.made_up import make_activity_file, city, make_feature, make_df

FEATURES = [
    make_feature(
        "N1", "Old Fort", 7, 100, 35.6881, 139.7541, "historic, architecture,castles"
    ),
    make_feature("N2", "Old Fort Keep", 3, 110, 35.6883, 139.7543, "historic"),
    make_feature("N3", "Old Fort", 5, 900, 35.7001, 139.7601, "historic"),
    make_feature("N4", "Tea House", 2, 905, 35.7002, 139.7602, "cultural"),
    make_feature("N5", "", 3, 300, 35.6904, 139.7700, "natural,natural"),
    make_feature("N6", None, 3, 400, 35.7200, 139.7800, "natural"),
    make_feature("N7", "Inn", 2, 310, 35.6906, 139.7700, "accommodations"),
]


@pytest.fixture
def features(spark):
    documents_df = make_df(
        spark, DOCUMENT_SCHEMA, [make_activity_file("arden", FEATURES + FEATURES[:1])]
    )
    return activity_documents.flatten_features(documents_df)


def test_deduplicates_by_location_before_name(features):
    deduplicated_df = attractions.deduplicate(features)
    assert collect_sorted_rows(deduplicated_df, "id", "lat") == [
        ("N1", 35.6881),
        ("N5", 35.6904),
        ("N7", 35.6906),
    ]


def test_deduplication_is_idempotent_and_independent_of_partitioning(features):
    deduplicated_df = attractions.deduplicate(features)
    assert_same_frames(attractions.deduplicate(deduplicated_df), deduplicated_df)
    assert_same_frames(
        attractions.deduplicate(features.repartition(5)), deduplicated_df
    )


def test_audit_reports_winner_id_even_if_winner_is_dropped_later(features):
    assert collect_sorted_rows(
        attractions.audit_deduplication(features), "id", "outcome", "winner_id"
    ) == [
        ("N1", "kept", None),
        ("N1", "same_location", "N1"),
        ("N2", "same_location", "N1"),
        ("N3", "same_name", "N1"),
        ("N4", "same_location", "N3"),
        ("N5", "kept", None),
        ("N6", "same_name", "N5"),
        ("N7", "kept", None),
    ]


def test_duplicate_tag_explodes_to_two_rows_but_counts_once(features):
    deduplicated_df = attractions.deduplicate(features)
    assert collect_sorted_rows(
        attractions.explode_by_category(deduplicated_df), "kind"
    ) == [("architecture",), ("historic",), *[("natural",)] * 2]
    assert (
        collect_sorted_rows(
            attractions.count_by_category(deduplicated_df), "attraction_count"
        )
        == [(1,)] * 3
    )
    pivoted_df = attractions.pivot_category_counts(deduplicated_df)
    assert collect_sorted_rows(
        pivoted_df, "attraction_count", "natural", "sport", "uncategorised"
    ) == [(3, 1, 0, 1)]


def test_city_overlap_matches_brute_force_when_large_groups_are_sliced(spark):
    rng = random.Random(1)
    ids_by_city = {
        f"city_{i:02}": {"everywhere", *map(str, rng.choices(range(60), k=6))}
        for i in range(30)
    }
    rows = [
        (name, xid) for name, ids in ids_by_city.items() for xid in (*ids, *ids, None)
    ]
    expected = [
        (
            a,
            b,
            len(ids_by_city[a] & ids_by_city[b]),
            len(ids_by_city[a] & ids_by_city[b]) / len(ids_by_city[a] | ids_by_city[b]),
        )
        for a, b in itertools.combinations(ids_by_city, 2)
    ]
    assert (
        collect_sorted_rows(
            overlap.compute_city_overlap(
                make_df(spark, "city string, id string", rows), cities_per_slice=4
            )
        )
        == expected
    )


def test_duplicate_city_slugs_do_not_fan_out_fact_rows(spark):
    cities_df = make_df(
        spark,
        CITY_SCHEMA,
        [city(1, "New Arden", None), city(2, "NEW ARDEN", 5), city(3, "new_arden", 5)],
    )
    facts_df = make_df(spark, "city string", [("new_arden",), ("New Arden",)])
    assert collect_sorted_rows(
        star.join_city_dimension(facts_df, cities_df, ("city_name",))
    ) == [("new_arden", "NEW ARDEN")]
