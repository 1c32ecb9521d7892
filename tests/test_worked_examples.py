"""Test queries on a small synthetic dataset against hand-computed expected results."""

from datetime import date

import pytest
from pytest import approx

from fairweather.operators import attractions
from fairweather.operators.ranking import top_n_rows
from fairweather.queries import (
    activities,
    cities,
    climate,
    places,
    quality,
    star,
    weather,
)
from fairweather.queries.common import read_features
from tests.helpers import collect_sorted_rows
from tests.made_up import (
    make_activity_file,
    parse_timestamp,
    city,
    make_document,
    make_feature,
    make_gazetteer_place,
    hour,
    place,
    make_weather_body,
    make_weather_file,
    write_inputs,
)
from tests.odd_inputs import CSV_HEADER

METRES_PER_DEGREE = 111_195.08


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    def make_catalogue_file(name: str, landed_at: str, *records: str) -> dict:
        return make_document(name, "\n".join([CSV_HEADER, *records]), landed_at)

    noon_reading = ("2026-03-01T12:00", 50, 0, 0, 0)
    next_noon_reading = ("2026-03-02T12:00", 60, 0, 0, 0)
    features = [
        make_feature(f"N{n}", f"Fort {n}", rate, 10 * n, n, n, "historic")
        for n, rate in enumerate([3, 7, 7])
    ]
    tables = {
        "city_catalogue": [
            city(1, "Arden", 300, 0, 0),
            city(2, "Bede", 100, 10, 10),
            city(3, "ARDEN", 5, 1, 0, country="Other"),
            city(4, "Corvo", 7, 20, 20),
            city(5, "Corvo", None, 30, 30),
        ],
        "catalogue_files": [
            make_catalogue_file(
                "a.csv", "2026-01-01T08:00", "9,Dun,,,,,,1", "9,Dun,,,,,,2"
            ),
            make_catalogue_file(
                "b.csv", "2026-01-02T08:00", "9,Dun,,,,,,2", "1,New Arden,,,,,,300"
            ),
            make_catalogue_file("c.csv", "2026-01-03T08:00", "9,Dun,,,,,,2"),
            make_catalogue_file("d.csv", "2026-01-03T09:00", "9,Dun,,,,,,200"),
        ],
        "gazetteer": [
            make_gazetteer_place(10, "arden", None, 0, 0),
            make_gazetteer_place(12, "Arden", 50, 2, 0),
            make_gazetteer_place(11, "ARDEN", 50, 1, 0, country="Far"),
            make_gazetteer_place(20, "Córvo", 1, 20.05, 20),
            make_gazetteer_place(21, "Carve", 9, 20, 20),
        ],
        "weather_hourly": [
            hour("2025-03-01T10:00", 10, 1, 2, 3600),
            hour("2025-03-01T13:00", 20, 3, 4, 1800),
            hour("2025-03-02T12:00", 24),
            hour("2026-03-01T12:00", 5, 9, loaded="2026-05-01"),
            *[hour("2026-03-01T12:00", 27, 0.25, file="b", loaded="2026-04-01")] * 2,
            hour("2026-04-01T12:00", 70, 0, file="b"),
            hour("2026-03-01T12:00", 2, 0.5, city="bede"),
        ],
        "weather_files": [
            make_weather_file(
                "arden",
                "a",
                make_weather_body(
                    noon_reading,
                    next_noon_reading,
                    hourly_units={"temperature_2m": "°F"},
                ),
            ),
            make_weather_file(
                "arden",
                "b",
                make_weather_body(
                    noon_reading, hourly_units={"temperature_2m": "°C", "uv_index": ""}
                ),
            ),
            make_weather_file("atlantis", "a", make_weather_body(noon_reading)),
            make_weather_file("bede", "a", '{"reason": "busy", "error": true}'),
            make_weather_file("bede", "b", '{"hourly_units": {"rain": "inch"}'),
        ],
        "activity_files": [
            make_activity_file("arden", features),
            make_activity_file("bede", []),
        ],
        "poi_places": [
            *[place(f"A{n}", 0.005, 0, rate=n, kinds="keep, fort") for n in range(3)]
            * 2,
            *[
                place(f"B{n}", 0.02, 0.01, rate=None, kinds="fort" if n else "lake")
                for n in range(3)
            ],
            *[place(f"C{n}", 0.03, 0.02) for n in range(2)],
        ],
        "poi_kinds": [
            dict(kind=kind, parent_kind=parent)
            for kind, parent in dict(
                historic=None, fort="historic", keep="fort", sport=None
            ).items()
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("worked"), tables)


def key(slug: str, label: str, source: str = "weather") -> str:
    return f"bronze/{source}/{slug}/{slug}_{label}.json"


NOON = "2026-03-01T12:00"
NEXT_NOON = "2026-03-02T12:00"

EXPECTED = {
    cities.geocode_cities: [
        (1, "Arden", "arden", 11, "ARDEN", 1, 0, "Far", "VD"),
        (3, "ARDEN", "arden", 11, "ARDEN", 1, 0, "Far", "VD"),
    ],
    cities.unresolved_city_names: [("Bede", "bede", 1, 100), ("Corvo", "corvo", 2, 7)],
    cities.geocode_fallback_match: [
        (4, "Corvo", 20, "Córvo", 1, approx(METRES_PER_DEGREE / 20))
    ],
    cities.geocode_drift: [(1, "Arden", 11, approx(METRES_PER_DEGREE), 10, 0)],
    climate.weather_monthly_typical: [
        ("arden", "Far", "VD", "03_2025", 3, 0.75, 19.5, 22, 17, 2, 4),
        ("arden", "Far", "VD", "03_2026", 3, 0, 27, 27, 27, 0.5, None),
        ("arden", "Far", "VD", "04_2026", 4, 0, 70, 70, 70, 0, None),
    ],
    climate.monthly_weather_anomalies: [
        ("arden", "03_2025", 19.5, 2, -2.5, 0.5, None, None),
        ("arden", "03_2026", 27, 0.5, 5, -1, 7.5, -1.5),
        ("arden", "04_2026", 70, 0, 0, 0, None, None),
        ("bede", "03_2026", 2, 0.5, 0, 0, None, None),
    ],
    climate.hour_of_day_profile: [
        ("arden", 3, 10, 1, 10, 2, 3600, 1),
        ("arden", 3, 12, 3, 26, None, None, 1),
        ("arden", 3, 13, 1, 20, 4, 1800, 1),
        ("arden", 4, 12, 1, 70, None, None, 0),
        ("bede", 3, 12, 1, 2, None, None, 1),
    ],
    weather.weather_units_load: [
        ("temperature_2m", "°C"),
        ("temperature_2m", "°F"),
        ("uv_index", None),
    ],
    quality.load_time_coverage: [
        (
            "arden",
            "a",
            4,
            4,
            parse_timestamp("2025-03-01T10:00"),
            parse_timestamp(NOON),
            365 * 24 + 3 - 4,
            0,
            1,
            2,
            2,
        ),
        (
            "arden",
            "b",
            3,
            2,
            parse_timestamp(NOON),
            parse_timestamp("2026-04-01T12:00"),
            31 * 24 - 1,
            0,
            0,
            3,
            3,
        ),
        (
            "bede",
            "a",
            1,
            1,
            parse_timestamp(NOON),
            parse_timestamp(NOON),
            0,
            0,
            0,
            1,
            1,
        ),
    ],
    quality.load_overlap_conflicts: [("arden", date(2026, 3, 1), 2, "b", "a", 22, 8.5)],
    quality.weather_document_summary: [
        (
            key("arden", "a"),
            "hourly,hourly_units,latitude,longitude",
            1.5,
            2.5,
            "°F",
            2,
            NOON,
            NEXT_NOON,
        ),
        (
            key("arden", "b"),
            "hourly,hourly_units,latitude,longitude",
            1.5,
            2.5,
            "°C",
            1,
            NOON,
            NOON,
        ),
        (
            key("atlantis", "a"),
            "hourly,latitude,longitude",
            1.5,
            2.5,
            None,
            1,
            NOON,
            NOON,
        ),
        (key("bede", "a"), "error,reason", *[None] * 6),
    ],
    quality.activity_document_summary: [
        (
            key("arden", "activities", "activities"),
            "arden",
            "features,type",
            3,
            False,
            "N0",
            "Fort 0",
            3,
        ),
        (
            key("bede", "activities", "activities"),
            "bede",
            "features,type",
            0,
            False,
            None,
            None,
            None,
        ),
    ],
    quality.impossible_value_impact: [
        ("arden", "04_2026", f"{statistic}_temperature_celsius", 70, None)
        for statistic in ("avg", "max", "min")
    ],
    quality.weather_unit_conflicts: [
        (key("arden", "a"), "arden", "temperature_2m", "°F", "°C", 1)
    ],
    activities.top_activity_rows: [
        (
            position,
            f"N{n}",
            "arden",
            f"Fort {n}",
            "Feature",
            10 * n,
            rate,
            "historic",
            n,
            n,
        )
        for position, n, rate in [(1, 1, 7), (2, 2, 7), (3, 0, 3)]
    ],
    star.country_climate_rollup: [
        (level, country, *metrics)
        for level, country in [("country", "Veldrunia"), ("world", None)]
        for metrics in [(3, 2, 400, 17, 1.25), (4, 1, 300, 70, 0)]
    ],
    star.best_travel_months: [
        ("arden", 1, 3, 3, approx(2 / 3)),
        ("arden", 2, 4, 1, 0),
        ("bede", 1, 3, 1, 0),
    ],
    star.cities_by_month_and_interest: [
        (3, "historic", 1, "arden", "Arden", "Veldrunia", approx(2 / 3), 3),
        (4, "historic", 1, "arden", "Arden", "Veldrunia", 0, 3),
    ],
    star.top_attractions_by_country: [
        ("Veldrunia", "historic", 1, "arden", "Fort 1", 7, 10),
        ("Veldrunia", "historic", 2, "arden", "Fort 2", 7, 20),
        ("Veldrunia", "historic", 3, "arden", "Fort 0", 3, 0),
    ],
    star.star_schema_join_coverage: [
        ("fact_activity_counts", 1, 1, 1, 1),
        ("fact_city_activities_by_category", 3, 3, 1, 1),
        ("fact_city_attractions", 3, 3, 1, 1),
        ("fact_weather_l3y_avg", 2, 1, 2, 1),
        ("fact_weather_monthly_by_year", 2, 1, 2, 1),
    ],
    places.tag_pairs: [("fort", "keep", 3, approx(3 * 6 / (5 * 3)))],
    places.tag_hierarchy_counts: [
        ("fort", "historic", 1, 5, 5),
        ("historic", "historic", 0, 0, 5),
        ("keep", "historic", 2, 3, 3),
        ("sport", "sport", 0, 0, 0),
    ],
    places.sightseeing_districts: [("A0", 2, 6, 1)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert collect_sorted_rows(query(spark, data_dir)) == EXPECTED[query]


def test_catalogue_updates_rename_add_and_remove_selected_cities(spark, data_dir):
    assert collect_sorted_rows(cities.city_selection_changes(spark, data_dir, n=2)) == [
        (1, "Arden", 1, "New Arden", 1, "renamed"),
        (2, "Bede", 2, None, None, "left"),
        (9, None, None, "Dun", 2, "entered"),
    ]


def test_city_history_creates_new_version_only_on_change(spark, data_dir):
    history_df = cities.city_version_history(spark, data_dir).filter(
        "city_id IN (1, 9)"
    )
    assert collect_sorted_rows(
        history_df, "city_id", "version", "population", "valid_from", "valid_to"
    ) == [
        (1, 1, 300, None, parse_timestamp("2026-01-02T08:00")),
        (1, 2, 300, parse_timestamp("2026-01-02T08:00"), None),
        (
            9,
            1,
            2,
            parse_timestamp("2026-01-01T08:00"),
            parse_timestamp("2026-01-03T09:00"),
        ),
        (9, 2, 200, parse_timestamp("2026-01-03T09:00"), None),
    ]


def test_top_n_ordering_is_optional_and_categories_are_configurable(spark, data_dir):
    features_df = read_features(spark, data_dir)
    assert collect_sorted_rows(top_n_rows(features_df, n=2), "position") == [(1,), (2,)]
    assert attractions.explode_by_category(features_df, categories=("sport",)).isEmpty()
    assert collect_sorted_rows(
        attractions.count_by_category(features_df, categories=("historic",))
    ) == [("arden", "historic", 3)]
