"""Tests for batch job outputs, reports and restart behaviour."""

import json
from datetime import date
from pathlib import Path

import pytest

from fairweather.operators import weather_days, weather_documents
from fairweather.operators.catalogue import parse_catalogue_files
from fairweather.plans import activities, audit, cities, star_schema, weather
from fairweather.schemas import (
    CITY_SCHEMA,
    DOCUMENT_SCHEMA,
    GAZETTEER_SCHEMA,
    HOURLY_SCHEMA,
    PLACE_SCHEMA,
)
from fairweather.sources import tables
from fairweather.sources.files import Folder
from fairweather.sources.inputs import read_catalogue, read_inputs
from fairweather.sources.upserts import read_changes
from tests.helpers import Stopped, snapshot_files, collect_sorted_rows, stop
from tests.made_up import (
    make_activity_file,
    city,
    make_document,
    make_feature,
    make_df,
    make_gazetteer_place,
    hour,
    place,
    write_documents,
    make_weather_body,
    make_weather_file,
)
from tests.odd_inputs import CSV_HEADER

RUN_DATE = date(2027, 1, 5)


@pytest.fixture
def catalogue(spark):
    named_cities = [
        ("New Arden", 0, 179.99),
        ("NEW ARDEN", 5, 5),
        ("Bede", 9, 9),
        ("Unknown", 20, 20),
        ("Dry", None, 1),
    ]
    rows = [
        city(i, name, 100 - i, lat, lng)
        for i, (name, lat, lng) in enumerate([*named_cities, (None, 0, 0)])
    ]
    return make_df(spark, CITY_SCHEMA, rows)


@pytest.fixture
def gazetteer(spark):
    return make_df(
        spark,
        GAZETTEER_SCHEMA,
        [
            make_gazetteer_place(i, name)
            for i, name in enumerate(["new arden", "Bede", "Dry"])
        ],
    )


@pytest.fixture
def hourly(spark):
    days = ("2026-06-30", "2026-12-31")
    return make_df(
        spark,
        HOURLY_SCHEMA,
        [
            hour(day, 5, city=slug)
            for day in days
            for slug in ("new_arden", "bede", "unknown")
        ],
    )


@pytest.fixture
def places(spark):
    rows = [
        place("far", 0, -179.95, "Fort", 7, "historic"),
        place("near", 0, 179.98, "Inn"),
        place("unrated", 0, 180, rate=1),
    ]
    return make_df(spark, PLACE_SCHEMA, rows)


def test_first_run_restart_does_not_reingest_bronze_files(
    warehouse, catalogue, gazetteer, hourly, places, monkeypatch
):
    def run_job():
        sources = catalogue, gazetteer, hourly, places
        return star_schema.first_run(
            warehouse, *sources, run_date=RUN_DATE, backfill_end=date(2026, 6, 30)
        )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(weather, "build_silver", stop)
        run_job()
    bronze_snapshot = snapshot_files(f"{warehouse.root}/bronze")
    assert len(bronze_snapshot) == 4 + 3 and not warehouse.has(tables.MONTHLY_FACT)

    report = run_job()
    assert snapshot_files(f"{warehouse.root}/bronze") == bronze_snapshot
    assert [
        report[f"reports/weather_backfill: {status}"]
        for status in weather.LOAD_STATUSES
    ] == [4, 2, 2, 0, 0]
    assert [report[table.path] for table in tables.STAR_SCHEMA] == [6, 4, 4, 2, 1, 1]
    assert [warehouse.read(table).count() for table in tables.STAR_SCHEMA] == [
        6,
        4,
        4,
        2,
        1,
        1,
    ]


def test_monthly_run_retains_and_reports_malformed_document(
    spark, warehouse, catalogue, gazetteer, hourly
):
    # The truncated document is synthetic.
    truncated_file = make_weather_file("bede", "2026-12", '{"hourly')
    text_file = make_document("bronze/weather/bede/notes.txt", "hello")
    old_file = make_weather_file(
        "bede", "2020-01", make_weather_body(("2020-01-01T00:00", 1, 1, 1, 1))
    )
    warehouse.weather_documents.add(
        make_df(spark, DOCUMENT_SCHEMA, [truncated_file, text_file, old_file])
    )
    cities.select_cities(warehouse, catalogue)
    report = weather.monthly_run(warehouse, gazetteer, hourly, RUN_DATE)

    statuses = dict(
        collect_sorted_rows(
            warehouse.read(tables.MONTHLY_LOAD_OUTCOMES), "city", "status"
        )
    )
    assert statuses == {
        "bede": "already_landed",
        "dry": "no_data",
        "new_arden": "landed",
        "unknown": "unresolved",
    }
    assert collect_sorted_rows(
        warehouse.read(tables.WEATHER_FILES).filter("status != 'read'").drop("batch_id")
    ) == [
        (truncated_file["object_key"], "bede", "rejected", "bad_json"),
        (text_file["object_key"], "bede", "skipped", None),
    ]
    assert (report[tables.SILVER_WEATHER.path], report[tables.MONTHLY_FACT.path]) == (
        2,
        1,
    )


def test_activities_load_writes_geojson_and_reports_skip_reasons(
    warehouse, catalogue, places
):
    cities.select_cities(warehouse, catalogue)
    activities.land(warehouse, places, radius_m=7000, min_rate=3, limit=2)

    def read_bronze_features(slug: str) -> list:
        path = Path(warehouse.root, f"bronze/activities/{slug}/{slug}_activities.json")
        return json.loads(path.read_text())["features"]

    assert [
        feature["geometry"]["coordinates"]
        for feature in read_bronze_features("new_arden")
    ] == [[179.98, 0], [-179.95, 0]]
    assert read_bronze_features("bede") == []
    statuses = [
        status
        for _, status in collect_sorted_rows(
            warehouse.read(tables.ACTIVITY_LOAD_OUTCOMES), "city_id", "status"
        )
    ]
    assert statuses == [
        "landed",
        "same_slug",
        "landed",
        "landed",
        "no_coordinates",
        "no_name",
    ]


def test_malformed_feature_collection_fails_silver_build_before_writing(
    spark, warehouse
):
    valid_file = make_activity_file("arden", [make_feature("N1", "Inn", 2, 1, 1, 1)])
    warehouse.activity_documents.add(make_df(spark, DOCUMENT_SCHEMA, [valid_file]))
    activities.build_silver(warehouse)
    silver_snapshot = snapshot_files(warehouse.path(tables.SILVER_ACTIVITIES))

    # The truncated document is synthetic.
    warehouse.activity_documents.add(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [make_document("bronze/activities/b/b.json", '{"features": [')],
        )
    )
    with pytest.raises(
        Exception, match="Unreadable feature collection: bronze/activities/b/b.json"
    ):
        activities.build_silver(warehouse)
    assert snapshot_files(warehouse.path(tables.SILVER_ACTIVITIES)) == silver_snapshot


def test_catalogue_upsert_is_idempotent(spark, warehouse, odd_tables):
    catalogue_df, files_df = read_inputs(
        spark, odd_tables, "city_catalogue", "catalogue_files"
    )
    cities.store_catalogue(warehouse, catalogue_df)
    updates_df = parse_catalogue_files(files_df)
    first_changes, second_changes = (
        collect_sorted_rows(
            read_changes(
                warehouse,
                tables.CATALOGUE,
                cities.revise_catalogue(warehouse, updates_df),
            )
        )
        for _ in range(2)
    )
    assert {row[-1] for row in first_changes} == {"inserted", "updated", "kept"}
    assert second_changes == [(*row[:-1], "kept") for row in first_changes]
    assert collect_sorted_rows(
        warehouse.read(tables.CITIES_WITHOUT_ID), "object_key", "city"
    ) == [("a.csv", "No Id")]


def test_stale_or_replayed_loads_do_not_change_existing_days(spark, warehouse):
    newer_df = make_df(
        spark, HOURLY_SCHEMA, [hour("2020-01-01", 2, 1, file="a", loaded="2026-08-01")]
    )
    older_df = make_df(
        spark,
        HOURLY_SCHEMA,
        [
            hour(f"2020-01-0{day}", 1, 1, file="b", loaded="2026-07-01")
            for day in (1, 2)
        ],
    )
    for loads_df in (newer_df, older_df, newer_df):
        weather.merge_loads(warehouse, loads_df)
    assert collect_sorted_rows(
        warehouse.read(tables.LATEST_DAYS), "source_file", "daily_rain"
    ) == [("a", 1), ("b", 1)]
    weather.publish_facts(
        warehouse, date(2021, 1, 1), daily_table=tables.LATEST_DAYS.path
    )
    assert collect_sorted_rows(
        warehouse.read(tables.MONTHLY_FACT), "month_year", "avg_temperature_celsius"
    ) == [("01_2020", 1.5)]


def test_externally_written_bronze_files_are_read_rejected_or_skipped(warehouse):
    body = make_weather_body(("2026-01-01T00:00", 1, 1, 1, 1))
    hidden_files = make_weather_file("_lead", "2026-01", body), make_weather_file(
        ".dot", "2026-01", body
    )
    write_documents(
        warehouse.root,
        *hidden_files,
        make_weather_file("ya", "2026-01", ""),
        make_document("bronze/weather/ya/_SUCCESS", ""),
    )
    weather.build_silver(warehouse)
    assert collect_sorted_rows(warehouse.read(tables.SILVER_WEATHER), "city") == [
        (".dot",),
        ("_lead",),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.WEATHER_FILES).filter("city = 'ya'"), "status", "reason"
    ) == [
        ("rejected", "bad_json"),
        ("skipped", None),
    ]

    write_documents(
        warehouse.root, make_document("bronze/activities/ya/ya_activities.json", "")
    )
    with pytest.raises(Exception, match="Unreadable feature collection"):
        activities.rebuild(warehouse)
    assert not any(
        map(warehouse.has, [tables.SILVER_ACTIVITIES, *activities.ACTIVITY_FACTS])
    )


def test_ingestion_reports_status_per_key_without_listing_directories(
    spark, warehouse, monkeypatch
):
    names = ["Arden", "Biel/Bienne", "..", "L" * 300]
    cities.select_cities(
        warehouse,
        make_df(spark, CITY_SCHEMA, [city(i, name) for i, name in enumerate(names)]),
    )
    gazetteer_df = make_df(
        spark,
        GAZETTEER_SCHEMA,
        [make_gazetteer_place(i, name) for i, name in enumerate(names)],
    )
    hourly_df = make_df(
        spark,
        HOURLY_SCHEMA,
        [hour("2026-12-01", 5, city=name.lower()) for name in names],
    )
    write_documents(warehouse.root, make_weather_file("arden", "2026-12", ""))

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "listing", stop)
        weather.load_previous_month(warehouse, gazetteer_df, hourly_df, RUN_DATE)
    assert collect_sorted_rows(
        warehouse.read(tables.MONTHLY_LOAD_OUTCOMES), "city", "status", "hours"
    ) == [
        ("..", "landed", 1),
        ("arden", "already_landed", 0),
        ("biel/bienne", "landed", 1),
        ("l" * 300, "unstorable", 0),
    ]
    weather.build_silver(warehouse)
    assert collect_sorted_rows(warehouse.read(tables.SILVER_WEATHER), "city") == [
        ("..",),
        ("biel/bienne",),
    ]


@pytest.mark.parametrize("pack", [False, True])
def test_large_document_is_written_in_bounded_chunks(
    spark, warehouse, catalogue, gazetteer, monkeypatch, pack
):
    chunk_lengths = []
    original_assemble = weather_documents.assemble

    def assemble_spy(*args):
        chunk_lengths.extend(
            len(chunk.body) for chunk in original_assemble(*args).collect()
        )
        return original_assemble(*args)

    monkeypatch.setattr(weather_documents, "assemble", assemble_spy)
    monkeypatch.setattr(weather_days, "HOURS_PER_SLICE", 50)
    timestamps = [
        "2026-11-30T23:00",
        "2026-12-01T00:00",
        *["2026-12-01T01:00"] * 3000,
        "2026-12-02T00:00",
    ]
    hourly_df = make_df(
        spark,
        HOURLY_SCHEMA,
        [hour(ts, int(ts[8:10]), city="bede") for ts in reversed(timestamps)],
    )
    warehouse.pack_documents = pack
    cities.select_cities(warehouse, catalogue)
    weather.backfill(warehouse, gazetteer, hourly_df, date(2026, 1, 1), RUN_DATE)

    hourly_payload = json.loads(warehouse.weather_documents.read().first().body)[
        "hourly"
    ]
    assert (hourly_payload["time"], hourly_payload["temperature_2m"]) == (
        timestamps,
        [int(ts[8:10]) for ts in timestamps],
    )
    assert (
        hourly_payload["rain"] == [None] * len(timestamps) and max(chunk_lengths) < 2000
    )
    assert collect_sorted_rows(
        warehouse.read(tables.BACKFILL_OUTCOMES).filter("city = 'bede'"), "hours"
    ) == [(len(timestamps),)]


def test_catalogue_requires_only_six_columns_and_preserves_extra_columns(
    spark, warehouse, tmp_path
):
    (tmp_path / "cities.csv").write_text(
        "city,lat,lng,country,iso2,population,known.as\nA,1,2,X,NA,5,Ay\nB,,,,,9,\n"
    )
    cities.store_catalogue(
        warehouse, read_catalogue(spark, str(tmp_path / "cities.csv"))
    )
    ((city_id,),) = collect_sorted_rows(
        warehouse.read(tables.CATALOGUE).filter("city = 'A'"), "city_id"
    )
    update_file = make_document(
        "a.csv", f"{CSV_HEADER}\n{city_id},Arden,,,,,,20\n7,New,,,,,,10\n"
    )
    cities.revise_catalogue(
        warehouse, parse_catalogue_files(make_df(spark, DOCUMENT_SCHEMA, [update_file]))
    )
    cities.refresh_dimension(warehouse, city_count=2)
    assert collect_sorted_rows(
        warehouse.read(tables.SILVER_CITIES), "city", "`known.as`"
    ) == [("Arden", "Ay"), ("New", None)]
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_CITY), "city", "population"
    ) == [("Arden", 20), ("New", 10)]


def test_catch_up_backfills_gaps_idempotently(spark, warehouse, gazetteer):
    def run_catch_up() -> list[tuple]:
        hourly_df = make_df(
            spark,
            HOURLY_SCHEMA,
            [hour(f"2026-12-0{day}", 5, city="bede") for day in (1, 1, 3, 4, 6)],
        )
        weather.catch_up(
            warehouse,
            gazetteer,
            hourly_df,
            date(2026, 12, 1),
            date(2026, 12, 6),
            RUN_DATE,
        )
        gaps = collect_sorted_rows(
            warehouse.read(tables.FILLED_GAPS).drop("city", "object_key")
        )
        return [(start.day, end.day, *rest) for start, end, *rest in gaps]

    cities.select_cities(warehouse, make_df(spark, CITY_SCHEMA, [city(1, "Bede")]))
    write_documents(
        warehouse.root,
        make_weather_file(
            "bede", "2026-12", make_weather_body(("2026-12-03T00:00", 9, 0, 0, 0))
        ),
    )
    assert run_catch_up() == [(1, 2, "landed", 2, 1), (4, 6, "landed", 2, 2)]
    bronze_snapshot = snapshot_files(f"{warehouse.root}/bronze")
    assert run_catch_up() == [(2, 2, "no_data", 0, 0), (5, 5, "no_data", 0, 0)]
    assert snapshot_files(f"{warehouse.root}/bronze") == bronze_snapshot
    assert collect_sorted_rows(
        warehouse.read(tables.MONTHLY_FACT), "avg_temperature_celsius"
    ) == [(6,)]


def test_reconciliation_detects_bronze_files_out_of_sync_with_silver(warehouse):
    readings = [(f"2026-01-0{day}T00:00", 1, 1, 1, 1) for day in (1, 2)]
    write_documents(
        warehouse.root,
        make_weather_file("a", "2026-01", make_weather_body(*readings)),
        make_activity_file("a", [{}, {}]),
    )
    weather.build_silver(warehouse)
    activities.build_silver(warehouse)
    assert audit.reconcile(warehouse)["reports/reconciliation: differs"] == 0

    write_documents(
        warehouse.root,
        make_weather_file("a", "backfill", make_weather_body(readings[0])),
    )
    assert audit.reconcile(warehouse)["reports/reconciliation: differs"] == 2
    assert [
        row[5:] for row in collect_sorted_rows(warehouse.read(tables.RECONCILIATION))
    ] == [
        (2, 2, 0, 2, "agrees"),
        (2, 1, 1, 2, "differs"),
        (1, 1, 0, 0, "differs"),
    ]
