"""Test on-disk tables, raw documents and upserts, using synthetic edge-case strings and injected failures."""

import csv
import random
from pathlib import Path

import pytest

from fairweather.operators import joins
from fairweather.operators.ranking import first_per_group
from fairweather.operators.weather_days import aggregate_daily_weather, last_load_wins
from fairweather.schemas import (
    DOCUMENT_SCHEMA,
    DOUBLE,
    HOURLY_SCHEMA,
    INT,
    STRING,
    make_struct,
)
from fairweather.sources import filesystem
from fairweather.sources.csv_files import add_record_positions
from fairweather.sources.documents import DocumentStore
from fairweather.sources.files import Folder
from fairweather.sources.inputs import read_catalogue
from fairweather.sources.tables import SILVER_WEATHER, Partitioning, Table
from fairweather.sources.upserts import make_dedup_merge, upsert
from fairweather.sources.warehouse import IncompleteTableError, Warehouse
from tests.helpers import Stopped, snapshot_files, collect_sorted_rows, stop
from tests.made_up import make_document, make_df, hour

EXPORT_TABLE = Table(
    "export", make_struct(text=STRING, id=INT, number=DOUBLE), csv=True, order=("-id",)
)
VERSIONS_TABLE = Table(
    "versions",
    make_struct(id=INT, version=INT),
    partitioning=Partitioning("tens", "id DIV 10"),
)
KEEP_LATEST_VERSION = make_dedup_merge(
    lambda df: first_per_group(df, ["id"], ["-version"])
)


def test_csv_round_trip_preserves_values_and_order_across_files(
    spark, warehouse, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(9)
    tokens = [*'",\\ \t\n\r\0#é🏰', "\r\n", '""', "NA", "null", "text"]
    texts = (
        [None, ""]
        + ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
        + ["long" * 10_000]
    )
    rows = [
        (text, -i, rng.choice([None, 0.1 + 0.2, -1e-300]))
        for i, text in enumerate(texts)
    ]

    assert warehouse.replace(
        EXPORT_TABLE, make_df(spark, EXPORT_TABLE.schema, rng.sample(rows, len(rows)))
    ) == {"export": len(rows)}
    assert collect_sorted_rows(add_record_positions(warehouse.read(EXPORT_TABLE))) == [
        (i, *row) for i, row in enumerate(rows, 1)
    ]

    files = sorted(Path(warehouse.path(EXPORT_TABLE)).glob("*.csv"))
    csv_reader_texts = []
    for file in files:
        with file.open(encoding="utf-8", newline="") as lines:
            csv_reader_texts += [record["text"] for record in csv.DictReader(lines)]
    assert len(files) > 1 and csv_reader_texts == [text or "" for text in texts]


def test_catalogue_csv_is_read_by_column_name(spark, tmp_path):
    text = 'city,extra,lat,lng,country,iso2,admin_name,population,id\r\n"A, ""B""",x,n/a,2,"",NA," \n",123.0,7\r\n'
    (tmp_path / "cities.csv").write_bytes(text.encode())
    cities_df = read_catalogue(spark, str(tmp_path / "cities.csv"))
    assert collect_sorted_rows(cities_df) == [
        (7, 'A, "B"', None, 2, None, "NA", " \n", 123, "x")
    ]


@pytest.mark.parametrize("pack", [False, True])
def test_documents_round_trip_with_special_keys_and_are_never_overwritten(
    spark, tmp_path, pack
):
    slugs = [
        "plain",
        "são",
        "xi'an+1 b",
        "_a",
        ".a",
        "a:b",
        "a\\b",
        "100%20[x]*{y}",
        "k=v",
        "l" * 240,
        "a\nb",
    ]
    bodies = {
        f"bronze/weather/{slug}/{slug}.json": f"°\r\n{slug}" for slug in slugs
    } | {"bronze/weather/a/a.json": ""}
    store = DocumentStore(spark, str(tmp_path / "a store"), "weather", pack=pack)

    outcomes_df = store.add(
        make_df(
            spark, DOCUMENT_SCHEMA, [make_document(*entry) for entry in bodies.items()]
        )
    )
    assert collect_sorted_rows(outcomes_df) == [
        (key, "landed") for key in sorted(bodies)
    ]
    assert (
        store.add(
            make_df(
                spark, DOCUMENT_SCHEMA, [make_document(key, "other") for key in bodies]
            )
        ).count()
        == 0
    )
    assert collect_sorted_rows(store.read(), "object_key", "body") == sorted(
        bodies.items()
    )
    assert {(tmp_path / "a store" / key).exists() for key in bodies} == {not pack}
    assert (tmp_path / "a store/bronze/packed").exists() == pack


def test_invalid_object_keys_are_reported_and_not_stored(spark, warehouse):
    keys = [f"bronze/weather/{slug}/a.json" for slug in ("..", "", "l" * 300, "a\0b")]
    outcomes_df = warehouse.weather_documents.add(
        make_df(spark, DOCUMENT_SCHEMA, [make_document(key, "{}") for key in keys])
    )
    assert collect_sorted_rows(outcomes_df) == [
        (key, "unstorable") for key in sorted(keys)
    ] and not snapshot_files(warehouse.root)


def test_file_is_reported_as_landed_only_if_content_matches(spark, tmp_path):
    for name, text in {"same": "ab", "empty": "", "longer": "abc"}.items():
        (tmp_path / name).write_text(text)
    rows = [
        (name, chunk) for name in ("same", "empty", "longer", "new") for chunk in "ab"
    ]
    chunks_df = make_df(spark, "object_key string, body string", rows).coalesce(1)
    outcomes = dict(
        collect_sorted_rows(Folder(spark, str(tmp_path)).write(chunks_df, "drafts"))
    )
    assert outcomes == {
        "same": "landed",
        "empty": "already_landed",
        "longer": "already_landed",
        "new": "landed",
    }
    assert [(tmp_path / name).read_text() for name in ("empty", "new")] == ["", "ab"]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_upsert_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    warehouse.replace(
        VERSIONS_TABLE,
        make_df(spark, VERSIONS_TABLE.schema, [(1, 1), (11, 1), (12, 5), (13, 1)]),
    )
    unaffected_files = snapshot_files(f"{warehouse.path(VERSIONS_TABLE)}/tens=0")

    result = upsert(
        warehouse,
        VERSIONS_TABLE,
        make_df(spark, VERSIONS_TABLE.schema, [(11, 2), (12, 2), (21, 2)]),
        KEEP_LATEST_VERSION,
        ["id"],
    )
    upsert(
        warehouse,
        VERSIONS_TABLE,
        make_df(spark, VERSIONS_TABLE.schema, []),
        KEEP_LATEST_VERSION,
        ["id"],
    )

    assert result.report == {"versions": 4}
    assert collect_sorted_rows(warehouse.read(VERSIONS_TABLE)) == [
        (1, 1),
        (11, 2),
        (12, 5),
        (13, 1),
        (21, 2),
    ]
    assert (
        snapshot_files(f"{warehouse.path(VERSIONS_TABLE)}/tens=0") == unaffected_files
    )


def test_backfilling_one_city_rewrites_only_its_bucket_and_copies_nothing(
    spark, tmp_path
):
    def make_daily_df(start: int, end: int):
        hours = [
            hour(f"{year}-06-01", city=f"city{n}")
            for n in range(start, end)
            for year in (2025, 2026)
        ]
        return aggregate_daily_weather(make_df(spark, HOURLY_SCHEMA, hours))

    warehouse = Warehouse(spark, str(tmp_path), key_buckets=20)
    warehouse.replace(SILVER_WEATHER, make_daily_df(0, 400))
    files_before = snapshot_files(warehouse.root)
    result = upsert(
        warehouse,
        SILVER_WEATHER,
        make_daily_df(400, 401),
        make_dedup_merge(last_load_wins),
        ["city"],
    )

    new_files = [
        path
        for path in snapshot_files(warehouse.root).keys() - files_before
        if path.suffix == ".parquet"
    ]
    live_files = [path for path in new_files if "history" not in path.parts]
    assert (
        len({path.parent for path in live_files}) == 2
        and len({path.parent.name for path in new_files}) == 1
    )
    assert (
        result.report[SILVER_WEATHER.path] < 80
        and warehouse.read(SILVER_WEATHER).count() == 802
    )
    with pytest.raises(ValueError, match="20 key buckets"):
        Warehouse(spark, str(tmp_path), key_buckets=7).replace(
            SILVER_WEATHER, make_daily_df(0, 1)
        )


@pytest.mark.parametrize("moves", [0, 1, 2, 4])
def test_upsert_retry_recovers_from_interrupted_partition_swap(
    spark, warehouse, monkeypatch, moves
):
    warehouse.replace(
        VERSIONS_TABLE,
        make_df(spark, VERSIONS_TABLE.schema, [(1, 1), (2, 1), (11, 1), (12, 1)]),
    )
    updates_df = make_df(spark, VERSIONS_TABLE.schema, [(1, 2), (11, 2), (21, 2)])
    side_effects = iter([filesystem.move] * moves + [stop])

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(filesystem, "move", lambda *args: next(side_effects)(*args))
        upsert(warehouse, VERSIONS_TABLE, updates_df, KEEP_LATEST_VERSION, ["id"])
    with pytest.raises(IncompleteTableError):
        warehouse.read(VERSIONS_TABLE)

    upsert(warehouse, VERSIONS_TABLE, updates_df, KEEP_LATEST_VERSION, ["id"])
    assert collect_sorted_rows(warehouse.read(VERSIONS_TABLE)) == [
        (1, 2),
        (2, 1),
        (11, 2),
        (12, 1),
        (21, 2),
    ]


def test_replace_keeps_published_rows_until_write_succeeds(spark, warehouse):
    def read_csv_texts(directory: str) -> list[str]:
        files = Path(directory).rglob("*.csv")
        return [
            record["text"]
            for file in files
            for record in csv.DictReader(file.read_text().splitlines())
        ]

    warehouse.replace(
        EXPORT_TABLE, make_df(spark, EXPORT_TABLE.schema, [("old", 1, 1.0)])
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            EXPORT_TABLE,
            spark.range(1).selectExpr(
                "string(raise_error('stopped')) AS text", "1 AS id"
            ),
        )
    assert (
        read_csv_texts(warehouse.path(EXPORT_TABLE)) == ["old"]
        and warehouse.read(EXPORT_TABLE).count() == 1
    )

    warehouse.replace(
        EXPORT_TABLE, make_df(spark, EXPORT_TABLE.schema, [("new", 1, 1.0)])
    )
    assert read_csv_texts(warehouse.path(EXPORT_TABLE)) == ["new"]
    assert read_csv_texts(f"{warehouse.root}/history") == ["old"]
