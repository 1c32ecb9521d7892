"""Test that streaming jobs match batch results regardless of arrival order or mid-run failures."""

import random
from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fairweather import execution
from fairweather.operators.activity_documents import flatten_features
from fairweather.operators.attractions import deduplicate
from fairweather.operators.catalogue import parse_catalogue_files
from fairweather.plans import star_schema
from fairweather.plans import weather as batch_weather
from fairweather.queries import streams_sql
from fairweather.schemas import CITY_SCHEMA, DOCUMENT_SCHEMA, HOURLY_SCHEMA
from fairweather.sources import tables
from fairweather.sources.inputs import stream_hours
from fairweather.sources.warehouse import Warehouse
from fairweather.streaming import activities, weather
from fairweather.streaming.batches import process_available_batches
from fairweather.streaming.replay import prepare_replay_source
from fairweather.streaming.star_schema import refresh
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_same_frames,
    snapshot_files,
    collect_sorted_rows,
)
from tests.made_up import (
    make_activity_file,
    make_arrow_table,
    city,
    make_document,
    make_feature,
    make_df,
    hour,
    write_documents,
    make_weather_body,
    make_weather_file,
)
from tests.odd_inputs import CSV_HEADER, make_edge_case_inputs

AS_OF = date(2027, 1, 5)


@contextmanager
def stopping_after_writing(table):
    """Fail a stream after it writes a batch to the table but before it commits that batch."""
    original_replace_partitions = Warehouse.replace_partitions

    def write_then_fail(self, target_table, *dfs):
        report = original_replace_partitions(self, target_table, *dfs)
        if target_table == table:
            raise Stopped
        return report

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Warehouse, "replace_partitions", write_then_fail)
        yield


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            weather.maintain_days,
            tables.RUNNING_DAYS,
            streams_sql.RUNNING_DAYS_SQL,
            id="days",
        ),
        pytest.param(
            weather.maintain_latest_hours,
            tables.LATEST_HOURS,
            streams_sql.LATEST_HOURS_SQL,
            id="hours",
        ),
        pytest.param(
            weather.monitor_loads,
            tables.DAILY_ARRIVALS,
            streams_sql.DAILY_ARRIVALS_SQL,
            id="monitor",
        ),
    ],
)
def test_out_of_order_rows_are_counted_once_despite_batch_retry(
    spark, warehouse, tmp_path, odd_tables, job, table, sql
):
    hourly_rows = make_edge_case_inputs()["weather_hourly"]
    random.Random(1).shuffle(hourly_rows)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_chunk_and_run(chunk_index: int):
        pq.write_table(
            make_arrow_table(HOURLY_SCHEMA, hourly_rows[chunk_index::3]),
            landing_dir / f"{chunk_index}.parquet",
        )
        return job(warehouse, stream_hours(spark, str(landing_dir)))

    write_chunk_and_run(0)
    with stopping_after_writing(table):
        write_chunk_and_run(1)
    assert write_chunk_and_run(2)["batches"] == 2
    assert_matches_sql(
        warehouse.read(table).drop("temperature_count", "batch_id"), sql, odd_tables
    )


def test_latest_hours_sort_parallelism_scales_with_data_size(
    spark, warehouse, tmp_path, monkeypatch, settings
):
    settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setitem(
        execution.SORT_PARTITION_SETTINGS, "spark.sql.files.maxPartitionBytes", 2**16
    )
    warehouse.key_buckets = 1
    partition_counts = []
    original_replace_partitions = Warehouse.replace_partitions

    def record_partition_counts(self, table, *dfs):
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in dfs if df is not None
        )
        return original_replace_partitions(self, table, *dfs)

    monkeypatch.setattr(Warehouse, "replace_partitions", record_partition_counts)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("arden", "bede"):
        for month in range(1, 7):
            pq.write_table(
                make_arrow_table(HOURLY_SCHEMA, [hour(f"2026-0{month}-01", city=name)]),
                landing_dir / f"{name}{month}.parquet",
            )
        weather.maintain_latest_hours(warehouse, stream_hours(spark, str(landing_dir)))

    # Each batch writes its ranked rows, and the second also rewrites the existing rows from the first.
    assert (
        partition_counts == [6, 6, 6]
        and warehouse.read(tables.LATEST_HOURS).count() == 12
    )


def test_latest_hours_keeps_null_keys_and_restores_spark_conf_even_after_failure(
    spark, warehouse, tmp_path, settings
):
    settings(
        {"spark.sql.files.maxPartitionBytes": "1g", "spark.sql.shuffle.partitions": "1"}
    )
    original_conf = spark.conf.getAll
    revised_row = hour("2026-01-01", loaded="2027-02-01")
    null_city_row = revised_row | {"city": None}
    null_ts_row = revised_row | {"ts": None}
    rows_per_file = [
        [],
        [revised_row, revised_row, null_city_row],
        [hour("2026-01-01", 5), null_city_row, null_ts_row],
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_index, rows in enumerate(rows_per_file):
        pq.write_table(
            make_arrow_table(HOURLY_SCHEMA, rows), landing_dir / f"{file_index}.parquet"
        )

    with stopping_after_writing(tables.LATEST_HOURS):
        weather.maintain_latest_hours(warehouse, stream_hours(spark, str(landing_dir)))
    assert spark.conf.getAll == original_conf
    weather.maintain_latest_hours(warehouse, stream_hours(spark, str(landing_dir)))
    assert spark.conf.getAll == original_conf
    assert_same_frames(
        warehouse.read(tables.LATEST_HOURS),
        make_df(spark, HOURLY_SCHEMA, [revised_row, null_city_row, null_ts_row]),
    )


def test_weather_refresh_matches_rebuild_and_is_noop_without_new_files(
    spark, warehouse
):
    def add_document(label: str, body: str) -> None:
        warehouse.weather_documents.add(
            make_df(
                spark, DOCUMENT_SCHEMA, [make_weather_file("xi'an+1 [b]%", label, body)]
            )
        )

    def collect_facts() -> list:
        return [
            collect_sorted_rows(warehouse.read(table))
            for table in batch_weather.WEATHER_FACTS
        ]

    add_document(
        "2024-03",
        make_weather_body(
            ("2024-03-01T00:00", 1, 0, 0, 0), ("2024-03-02T00:00", 2, 0, 0, 0)
        ),
    )
    weather.refresh_from_documents(warehouse, AS_OF)
    add_document("backfill_late", make_weather_body(("2024-03-01T12:00", 8, 0, 0, 0)))
    with stopping_after_writing(tables.SILVER_WEATHER):
        weather.refresh_from_documents(warehouse, AS_OF)
    add_document("2024-04", make_weather_body(("2024-03-01T00:00", 99, 0, 0, 0)))
    add_document("2024-05", "")
    weather.refresh_from_documents(warehouse, AS_OF)

    assert collect_sorted_rows(
        warehouse.read(tables.MONTHLY_FACT), "city", "avg_temperature_celsius"
    ) == [("xi'an+1 [b]%", 5)]
    assert collect_sorted_rows(
        warehouse.read(tables.WEATHER_FILES).filter("status != 'read'"), "reason"
    ) == [("bad_json",)]

    streamed_facts = collect_facts()
    gold_snapshot = snapshot_files(f"{warehouse.root}/gold")
    assert weather.refresh_from_documents(warehouse, AS_OF) == {"batches": 0}
    assert snapshot_files(f"{warehouse.root}/gold") == gold_snapshot
    batch_weather.rebuild(warehouse, AS_OF)
    assert collect_facts() == streamed_facts


def test_attraction_is_restored_when_its_name_duplicate_is_deduplicated_by_location(
    spark, warehouse
):
    def add_page_and_refresh(page: str, *features: dict) -> list:
        warehouse.activity_documents.add(
            make_df(
                spark,
                DOCUMENT_SCHEMA,
                [make_activity_file("arden", list(features), page)],
            )
        )
        activities.refresh_attractions(warehouse)
        return collect_sorted_rows(warehouse.read(tables.ATTRACTIONS), "id")

    forts = make_feature("best_fort", "Fort", 5, 1, 10, 10), make_feature(
        "other_fort", "Fort", 3, 1, 20, 20
    )
    assert add_page_and_refresh("", *forts) == [("best_fort",)]
    with stopping_after_writing(tables.SILVER_ACTIVITIES):
        add_page_and_refresh("_2", make_feature("tower", "Tower", 7, 1, 10, 10))
    assert add_page_and_refresh("_3") == [("other_fort",), ("tower",)]
    assert warehouse.read(tables.SILVER_ACTIVITIES).count() == 3


@pytest.mark.parametrize("files", [1, 7])
def test_replay_uses_multiple_batches_and_copies_table_only_if_too_few_files(
    spark, warehouse, tmp_path, files
):
    documents_df = make_df(
        spark, DOCUMENT_SCHEMA, make_edge_case_inputs()["activity_files"]
    )
    path = str(tmp_path / "table")
    documents_df.repartition(files).write.parquet(path)

    replay_source = prepare_replay_source(spark, path, DOCUMENT_SCHEMA)
    warehouse.activity_archives = [replay_source.folder]
    assert (
        activities.refresh_attractions(warehouse, replay_source.bytes_per_batch)[
            "batches"
        ]
        == 3
    )
    assert (replay_source.folder == path) == (files > 1)
    assert_same_frames(
        warehouse.read(tables.ATTRACTIONS), deduplicate(flatten_features(documents_df))
    )


def test_replay_adds_batches_to_respect_max_batch_size(spark, warehouse, tmp_path):
    make_df(spark, HOURLY_SCHEMA, [hour("2026-01-01")] * 5).write.option(
        "maxRecordsPerFile", 1
    ).parquet(str(tmp_path / "table"))
    file_sizes = [
        file.stat().st_size for file in (tmp_path / "table").glob("*.parquet")
    ]
    replay_source = prepare_replay_source(
        spark,
        str(tmp_path / "table"),
        HOURLY_SCHEMA,
        max_bytes_per_batch=max(file_sizes) + 200,
    )
    hourly_stream = stream_hours(
        spark, replay_source.folder, replay_source.bytes_per_batch
    )
    assert process_available_batches(
        warehouse,
        "count",
        hourly_stream,
        lambda batch_df, _: {"rows": batch_df.count()},
    ) == {"batches": 5, "rows": 5}


def test_refresh_after_rebuild_reads_only_new_documents_and_matches_full_rebuild(
    spark, warehouse
):
    def collect_published_tables() -> list:
        return [
            collect_sorted_rows(df)
            for df in star_schema.read_published_tables(warehouse).values()
        ]

    weather_bodies = [
        make_weather_body((f"{day}T00:00", 1, 0, 0, 0))
        for day in ("2023-12-01", "2026-12-01")
    ]
    fort = make_feature("N1", "Fort", 3, 1, 10, 10, "historic")
    tower = make_feature("N2", "Tower", 7, 1, 10, 10, "other")
    initial_documents = (
        make_weather_file("old", "a", weather_bodies[0]),
        make_activity_file("a", [fort]),
        make_activity_file("b", [fort]),
    )
    write_documents(warehouse.root, *initial_documents)
    star_schema.rebuild(
        warehouse, make_df(spark, CITY_SCHEMA, [city(1, "Arden", 5)]), date(2026, 10, 5)
    )

    write_documents(
        warehouse.root,
        make_weather_file("_new", "a", weather_bodies[1]),
        make_activity_file("a", [tower], "_2"),
    )
    write_documents(
        warehouse.root,
        *[
            row | {"body": "would fail if it were read again"}
            for row in initial_documents
        ],
    )
    catalogue_updates_df = parse_catalogue_files(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [make_document("a.csv", f"{CSV_HEADER}\n1,Bede,,,,,,9\n")],
        )
    )
    report = refresh(warehouse, catalogue_updates_df, AS_OF)
    assert (report[tables.WEATHER_FILES.path], report[tables.ACTIVITY_FILES.path]) == (
        1,
        1,
    )
    assert collect_sorted_rows(warehouse.read(tables.DIM_CITY), "city") == [("Bede",)]
    assert collect_sorted_rows(warehouse.read(tables.MONTHLY_FACT), "city") == [
        ("_new",)
    ]
    assert collect_sorted_rows(warehouse.read(tables.ACTIVITY_COUNTS)) == [
        ("a", "other", 1),
        ("b", "historic", 1),
    ]

    refreshed_tables = collect_published_tables()
    assert (
        refresh(warehouse, catalogue_updates_df, AS_OF)["batches"] == 0
        and collect_published_tables() == refreshed_tables
    )
    write_documents(warehouse.root, *initial_documents)
    star_schema.rebuild(warehouse, warehouse.read(tables.CATALOGUE), AS_OF)
    assert collect_published_tables() == refreshed_tables
