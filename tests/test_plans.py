"""Test the physical plan properties that let jobs scale to large and skewed data."""

import json
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from fairweather import execution
from fairweather.operators import joins, weather_days, weather_documents, weather_facts
from fairweather.operators.bronze import select_json_documents
from fairweather.operators.weather_loads import extract_periods
from fairweather.plans import weather
from fairweather.queries import activities, cities, climate, places, quality, star
from fairweather.schemas import GAZETTEER_SCHEMA, HOURLY_SCHEMA, LOAD_REQUEST_SCHEMA
from fairweather.sources import tables
from fairweather.sources.inputs import read_input
from tests.helpers import assert_same_frames
from tests.made_up import (
    make_df,
    make_gazetteer_place,
    hour,
    write_documents,
    make_weather_file,
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_predicate_pushdown_and_column_pruning(spark, small_tables, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    assert "EqualTo(country,Veldrunia)" in get_executed_plan(
        cities.cities_in_country(spark, small_tables)
    )
    assert "LessThan(temperature_2m,-90.0)" in get_executed_plan(
        quality.hourly_range_check(spark, small_tables)
    )
    assert "In(city, " in get_executed_plan(
        star.city_seasonal_profile(spark, small_tables)
    )
    assert "struct<city:string,ts:timestamp_ntz>" in get_executed_plan(
        quality.weather_gap_ranges(spark, small_tables)
    )


def test_seasonal_fact_scans_once_and_partially_aggregates_before_every_shuffle(
    spark, small_tables
):
    daily_df = weather_days.aggregate_daily_weather(
        read_input(spark, small_tables, "weather_hourly")
    )
    nodes = (
        get_executed_plan(weather_facts.seasonal_fact(daily_df, date(2027, 1, 5)))
        .lower()
        .splitlines()
    )
    assert sum("filescan" in node for node in nodes) == 1
    assert all(
        "partial" in child
        for node, child in zip(nodes, nodes[1:])
        if "exchange" in node
    )


def test_seasonal_history_aggregates_exploded_days_without_sort_or_shuffle(
    spark, small_tables
):
    plan_after_explode, generate_node, _ = get_executed_plan(
        climate.seasonal_fact_history(spark, small_tables)
    ).partition("Generate")
    assert generate_node and plan_after_explode.count("HashAggregate") == 2
    assert not any(
        node in plan_after_explode for node in ("Sort", "Window", "Exchange")
    )


def test_filters_do_not_reparse_documents(spark, small_tables):
    documents_df = read_input(spark, small_tables, "weather_files")
    validated_plan = get_executed_plan(
        weather_documents.validate_documents(documents_df)
    )
    rejected_plan = get_executed_plan(weather_documents.rejected(documents_df))
    assert rejected_plan.count("from_json") == validated_plan.count("from_json") > 0


def test_year_filter_prunes_partitions(spark, warehouse, medium_tables):
    daily_df = weather_days.aggregate_daily_weather(
        read_input(spark, medium_tables, "weather_hourly")
    )
    warehouse.replace(tables.SILVER_WEATHER, daily_df)
    assert "PartitionFilters: [isnotnull(year" in get_executed_plan(
        warehouse.read(tables.SILVER_WEATHER, col("year") >= 2026)
    )


def test_spatial_joins_are_equi_joins_without_python_udfs(spark, small_tables):
    for query in (
        places.pois_within_radius,
        places.nearby_pois,
        star.nearest_weather_city,
        cities.geocode_drift,
    ):
        plan = get_executed_plan(query(spark, small_tables))
        assert not any(
            node in plan for node in ("Cartesian", "NestedLoop", "Python", "MapInArrow")
        )


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id))"
    )
    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result_df = joined_df.agg(*map(F.max, joined_df.columns))
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, settings
):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    rows = [hour("2026-12-01", 1)] * 3000 + [
        hour("2026-12-02", 2, city=f"city{n}") for n in range(50)
    ]
    requests = [
        (n, "arden" if n < 10 else f"city{n}", date(2026, 12, 1), date(2026, 12, 2))
        for n in range(30)
    ]
    loads_df = make_df(
        spark, "request_id int, city string, start_date date, end_date date", requests
    )

    broadcast_df = extract_periods(
        make_df(spark, HOURLY_SCHEMA, rows), loads_df, "request_id"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 200)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    salted_df = extract_periods(
        make_df(spark, HOURLY_SCHEMA, rows), loads_df, "request_id"
    )

    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_df
    ) and "hashpartitioning" not in get_executed_plan(broadcast_df)
    assert (
        "SortMergeJoin" in get_executed_plan(salted_df) and salted_df.count() == 30_020
    )
    assert (
        salted_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 5000
    )
    assert_same_frames(salted_df, broadcast_df)


@pytest.mark.parametrize(
    ("copies", "shuffles"), [(2, 1), (1500, 2)], ids=["even", "one long document"]
)
def test_document_assembly_bounds_partition_size(
    spark, warehouse, monkeypatch, settings, copies, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(weather_days, "HOURS_PER_TASK", 100)
    monkeypatch.setattr(weather_days, "HOURS_PER_SLICE", 20)
    captured = {}
    original_assemble = weather_documents.assemble

    def spy_assemble(hourly_df, *args):
        captured.update(hours=hourly_df, pieces=original_assemble(hourly_df, *args))
        return captured["pieces"]

    monkeypatch.setattr(weather_documents, "assemble", spy_assemble)
    names = [f"city{n}" for n in range(100)]
    days = list(range(10, 30))
    rows = [
        hour(f"2026-12-{day}", day, city=name)
        for name in names
        for day in reversed(days)
    ]
    rows += [hour("2026-12-01", city="city0")] * copies
    requests = [
        (n % 7, name, "monthly", date(2027, 1, 5))
        for n, name in enumerate([*names, *names, "dry", None])
    ]
    gazetteer_df = make_df(
        spark,
        GAZETTEER_SCHEMA,
        [make_gazetteer_place(n, name) for n, name in enumerate([*names, "dry"])],
    )
    weather.serve_requests(
        warehouse,
        make_df(spark, LOAD_REQUEST_SCHEMA, requests),
        gazetteer_df,
        make_df(spark, HOURLY_SCHEMA, rows),
    )

    partition_sizes_df = captured["hours"].groupBy(spark_partition_id()).count()
    assert (
        partition_sizes_df.agg(F.max("count")).first()[0] < 300
        and "object_key" not in captured["hours"].columns
    )
    # The join with the places adds one more shuffle.
    assert (
        get_executed_plan(captured["pieces"]).count("Exchange hashpartitioning")
        == shuffles + 1
    )
    landed_documents = warehouse.weather_documents.read().collect()
    temperatures = {
        row.object_key.split("/")[2]: json.loads(row.body)["hourly"]["temperature_2m"]
        for row in landed_documents
    }
    assert temperatures == dict.fromkeys(names, days) | {
        "city0": [None] * copies + days
    }


@pytest.mark.parametrize(
    "query", [climate.hour_of_day_profile, quality.impossible_value_impact]
)
def test_hourly_queries_scan_once_and_partially_aggregate_before_every_shuffle(
    spark, small_tables, query
):
    nodes = get_executed_plan(query(spark, small_tables)).lower().splitlines()
    assert sum("filescan" in node for node in nodes) == 1 and not any(
        "join" in node for node in nodes
    )
    assert all(
        "partial" in child
        for node, child in zip(nodes, nodes[1:])
        if "exchange" in node
    )


@pytest.mark.parametrize(
    "query", [quality.weather_unit_conflicts, activities.attractions_sorted_export]
)
def test_reused_inputs_are_scanned_once(spark, small_tables, monkeypatch, query):
    df_class = type(spark.range(0))
    plans = []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    plans.append(get_executed_plan(query(spark, small_tables)))
    assert sum(plan.count("FileScan") for plan in plans) == 1


def test_sketches_are_merged_in_two_stages(spark, small_tables):
    plan = get_executed_plan(places.approx_frequent_names(spark, small_tables))
    assert plan.index("Exchange SinglePartition") < plan.index(
        "Exchange hashpartitioning(group"
    )


def test_files_are_not_opened_when_only_listed_or_filtered_out(warehouse):
    write_documents(warehouse.root, make_weather_file("arden", "2026-01", "{}"))
    documents_df = warehouse.weather_documents.read()
    assert "EvalPython" in get_executed_plan(
        documents_df
    ) and "EvalPython" not in get_executed_plan(documents_df.select("object_key"))
    filtered_plan = get_executed_plan(select_json_documents(documents_df))
    assert filtered_plan.index("EvalPython") < filtered_plan.index("EndsWith")


def test_prefilter_is_skipped_when_key_count_exceeds_limit(spark):
    df = spark.range(5000)
    assert joins.prefilter_by_keys(df, df.id, spark.range(10)).count() == 10
    assert (
        joins.prefilter_by_keys(
            df, df.id, spark.range(joins.MAX_FILTER_VALUES + 1)
        ).count()
        == 5000
    )


def test_scratch_path_is_under_configured_directory(spark):
    configured_dir = spark.conf.get(
        execution.CHECKPOINT_SETTING, None
    ) or execution.get_shared_dir(spark)
    assert execution.new_scratch_path(spark, "test").startswith(configured_dir)


def test_jobs_leave_session_config_unchanged(spark, warehouse, small_tables):
    original_conf = spark.conf.getAll
    warehouse.replace(
        tables.SILVER_CITIES,
        execution.materialize(read_input(spark, small_tables, "city_catalogue")),
    )
    assert spark.conf.getAll == original_conf


def test_defaults_apply_until_last_overlapping_context_exits(spark):
    original_conf, first_context, second_context = spark.conf.getAll, *[
        execution.small_file_defaults(spark) for _ in range(2)
    ]
    first_context.__enter__()
    with second_context:
        active_conf = spark.conf.getAll
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll == active_conf != original_conf
    assert spark.conf.getAll == original_conf


def test_explicit_settings_override_defaults(spark, settings):
    settings({"spark.sql.files.openCostInBytes": "1m"})
    assert execution.set_defaults(spark, execution.SMALL_FILE_SETTINGS) == []
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "1m"
