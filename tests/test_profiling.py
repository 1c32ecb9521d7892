"""Test exact profiling statistics against NumPy, and approximate ones against exact counts."""

import bisect
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fairweather.operators import profiling, sketches
from fairweather.plans import audit
from fairweather.queries import activities, climate, places
from fairweather.queries.activities_sql import SILVER_FEATURES_SQL
from fairweather.queries.common_sql import MEASURE_LIST, distinct_tags_sql
from tests.helpers import collect_sorted_rows, run_sql
from tests.made_up import make_df


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = make_df(
        spark,
        "text string, number double",
        [("", float("nan")), ("NA", None), (None, 1.0)],
    )
    profile_df = profiling.profile_columns(df)
    assert collect_sorted_rows(profile_df) == [
        ("number", 2, "double", 3, 1, 2),
        ("text", 1, "string", 3, 2, 1),
    ]


def test_quartiles_are_exact_across_multiple_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    rng = random.Random(2)
    values = [rng.gauss(1e6, 3) for _ in range(2000)] + [1e6] * 1000
    df = make_df(
        spark,
        "many double, one int, none int",
        [(value,) for value in values] + [(None, 4)],
    )

    many_stats, none_stats, one_stats = (
        row[2:]
        for row in collect_sorted_rows(profiling.describe_numeric({"table": df}))
    )
    quantiles = np.percentile(values, [0, 25, 50, 75, 100])
    assert many_stats == pytest.approx(
        (3000, np.mean(values), np.std(values, ddof=1), *quantiles), rel=1e-12
    )
    assert none_stats == (0, *[None] * 7)
    assert one_stats == (1, 4, None, 4, 4, 4, 4, 4)


def test_describe_columns_handles_nulls_nan_duplicates_and_empty_tables(spark):
    large_int, nan = 2**53, float("nan")
    rows = [
        (1, "a", large_int, 1.0),
        (1, "A", large_int + 1, nan),
        (None, "", None, 3.0),
        (None, None, None, None),
    ]
    df = make_df(
        spark, "id int, text string, `large.number` bigint, value double", rows
    )
    summary_df = profiling.describe_columns(
        {"odd": df, "empty": df.limit(0)}, identifiers=["id"]
    )

    null_stats = [None] * 7
    assert collect_sorted_rows(summary_df) == [
        ("empty", "id", 0, 0, 0, 0, *null_stats),
        ("empty", "large.number", 0, 0, 0, 0, *null_stats),
        ("empty", "text", 0, 0, 0, 0, *null_stats),
        ("empty", "value", 0, 0, None, None, *null_stats),
        ("odd", "id", 4, 2, 1, 2, *null_stats),
        ("odd", "large.number", 4, 2, 2, 1, large_int, 0, *[large_int] * 5),
        ("odd", "text", 4, 3, 3, 0, *null_stats),
        ("odd", "value", 4, 3, None, None, 2, pytest.approx(2**0.5), 1, 1.5, 2, 2.5, 3),
    ]
    text_summary_df = profiling.describe_columns({"odd": df.select("text")})
    assert collect_sorted_rows(text_summary_df) == [
        ("odd", "text", 4, 3, 3, 0, *null_stats)
    ]


def test_profile_scans_table_once_and_preview_reads_at_most_one_partition(
    spark, warehouse, monkeypatch, caplog
):
    partitions_read = spark.sparkContext.accumulator(0)

    def count_partition_read(rows):
        partitions_read.add(1)
        return rows

    rdd = spark.sparkContext.parallelize(
        [(f"city{n}", n) for n in range(40)], 20
    ).mapPartitions(count_partition_read)
    monkeypatch.setattr(
        warehouse, "read", lambda _: rdd.toDF("city string, population bigint")
    )
    with caplog.at_level("INFO", audit.log.name):
        audit.profile(warehouse, "gold/dim_city", preview_rows=1)
    assert 20 <= partitions_read.value <= 21 and caplog.text.count("gold/dim_city") == 1


def test_duplicate_checks_treat_nulls_as_equal(spark):
    df = make_df(
        spark, "name string", [("a",), ("b",), ("b",), ("B",), (None,), (None,)]
    )
    assert collect_sorted_rows(profiling.repeated_values(df, "name")) == [(6, 3, 2)]
    assert profiling.value_counts(df, "name").collect() == [
        ("b", 2),
        ("B", 1),
        ("a", 1),
    ]
    with pytest.raises(profiling.DuplicateKeyError):
        profiling.require_unique(df.filter("name IS NULL"), ["name"])


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""
    SELECT city, name, list(value ORDER BY value) AS sorted FROM (UNPIVOT weather_hourly ON {MEASURE_LIST}) GROUP BY ALL
    """
    groups = {
        (row["city"], row["name"]): row["sorted"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    estimates = climate.approx_weather_quartiles(spark, data_dir).collect()

    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.city, row.measure]
        assert row.value_count == len(values)
        for name, quantile in profiling.QUARTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
    SELECT kind, count(*), count(DISTINCT id), count(DISTINCT name)
    FROM (SELECT *, unnest({distinct_tags_sql("kinds")}) AS kind FROM ({SILVER_FEATURES_SQL})) GROUP BY kind ORDER BY kind
    """
    expected = [tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()]
    for estimate, exact in zip(
        collect_sorted_rows(activities.approx_distinct_pois(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def assert_frequent_names(estimates: dict[str, int], exact_counts: Counter) -> None:
    row_count = exact_counts.total()
    assert {
        name for name, count in exact_counts.items() if count >= 0.001 * row_count
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert (
            exact_counts[name] >= 0.0005 * row_count
            and abs(estimate - exact_counts[name]) <= 0.0005 * row_count
        )


def test_frequent_names_are_reported(spark, data_dir):
    names = run_sql("SELECT name FROM poi_places WHERE name != ''", data_dir)[
        "name"
    ].to_pylist()
    assert_frequent_names(
        dict(places.approx_frequent_names(spark, data_dir).collect()), Counter(names)
    )


def test_frequent_names_are_reported_when_cardinality_exceeds_sketch_capacity(spark):
    name_col = expr(
        "if(id % 3 = 0, floor(1000 / (id % 997 + 1)) + id % 2 * (id % 200), -id)"
    ).cast("string")
    names_df = spark.range(300_000, numPartitions=6).select(name_col.alias("name"))
    assert_frequent_names(
        dict(sketches.estimate_frequent_names(names_df).collect()),
        Counter(names_df.toArrow()["name"].to_pylist()),
    )
