"""Test the models against brute-force reference results and held-out data."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fairweather.functions.tags import CATEGORIES
from fairweather.models import (
    categories,
    climate_types,
    similar_climates,
    temperature_cycle,
    uv_imputation,
)
from fairweather.operators.weather_days import aggregate_daily_weather
from fairweather.queries import models
from fairweather.queries.common_sql import WINNING_HOURS_SQL
from fairweather.queries.weather_sql import DAILY_WEATHER_SQL, SEASONAL_FACT_SQL
from fairweather.schemas import HOURLY_SCHEMA, PLACE_SCHEMA
from fairweather.sources.inputs import read_input
from tests.helpers import (
    assert_same_frames,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import make_df, hour, place

PROFILE_SCHEMA = "city string, profile array<double>"


def compute_expected_profiles(data_dir: str) -> dict[str, np.ndarray]:
    sql = f"""
    SELECT city, list(avg_temperature_celsius ORDER BY month) AS profile FROM ({SEASONAL_FACT_SQL})
    GROUP BY city HAVING count(avg_temperature_celsius) = 12
    """
    return {
        row["city"]: np.array(row["profile"])
        for row in run_sql(sql, data_dir).to_pylist()
    }


def precision_at_five(neighbours: list, profiles: dict[str, np.ndarray]) -> float:
    points = np.array(list(profiles.values()))
    assert Counter(row.city for row in neighbours) == dict.fromkeys(profiles, 5)
    assert len(
        {
            (row.city, row.similar_city)
            for row in neighbours
            if row.city != row.similar_city
        }
    ) == len(neighbours)
    hits = 0
    for row in neighbours:
        assert row.distance == pytest.approx(
            np.linalg.norm(profiles[row.city] - profiles[row.similar_city])
        )
        hits += (
            row.distance
            <= np.partition(np.linalg.norm(points - profiles[row.city], axis=1), 5)[5]
            + 1e-9
        )
    return hits / len(neighbours)


def test_similar_climates_are_exact_within_one_block(spark, large_tables):
    neighbours = models.similar_climate_cities(spark, large_tables).collect()
    assert precision_at_five(neighbours, compute_expected_profiles(large_tables)) == 1


def test_similar_climates_have_high_precision_with_many_blocks_and_duplicates(spark):
    rng = np.random.default_rng(4)
    season = np.cos(np.arange(12) * math.pi / 6)
    curves = (
        rng.uniform(-5, 30, (3000, 1))
        + rng.uniform(-15, 15, (3000, 1)) * season
        + rng.normal(0, 0.7, (3000, 12))
    )
    curves[:500] = curves[0]
    profiles = {f"city_{i}": curve for i, curve in enumerate(curves)}

    neighbours = similar_climates.find_similar_profiles(
        make_df(spark, PROFILE_SCHEMA, profiles.items()), block_rows=128
    ).collect()
    assert precision_at_five(neighbours, profiles) >= 0.95


@pytest.mark.parametrize("cities", [0, 1, 3])
def test_similar_climates_return_all_pairs_for_small_inputs(spark, cities):
    profiles_df = make_df(
        spark, PROFILE_SCHEMA, [(f"city_{i}", [float(i)] * 12) for i in range(cities)]
    )
    assert similar_climates.find_similar_profiles(profiles_df).count() == cities * (
        cities - 1
    )


def test_climate_clusters_are_compact_and_assign_cities_to_nearest_centroid(
    spark, large_tables
):
    profiles = compute_expected_profiles(large_tables)
    assignments = models.climate_clusters(spark, large_tables).collect()
    points = np.array([profiles[row.city] for row in assignments])
    labels = np.array([row.cluster for row in assignments])
    assert len(assignments) == len(profiles) and set(labels) == set(range(5))

    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(5)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(assignments)), labels]
    assert [row.distance for row in assignments] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_few_distinct_profiles_get_one_cluster_each(spark, distinct):
    rows = [
        (f"{level}/{i}", [float(level)] * 12)
        for level in range(distinct)
        for i in range(1 if level else 200)
    ]
    clustered_df = climate_types.cluster_profiles(make_df(spark, PROFILE_SCHEMA, rows))
    assert collect_sorted_rows(clustered_df.drop("city").distinct()) == [
        (cluster, 0) for cluster in range(distinct)
    ]


def test_cycle_and_trend_match_least_squares(spark, medium_tables):
    daily_pdf = (
        run_sql(DAILY_WEATHER_SQL, medium_tables)
        .to_pandas()
        .dropna(subset="daily_avg_temperature")
    )
    expected = {}
    for city, city_pdf in daily_pdf.groupby("city"):
        if city_pdf.month_year.nunique() >= 12 and city_pdf.month.nunique() >= 6:
            years = (
                np.array([(day - date(2023, 1, 1)).days for day in city_pdf.date])
                / 365.25
            )
            design_matrix = np.column_stack(
                [
                    years**0,
                    years,
                    np.sin(2 * math.pi * years),
                    np.cos(2 * math.pi * years),
                ]
            )
            (intercept, trend, *cycle), (sse,), *_ = np.linalg.lstsq(
                design_matrix, city_pdf.daily_avg_temperature
            )
            expected[city] = pytest.approx(
                (
                    len(city_pdf),
                    intercept,
                    trend,
                    math.hypot(*cycle),
                    math.sqrt(sse / len(city_pdf)),
                )
            )

    fits = models.seasonal_trend_fit(spark, medium_tables).collect()
    assert expected and {row.city: row[1:] for row in fits} == expected


def test_constant_temperature_has_no_cycle_and_short_history_is_skipped(spark):
    days = [str(date(2024, 1, 15) + timedelta(days=30 * i)) for i in range(12)]
    hours = [hour(day, 7) for day in days] + [
        hour(day, 7 if i else None, city="short") for i, day in enumerate(days)
    ]
    (fit,) = temperature_cycle.fit_cycle_and_trend(
        aggregate_daily_weather(make_df(spark, HOURLY_SCHEMA, hours))
    ).collect()
    assert fit == ("arden", 12, 7, 0, 0, 0)


def test_forecast_beats_city_mean_baseline(spark, medium_tables):
    forecast_pdf = models.temperature_outlook(spark, medium_tables).toPandas()
    baseline_sql = f"""
    SELECT city, avg(daily_avg_temperature) AS level FROM ({DAILY_WEATHER_SQL})
    WHERE date < '2026-07-01' AND daily_avg_temperature IS NOT NULL GROUP BY city HAVING count(DISTINCT month) >= 6
    """
    baseline_pdf = run_sql(baseline_sql, medium_tables).to_pandas()
    assert (
        len(forecast_pdf) == 184 * len(baseline_pdf)
        and np.isfinite(forecast_pdf.predicted_temperature).all()
    )

    test_pdf = forecast_pdf.merge(baseline_pdf).dropna()
    mae = (
        test_pdf[["predicted_temperature", "level"]]
        .sub(test_pdf.actual_temperature, axis=0)
        .abs()
        .mean()
    )
    assert len(test_pdf) >= 300 and mae.predicted_temperature <= 0.75 * mae.level


def test_future_data_does_not_leak_into_forecast(spark, medium_tables):
    daily_df = aggregate_daily_weather(
        read_input(spark, medium_tables, "weather_hourly")
    )
    start = date(2026, 7, 1)
    with_future_df = temperature_cycle.forecast_temperature(daily_df, start, start)
    without_future_df = temperature_cycle.forecast_temperature(
        daily_df.filter(daily_df.date < start), start, start
    )
    assert_same_frames(
        with_future_df.drop("actual_temperature"),
        without_future_df.drop("actual_temperature"),
    )


UV_HOURS_SQL = f"""
SELECT city, ts, day(ts) IN (10, 20, 30) AS held_out, avg(uv_index) FILTER (uv_index BETWEEN 0 AND 25) AS actual_uv
FROM ({WINNING_HOURS_SQL}) GROUP BY city, ts
"""


@pytest.mark.parametrize("inputs", ["medium_tables", "odd_tables", "empty_tables"])
def test_uv_is_predicted_for_exactly_the_missing_and_held_out_hours(
    spark, request, inputs
):
    data_dir = request.getfixturevalue(inputs)
    imputed = models.uv_index_imputation(spark, data_dir).toArrow()
    expected = run_sql(
        f"SELECT * FROM ({UV_HOURS_SQL}) WHERE held_out OR actual_uv IS NULL", data_dir
    )
    assert_same_rows(imputed.drop_columns("predicted_uv"), expected)
    assert all(0 <= value <= 25 for value in imputed["predicted_uv"].to_pylist())


def test_uv_model_halves_baseline_error_without_leaking_held_out_values(
    spark, medium_tables
):
    hourly_df = read_input(spark, medium_tables, "weather_hourly")
    imputed_df = uv_imputation.impute_uv(hourly_df)
    test_pdf = imputed_df.filter("held_out").dropna().toPandas()
    train_mean = run_sql(
        f"SELECT avg(actual_uv) FROM ({UV_HOURS_SQL}) WHERE NOT held_out", medium_tables
    )[0][0].as_py()
    assert (test_pdf.predicted_uv - test_pdf.actual_uv).abs().mean() <= 0.5 * (
        train_mean - test_pdf.actual_uv
    ).abs().mean()

    altered_df = hourly_df.withColumn(
        "uv_index", expr("if(day(ts) % 10 = 0, 20, uv_index)")
    )
    assert_same_frames(
        uv_imputation.impute_uv(altered_df).drop("actual_uv"),
        imputed_df.drop("actual_uv"),
    )


def test_uv_prediction_is_zero_without_training_data(spark):
    imputed_df = uv_imputation.impute_uv(
        make_df(spark, HOURLY_SCHEMA, [hour("2026-01-10", uv=3), hour("2026-01-11")])
    )
    assert collect_sorted_rows(imputed_df, "predicted_uv") == [(0,), (0,)]


def test_name_classifier_beats_majority_class_baseline(spark, medium_tables):
    pois = run_sql(
        "SELECT DISTINCT xid, kinds FROM poi_places WHERE name != ''", medium_tables
    ).to_pylist()
    labels = {
        row["xid"]: {tag.strip(" ") for tag in (row["kinds"] or "").split(",")}
        & set(CATEGORIES)
        for row in pois
    }
    held_out = {xid for xid, kinds in labels.items() if kinds and xid[-1] in "05"}
    ((majority_class, _),) = Counter(
        kind for xid in labels.keys() - held_out for kind in labels[xid]
    ).most_common(1)

    predictions = models.poi_category_from_name(spark, medium_tables).collect()
    assert sorted(row.xid for row in predictions) == sorted(
        xid for xid in labels if xid in held_out or not labels[xid]
    )
    assert all(
        row.is_correct
        == (row.predicted_kind in labels[row.xid] if labels[row.xid] else None)
        for row in predictions
    )
    assert len({(row.name, row.predicted_kind) for row in predictions}) == len(
        {row.name for row in predictions}
    )
    baseline_accuracy = np.mean([majority_class in labels[xid] for xid in held_out])
    assert (
        np.mean([row.is_correct for row in predictions if row.held_out])
        >= baseline_accuracy + 0.3
    )


def test_name_classifier_ignores_held_out_labels_and_falls_back_to_majority_class(
    spark,
):
    train_places = {
        "1": ("Old Fort", "historic"),
        "2": ("Fort Bay", "historic"),
        "3": ("Arena", " sport"),
    }
    test_places = {
        "10": ("Arena", "historic"),
        "15": ("Arena", "historic"),
        "6": ("🏰", None),
        "7": ("", None),
    }
    rows = [
        place(xid, name=name, kinds=kinds)
        for xid, (name, kinds) in (train_places | test_places).items()
    ]
    predictions_df = categories.categorise_by_name(
        make_df(spark, PLACE_SCHEMA, rows * 2), ("sport", "historic")
    )
    assert collect_sorted_rows(predictions_df, "xid", "predicted_kind") == [
        ("10", "sport"),
        ("15", "sport"),
        ("6", "historic"),
    ]


def test_name_classifier_accepts_empty_places_but_requires_hierarchy(
    spark, empty_tables
):
    assert (
        categories.categorise_by_name(
            make_df(spark, PLACE_SCHEMA, []), CATEGORIES
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="top-level kinds"):
        models.poi_category_from_name(spark, empty_tables)


@pytest.mark.parametrize(
    "query", [models.seasonal_trend_fit, models.temperature_outlook]
)
def test_temperature_models_return_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
