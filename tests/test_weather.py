"""Test weather parsing, daily aggregation, fact tables and time series against small hand-computed cases."""

import json
from datetime import date

import pytest

from fairweather.operators import (
    weather_days,
    weather_documents,
    weather_facts,
    weather_loads,
    weather_quality,
    weather_series,
)
from fairweather.schemas import (
    DAILY_MEASURES,
    DOCUMENT_SCHEMA,
    HOURLY_SCHEMA,
    LOAD_REQUEST_SCHEMA,
    MEASURES,
)
from tests.helpers import collect_sorted_rows
from tests.made_up import (
    parse_timestamp,
    make_document,
    make_df,
    hour,
    make_weather_body,
    make_weather_file,
)

AS_OF = date(2027, 1, 5)
NOON_READING = ("2026-06-30T12:00", 30, 1.5, 8, 3600)


def test_backfill_overrides_entire_day_and_all_null_sum_is_zero(spark):
    backfill_body = make_weather_body(
        ("2026-06-29T00:00", 18, None, 0, 0),
        ("2026-06-29T12:00", 26, None, 6, 1800),
        ("2026-06-30T00:00", 19, 0.5, None, 0),
    )
    files = [
        make_weather_file("arden", "2026-06", make_weather_body(NOON_READING)),
        make_weather_file("arden", "backfill_x", backfill_body),
    ]
    parsed_df = weather_documents.digest(make_df(spark, DOCUMENT_SCHEMA, files))
    daily_df = weather_days.silver_days(
        weather_documents.extract_accepted_days(parsed_df)
    )

    assert collect_sorted_rows(daily_df, "date", *DAILY_MEASURES) == [
        (date(2026, 6, 29), 1800, 22, 26, 18, 0, 6),
        (date(2026, 6, 30), 0, 19, 19, 19, 0.5, None),
    ]
    assert collect_sorted_rows(weather_facts.monthly_fact(daily_df, AS_OF)) == [
        ("arden", "06_2026", 0.25, 20.5, 26, 18, 0.25, 6)
    ]


def test_malformed_documents_get_first_matching_rejection_reason(spark):
    # These malformed documents are synthetic.
    bad_time_body = make_weather_body(NOON_READING, ("2026-02-30T00:00", 1, 1, 1, 1))
    cases = {
        "cut_off": (make_weather_body(NOON_READING)[:-1], "bad_json"),
        "empty": ("", "bad_json"),
        "error": ('{"error": true}', "missing_array"),
        "null_array": (
            make_weather_body(NOON_READING).replace("[1.5]", "null"),
            "missing_array",
        ),
        "longer_array": (bad_time_body.replace("[1.5", "[0, 1.5"), "unequal_lengths"),
        "february_30": (bad_time_body, "bad_time"),
        "no_hours": (make_weather_body(), None),
        "null_time": (make_weather_body((None, 1, 1, 1, 1)), None),
        "odd_members": (
            make_weather_body(NOON_READING, latitude="north", hourly_units=7, extra={}),
            None,
        ),
    }
    files = [
        make_weather_file(name, "2026-06", body) for name, (body, _) in cases.items()
    ]
    documents_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [*files, make_document("bronze/weather/skipped/notes.txt", "")],
    )

    reasons = dict(
        collect_sorted_rows(
            weather_documents.validate_documents(documents_df), "city", "reason"
        )
    )
    assert reasons == {name: reason for name, (_, reason) in cases.items()}
    assert collect_sorted_rows(
        weather_documents.flatten_hours(documents_df), "city", "rain"
    ) == [("odd_members", 1.5)]


def test_null_timestamp_is_dropped_without_shifting_positions(spark):
    documents_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            make_weather_file(
                "arden",
                "x",
                make_weather_body(NOON_READING, (None, 1, 1, 1, 1), NOON_READING),
            )
        ],
    )
    assert collect_sorted_rows(
        weather_documents.flatten_hours(documents_df), "position"
    ) == [(1,), (3,)]


def test_assembled_document_contains_all_hours_in_order_and_preserves_nulls(spark):
    hourly_rows = [
        hour("2025-01-01", 0.1),
        hour("2024-03-31T01:00", None, 1e-7),
        hour("2024-02-29T23:00", -4, 0, 2, 60),
    ]
    keyed_df = (
        make_df(spark, HOURLY_SCHEMA, hourly_rows * 2)
        .withColumnRenamed("city", "object_key")
        .repartition(3)
    )
    locations_df = make_df(
        spark,
        "object_key string, latitude double, longitude double",
        [("arden", 1.0, 2.0)],
    )
    chunks = weather_documents.assemble(keyed_df, locations_df).collect()

    series = json.loads("".join(chunk.body for chunk in chunks))["hourly"]
    sorted_rows = sorted(hourly_rows * 2, key=lambda row: row["ts"])
    assert [parse_timestamp(time) for time in series.pop("time")] == [
        row["ts"] for row in sorted_rows
    ]
    assert series == {name: [row[name] for row in sorted_rows] for name in MEASURES}
    assert chunks[-1][3:] == (6, sorted_rows[0]["ts"], sorted_rows[-1]["ts"])


def test_seasonal_fact_weights_days_equally_and_includes_window_start(spark):
    temperatures = {
        "2024-01-04": 99,
        "2024-01-05": 0,
        "2025-01-01": 6,
        "2025-01-02": 6,
        "2028-01-01": 8,
    }
    daily_df = weather_days.aggregate_daily_weather(
        make_df(
            spark, HOURLY_SCHEMA, [hour(*reading) for reading in temperatures.items()]
        )
    )
    assert collect_sorted_rows(
        weather_facts.seasonal_fact(daily_df, AS_OF), "month", "avg_temperature_celsius"
    ) == [(1, 5)]


def test_deduplication_ranks_loads_by_max_load_time_across_all_days(spark):
    hourly_rows = [
        hour("2026-01-01", 1, file="a", loaded="2026-02-01"),
        hour("2026-01-02", 1, file="a", loaded="2026-04-01"),
        hour("2026-01-01", 2, file="b", loaded="2026-03-01"),
    ]
    daily_df = weather_days.deduplicate_by_load_time(
        weather_days.aggregate_daily_with_load_time(
            make_df(spark, HOURLY_SCHEMA, hourly_rows)
        )
    )
    assert collect_sorted_rows(daily_df, "source_file") == [("a",), ("a",)]


def test_seasonal_history_uses_only_rows_loaded_as_of_run_date(spark):
    hourly_rows = [
        hour("2026-06-01T00:00", 10, file="a", loaded="2026-08-05T23:59"),
        hour("2026-06-01T01:00", 20, file="a", loaded="2026-08-06"),
        hour("2026-06-01T02:00", 40, file="b", loaded="2026-10-01"),
    ]
    run_dates = [date(2026, month, 5) for month in (7, 8, 9, 10)]
    history_df = weather_facts.seasonal_history(
        make_df(spark, HOURLY_SCHEMA, hourly_rows), run_dates
    )
    assert collect_sorted_rows(
        history_df, "run_date", "avg_temperature_celsius"
    ) == list(zip(run_dates[1:], (10, 15, 40)))


def test_seasonal_history_includes_late_rows_only_while_their_load_takes_precedence(
    spark,
):
    hourly_rows = [
        hour("2026-06-01T00:00", 10, rain=1, file="a", loaded="2026-07-01"),
        hour("2026-06-01T00:00", None, file="b", loaded="2026-08-01"),
        hour("2026-06-01T01:00", 99, rain=9, file="a", loaded="2026-09-01"),
        *[hour("2026-06-01T01:00", 20, rain=2, file="b", loaded="2026-10-01")] * 2,
        hour("2026-06-01T02:00", 50, rain=3, file="b", loaded="2026-11-01"),
    ]
    run_dates = [date(2026, month, 5) for month in range(7, 13)]
    history_df = weather_facts.seasonal_history(
        make_df(spark, HOURLY_SCHEMA, hourly_rows), run_dates
    )
    expected_metrics = [(10, 1), (None, 0), (None, 0), (20, 4), (30, 7), (30, 7)]
    assert collect_sorted_rows(history_df) == [
        (run_date, "arden", 6, 1, *metrics)
        for run_date, metrics in zip(run_dates, expected_metrics)
    ]


def test_requests_extract_inclusive_date_ranges_from_highest_precedence_loads(spark):
    requests = [
        (1, "Arden", "backfill", AS_OF, date(2024, 1, 31), date(2024, 2, 1)),
        (2, "ARDEN", "monthly", date(2024, 3, 31), date(2020, 1, 1), None),
        (3, "Arden", "backfill", AS_OF, date(2024, 2, 2), date(2024, 2, 1)),
        (4, "Arden ", "backfill", AS_OF, None, None),
    ]
    hourly_rows = [
        hour("2024-01-30T23:00", 1),
        hour("2024-01-31T00:00", 2),
        hour("2024-02-01T00:00", 3),
        hour("2024-02-01T23:00", 4, file="b"),
        hour("2024-02-02T00:00", 5),
    ]
    loads_df = weather_loads.plan_requests(
        make_df(spark, LOAD_REQUEST_SCHEMA, requests * 2)
    )
    extracted_df = weather_loads.extract_periods(
        make_df(spark, HOURLY_SCHEMA, hourly_rows), loads_df, "request_id"
    )
    assert collect_sorted_rows(extracted_df, "request_id", "temperature_2m") == [
        (1, 2),
        (1, 4),
        (2, 4),
        (2, 5),
    ]


def test_interpolates_gaps_of_up_to_six_hours_across_midnight(spark):
    valid_readings = {
        "2025-12-31T21:00": 0,
        "2026-01-01T04:00": 7,
        "2026-01-01T12:00": 1,
        "2026-01-03T00:00": 5,
    }
    invalid_readings = {
        "2025-12-31T20:00": None,
        "2026-01-01T01:00": -99.9,
        "2026-01-03T01:00": None,
    }
    hourly_df = make_df(
        spark,
        HOURLY_SCHEMA,
        [hour(*reading) for reading in (valid_readings | invalid_readings).items()],
    )

    interpolated_rows = collect_sorted_rows(
        weather_series.interpolate_short_gaps(hourly_df),
        "ts",
        "temperature_2m",
        "gap_hours",
    )
    assert [
        (ts.hour, round(value, 9), gap_hours)
        for ts, value, gap_hours in interpolated_rows
    ] == [((21 + step) % 24, step, 6) for step in range(1, 7)]
    with pytest.raises(ValueError):
        weather_series.interpolate_short_gaps(hourly_df, max_hours=24)


def test_dry_spell_ends_at_missing_day_or_null_rainfall(spark):
    rain_by_day = {1: 0, 2: 0.99, 3: 0, 4: None, 5: 0, 6: 0, 8: 0, 9: 0, 10: 0, 11: 1.0}
    hourly_df = make_df(
        spark,
        HOURLY_SCHEMA,
        [hour(f"2026-01-{day:02}", rain=amount) for day, amount in rain_by_day.items()],
    )
    dry_spells = collect_sorted_rows(
        weather_series.find_dry_spells(hourly_df), "start_date", "end_date"
    )
    assert [(start.day, end.day) for start, end in dry_spells] == [(1, 3), (8, 10)]


def test_rolling_window_spans_calendar_days_not_rows(spark):
    hourly_df = make_df(
        spark,
        HOURLY_SCHEMA,
        [hour("2026-01-01", 2), hour("2026-01-07", 4), hour("2026-01-08", 8)],
    )
    rolling_df = weather_series.compute_rolling_metrics(
        weather_days.aggregate_daily_weather(hourly_df)
    )
    assert collect_sorted_rows(rolling_df, "days_30d", "avg_temperature_7d") == [
        (1, 2),
        (2, 3),
        (3, 6),
    ]


def test_missing_ranges_include_start_and_end_dates(spark):
    hourly_rows = [
        hour("2026-01-03"),
        hour("2020-01-01", city="early"),
        hour("2030-01-01", city="late"),
    ]
    gaps_df = weather_quality.find_missing_ranges(
        make_df(spark, HOURLY_SCHEMA, hourly_rows), date(2026, 1, 1), date(2026, 1, 4)
    )
    assert collect_sorted_rows(gaps_df, "city", "label", "missing_days") == [
        ("arden", "backfill_2026-01-01_to_2026-01-02", 2),
        ("arden", "backfill_2026-01-04_to_2026-01-04", 1),
        ("early", "backfill_2026-01-01_to_2026-01-04", 4),
        ("late", "backfill_2026-01-01_to_2026-01-04", 4),
    ]


def test_row_is_late_if_loaded_after_its_monthly_run_date(spark):
    hourly_rows = [
        hour("2026-01-31T23:00", loaded=loaded_at)
        for loaded_at in ("2026-02-05T23:59", "2026-02-06T00:00")
    ]
    arrivals_df = weather_quality.arrivals_per_load(
        make_df(spark, HOURLY_SCHEMA, hourly_rows)
    )
    assert collect_sorted_rows(arrivals_df, "load_date", "late_rows") == [
        (date(2026, 2, 5), 0),
        (date(2026, 2, 6), 1),
    ]
