"""Unit tests for column expressions. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from fairweather.functions import (
    dates,
    geo,
    keys,
    names,
    numbers,
    payloads,
    tags,
    weather,
)
from fairweather.schemas import INT, make_struct
from tests.made_up import parse_timestamp, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column expression maps each input to its expected value."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert dict(df.select("value", expression("value")).collect()) == cases

    return assert_expression


def test_city_slug_preserves_accents_and_punctuation_and_does_not_trim(check):
    check(
        keys.city_slug,
        {
            "São Paulo": "são_paulo",
            " Xi'an+1 ": "_xi'an+1_",
            "İzmir": "İzmir".lower(),
            None: None,
        },
    )


def test_is_json_key_requires_exact_suffix(check):
    check(
        keys.is_json_key,
        {"a.json": True, "a.JSON": False, "a.json.tmp": False, "a.json\n": False},
    )


def test_key_label_handles_city_slug_with_underscores(check):
    check(
        keys.key_label,
        {
            "bronze/weather/a_(b)/a_(b)_2024-02.json": "2024-02",
            "bronze/weather/A/a_2024-02.json": None,
            "bronze/weather/a/a_2024-02.txt": None,
        },
    )


def test_label_period_requires_valid_dates(check):
    check(
        keys.label_period,
        {
            "2024-02": ("monthly", date(2024, 2, 1), date(2024, 2, 29)),
            "backfill_2024-03-01_to_2023-01-31": (
                "backfill",
                date(2024, 3, 1),
                date(2023, 1, 31),
            ),
            "backfill_2023-02-29_to_2024-01-01": None,
            "2024-13": None,
            "2024-2": None,
        },
    )


def test_previous_month_bounds_handles_year_boundary_and_leap_day(check):
    cases = {
        date(2027, 1, 5): (date(2026, 12, 1), date(2026, 12, 31)),
        date(2024, 3, 31): (date(2024, 2, 1), date(2024, 2, 29)),
    }
    check(lambda day: struct(*dates.previous_month_bounds(day)), cases, "date")


def test_subtract_years_clamps_leap_day_to_february_28(check):
    check(
        lambda day: dates.subtract_years(col(day), 3),
        {date(2024, 2, 29): date(2021, 2, 28)},
        "date",
    )


def test_month_year_is_zero_padded(check):
    check(
        dates.month_year,
        {date(2024, 3, 1): "03_2024", date(1999, 12, 31): "12_1999", None: None},
        "date",
    )


def test_parse_minute_requires_valid_timestamp_in_exact_format(check):
    malformed = [
        "2024-02-30T00:00",
        "2024-03-31T24:00",
        "2024-3-31T23:00",
        "2024-03-31 23:00",
        "2024-03-31T23:00Z",
        "",
    ]
    check(
        dates.parse_minute,
        {"2024-03-31T01:30": parse_timestamp("2024-03-31T01:30")}
        | dict.fromkeys(malformed),
    )


def test_format_minute_preserves_time_in_session_time_zone_dst_gap(check):
    check(
        dates.format_minute,
        {parse_timestamp("2024-03-31T01:00"): "2024-03-31T01:00"},
        "timestamp_ntz",
    )


def test_number_parsers_accept_only_plain_numeric_strings(check):
    invalid_numbers = ["NaN", "inf", "1d", "n/a", " 1", "1e999"]
    check(
        numbers.plain_double,
        {"-1.5": -1.5, "1e3": 1000.0} | dict.fromkeys(invalid_numbers),
    )
    check(
        numbers.plain_integer, {"+12": 12} | dict.fromkeys(["12.0", "12,500", "9" * 20])
    )
    check(
        lambda text: numbers.plain_integer(text, zero_fraction=True),
        {"123.0": 123, "123.5": None},
    )


def test_grid_cell_rounds_half_away_from_zero(check):
    check(
        lambda lat: geo.grid_cell(lat, lat)["cell_lat"],
        {0.5005: 0.501, -0.0005: -0.001, None: None},
        "double",
    )


def test_haversine_distance_handles_antimeridian_and_antipodes(spark):
    pairs_df = make_df(
        spark,
        "a double, b double, c double, d double",
        [(0, 179.99, 0, -179.99), (12.3, 4, -12.3, -176)],
    )
    distances = [
        row[0] for row in pairs_df.select(geo.haversine_distance_m(*"abcd")).collect()
    ]
    assert distances == pytest.approx([2223.9, 20_015_114], rel=1e-4)


def test_parse_json_object_requires_single_well_formed_object(check):
    malformed = [
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '{"b": NaN}',
    ]
    malformed += ['{"a": 1},null]}', '{"a": 1},null],"b":[1']
    well_formed = {
        '\n{"a": 1, "b": [2]}\n': (1,),
        "{}": (None,),
        '{"a": "text"}': (None,),
    }
    check(
        lambda text: payloads.parse_json_object(text, make_struct(a=INT)),
        well_formed | dict.fromkeys(malformed),
    )


def test_csv_records_does_not_split_on_quoted_newlines(check):
    check(
        payloads.csv_records,
        {'a,b\r\n"x\r\n""y""",\\\n,\n': ["a,b", '"x\r\n""y""",\\', ","]},
    )


def test_parse_csv_record_preserves_field_text(check):
    cases = {
        '"""\0\\", NA ': ('"\0\\', " NA "),
        '"",': (None, None),
        '#,"\r\n"': ("#", "\r\n"),
    }
    check(lambda record: payloads.parse_csv_record(record, ["a", "b"]), cases)


def test_tag_list_parsing(check):
    check(
        tags.tag_array,
        {" a , b c,,a": ["a", "b c", "", "a"], "": [""], "\ta": ["\ta"], None: None},
    )
    check(tags.tag_set, {"b, a,,b,A": ["A", "a", "b"]})
    check(
        tags.categories_of,
        {"sport, Historic,accommodations,sport": ["sport"], None: []},
    )


def test_name_tokenisation_and_word_prefixes(check):
    check(
        names.name_words,
        {
            "The Tówer of ARDEN!": ["tower", "arden"],
            "Замок №2": ["замок", "2"],
            "🏰": [],
        },
    )
    check(names.leading_words, {"a b  c": ["a", "a b", "a b ", "a b  c"]})


def test_is_dry_tolerates_floating_point_error_at_threshold(check):
    check(weather.is_dry, {0.9999999999999999: False, 0.99: True}, "double")
