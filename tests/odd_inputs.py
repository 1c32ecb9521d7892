"""Small input tables made up almost entirely of edge cases. All data, including malformed records, is synthetic."""

import itertools
import random
from datetime import date, timedelta

from fairweather.schemas import LOAD_REQUEST_SCHEMA
from tests.made_up import (
    make_activity_file,
    city,
    make_document,
    make_feature,
    make_gazetteer_place,
    hour,
    place,
    make_weather_body,
    make_weather_file,
)

CSV_HEADER = "city_id,city,lat,lng,country,iso2,admin_name,population"

# Names that need special handling in a slug, a file name or a CSV field.
CITY_NAMES = (
    "São Vento",
    "ARDEN",
    "Arden",
    "Arden ",
    "Xi'an+1 (b)",
    " Lead",
    ".Dot",
    "A:B",
    "100% [x]*?",
    'Q"u,o\\',
    "Ya",
)
COORDINATES = (
    (0.0, 179.995),
    (0.0, -179.995),
    (89.99, 10.0),
    (89.99, -170.0),
    (0.5005, -0.0005),
    (48.2, 16.37),
)
TAG_LISTS = (
    "historic, forts,historic",
    "natural",
    " sport ,,Sport",
    "",
    None,
    "keeps",
    "accommodations,other",
)
PLACE_NAMES = (
    "Old Fort",
    "old fort ",
    "Old Fort Keep",
    "Old Forte",
    "",
    " ",
    None,
    'Say "hi",\r\nnow\\',
    "🏰 塔",
    "NA",
)


def make_edge_case_inputs() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "city_catalogue": _make_cities(),
        "catalogue_files": _make_catalogue_files(),
        "gazetteer": _make_gazetteer(),
        "load_requests": _make_load_requests(),
        "weather_hourly": _make_hourly_weather(rng),
        "weather_files": _make_weather_files(),
        "poi_places": _make_places(rng),
        "activity_files": _make_activity_files(rng),
        "poi_kinds": [
            dict(kind=kind, parent_kind=parent)
            for kind, parent in dict(
                historic=None, natural=None, sport=None, forts="historic", keeps="forts"
            ).items()
        ],
    }


def _slugify(name: str) -> str:
    return name.replace(" ", "_").lower()


def _make_cities() -> list[dict]:
    rows = [
        city(i, name, 60_000 * (i % 3), *COORDINATES[i % len(COORDINATES)], iso2="NA")
        for i, name in enumerate(CITY_NAMES)
    ]
    return rows + [
        city(20, None, 900_000, 48.2, 16.37),
        city(21, "Nowhere", 800_000, None, 3.0, country=None),
        city(22, "Beyond", None, 91.0, 181.0, admin_name="two\nlines"),
        city(23, "Arden", 120_000, 48.2, 16.37, country="veldrunia"),
        city(24, "Sao Ventó", 70_000, 0.0, -179.99),
        city(-25, "Zo", 50_000, 0.5, 0.0),
    ]


def _make_catalogue_files() -> list[dict]:
    quoted_header = ",".join(f'"{name}"' for name in CSV_HEADER.split(","))
    return [
        make_document(
            "a.csv",
            f'{CSV_HEADER}\n2,"Ar,den",n/a,1.5,"Line\nbreak",NA,"say ""hi""",123.0\n,No Id,,,,,,\n',
        ),
        make_document(
            "b.csv",
            f'{quoted_header}\r\n"2"," Arden\\","1","2","","NA","x\r\ny","12,500"\r\n30,New,1,2,,,,9999999',
        ),
        make_document(
            "c.csv",
            f"{CSV_HEADER}\n31,First,,,,,,1\n31,Last,,,,,,unknown\n-25,Zo,0.5,0.0,Veldrunia,VD,,50000\n",
        ),
        make_document("d.csv", f"{CSV_HEADER}\n", landed="2026-02-01"),
    ]


def _make_gazetteer() -> list[dict]:
    names = [name.upper() for name in CITY_NAMES if name != "Arden "]
    rows = [
        make_gazetteer_place(100 - i, name, 5, *COORDINATES[i % 4])
        for i, name in enumerate(names)
    ]
    return rows + [
        make_gazetteer_place(1, "arden", None, 48.2, 16.37, country=None),
        make_gazetteer_place(2, "Nowhere", 1, -90.0, 180.0),
        make_gazetteer_place(3, "B", 1, 0.5, 0.01),
    ]


def _make_load_requests() -> list[dict]:
    def make_request(
        request_id, name, load_type, run_date, start=None, end=None
    ) -> dict:
        dates = [day and date.fromisoformat(day) for day in (run_date, start, end)]
        return dict(
            zip(LOAD_REQUEST_SCHEMA.names, (request_id, name, load_type, *dates))
        )

    return [
        make_request(i, name, "monthly", "2027-01-05", "2020-01-01")
        for i, name in enumerate(CITY_NAMES)
    ] + [
        make_request(20, "Arden", "backfill", "2026-12-01"),
        make_request(20, "Arden", "backfill", "2026-12-01"),
        make_request(21, "Arden", "backfill", "2027-01-05", "2024-03-31", "2024-02-29"),
        make_request(
            22, "São Vento", "backfill", "2027-01-05", "2024-02-29", "2024-02-29"
        ),
        make_request(23, "Ya", "Backfill", "2024-03-31", "2024-01-01"),
        make_request(24, "Atlantis", "monthly", "2024-04-05"),
    ]


def _make_hourly_weather(rng: random.Random) -> list[dict]:
    """Generate overlapping loads around a year boundary, a leap day, a DST transition and the job cutoff dates."""
    start_dates = (
        "2023-05-30",
        "2023-12-30",
        "2024-01-03",
        "2024-02-27",
        "2024-03-30",
        "2026-06-29",
        "2026-11-29",
    )
    rows = []
    for slug, start in itertools.product(
        sorted({*map(_slugify, CITY_NAMES), "Uncatalogued"}), start_dates
    ):
        for label in rng.sample(
            [start[:7], "backfill_a", "backfill_ä"], rng.randint(1, 2)
        ):
            rows += _make_weather_load(rng, slug, label, date.fromisoformat(start))
    return rows + [hour("2027-02-01T00:00", city="all_null")] + rows[:1] * 500


def _make_weather_load(
    rng: random.Random, slug: str, label: str, start: date
) -> list[dict]:
    """Generate four days of hourly rows with gaps, duplicates, nulls and out-of-range values."""
    loaded_at = rng.choice(
        ["2024-04-05T23:59", "2026-06-30T23:59", "2026-07-01", "2026-09-05T12:00"]
    )
    rain_values = rng.choice([(0.0, None), (None,), (0.1, 0.0, -5.0, None), (0.0,)])
    reading_choices = [
        (18, 21.5, -3.25, -99.9, None),
        rain_values,
        (0, 4.5, 99, None),
        (900, 7200, None),
    ]
    timestamps = [
        f"{start + timedelta(days=day)}T{hour_of_day:02}:00"
        for day in range(4)
        for hour_of_day in range(24)
    ]
    return [
        hour(
            ts,
            *map(rng.choice, reading_choices),
            city=slug,
            file=f"{slug}_{label}.json",
            loaded=loaded_at,
        )
        for ts in rng.choices(timestamps, k=rng.choice([3, 60]))
    ]


def _make_weather_files() -> list[dict]:
    noon_reading = ("2026-12-30T12:00", 30, 1.5, 8, 3600)
    readings = (
        ("2024-03-31T01:00", 20, None, 0, 0),
        (None, 1, 1, 1, 1),
        noon_reading,
        noon_reading,
    )
    valid_body = make_weather_body(*readings, hourly_units={"rain": "mm"})
    fahrenheit_body = make_weather_body(
        noon_reading, hourly_units={"temperature_2m": "°F", "uv_index": ""}
    )
    return [
        make_weather_file("arden", "2026-11", valid_body),
        make_weather_file(
            "arden",
            "backfill_2023-06-01_to_2026-12-31",
            make_weather_body((noon_reading[0], *[None] * 4)),
        ),
        make_weather_file("Arden", "2026-13", valid_body.replace(", ", ",\n")),
        make_weather_file(
            "xi'an+1_(b)", "backfill_2023-02-30_to_2026-01-01", fahrenheit_body
        ),
        make_weather_file("_lead", "2026-10", valid_body),
        make_weather_file("100%_[x]*?", "2026-10", valid_body),
        make_weather_file("são_vento", "2026-12", valid_body[:-20]),
        make_weather_file("ya", "2026-01", ""),
        make_weather_file("ya", "2026-02", valid_body + " and more"),
        make_weather_file("ya", "2026-03", f"[{valid_body}]"),
        make_weather_file("ya", "2026-04", '{"error": true, "reason": "busy"}'),
        make_weather_file(
            "ya", "2026-05", valid_body.replace('"rain": [', '"rain": [0, ')
        ),
        make_weather_file(
            "ya",
            "2026-06",
            make_weather_body(noon_reading, ("2026-02-30T00:00", 1, 1, 1, 1)),
        ),
        make_weather_file("ya", "2026-07", make_weather_body()),
        make_document("bronze/weather/ya/ya_2026-08.JSON", valid_body),
        make_document("bronze/weather/ya/notes.txt", "née"),
    ]


def _make_random_point(rng: random.Random) -> tuple[float, float]:
    lat, lon = rng.choice(COORDINATES)
    jitter = rng.choice([0, 0.0005, 0.004])
    return round(lat + rng.uniform(-jitter, jitter), 7), round(
        lon + rng.uniform(-jitter, jitter), 7
    )


def _make_places(rng: random.Random) -> list[dict]:
    rates = (None, 0, 2, 3, 7)
    rows = [
        place(
            f"N{i}",
            *_make_random_point(rng),
            rng.choice(PLACE_NAMES),
            rng.choice(rates),
            rng.choice(TAG_LISTS),
        )
        for i in range(400)
    ]
    invalid_rows = [
        place("X1", None, 1.0, "Old Fort", 7),
        place("X2", 95.0, 0.0, "Old Fort", 7),
        place("X3", rate=None),
    ]
    return rows + invalid_rows * 2 + rows[:1] * 200


def _make_activity_files(rng: random.Random) -> list[dict]:
    def make_features(count: int) -> list[dict]:
        return [
            make_feature(
                rng.choice([None, f"W{rng.randrange(40)}", f"W{rng.randrange(40)}"]),
                rng.choice(PLACE_NAMES),
                rng.choice([None, 2, 7]),
                rng.choice([None, 10, 250.5]),
                *_make_random_point(rng),
                rng.choice(TAG_LISTS),
            )
            for _ in range(count)
        ]

    incomplete_features = [
        {},
        {"geometry": {"coordinates": []}},
        {"geometry": {"coordinates": [1, 2, 3]}, "properties": {"x": 1}},
    ]
    return [
        make_activity_file(slug, make_features(25))
        for slug in sorted({*map(_slugify, CITY_NAMES), "Arden"})
    ] + [
        make_activity_file(
            "arden", make_features(30) * 2 + incomplete_features, page="_2"
        ),
        make_activity_file("nowhere", []),
        make_document(
            "bronze/activities/arden/arden_activities.json.tmp", '{"features": ['
        ),
    ]
