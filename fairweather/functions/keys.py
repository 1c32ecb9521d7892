"""City slugs, load labels and object keys for raw documents: ``bronze/{source}/{slug}/{slug}_{label}.json``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    last_day,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    struct,
    substr,
    when,
)

from fairweather.functions import ColumnOrName, as_column
from fairweather.functions.dates import parse_date

WEATHER_SOURCE = "weather"
ACTIVITIES_SOURCE = "activities"


def city_slug(name: ColumnOrName) -> Column:
    """Build the slug that keys a city's facts. The name is not trimmed, and accents and punctuation are preserved."""
    return lower(replace(name, lit(" "), lit("_")))


def monthly_label(day: ColumnOrName) -> Column:
    """Build the label for a monthly load, such as ``2026-12``."""
    return date_format(day, "yyyy-MM")


def backfill_label(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Build the label for a backfill, such as ``backfill_2023-06-01_to_2026-06-30``."""
    return concat(
        lit("backfill_"),
        as_column(start).cast("string"),
        lit("_to_"),
        as_column(end).cast("string"),
    )


def label_period(label: ColumnOrName) -> Column:
    """Parse a load label into a (load_type, start_date, end_date) struct, returning null if it is invalid."""
    month_start = parse_date(concat(label, lit("-01")))
    start, end = (
        parse_date(regexp_extract(label, r"\Abackfill_(.{10})_to_(.{10})\z", group))
        for group in (1, 2)
    )

    def build_period(load_type: str, start_date: Column, end_date: Column) -> Column:
        return struct(
            lit(load_type).alias("load_type"),
            start_date.alias("start_date"),
            end_date.alias("end_date"),
        )

    return when(
        month_start.isNotNull(),
        build_period("monthly", month_start, last_day(month_start)),
    ).when(start.isNotNull() & end.isNotNull(), build_period("backfill", start, end))


def object_key(source: str, slug: ColumnOrName, label: ColumnOrName) -> Column:
    """Build the object key for a city and load label, relative to the warehouse root.

    Slashes and the slugs ``.`` and ``..`` are percent-encoded to prevent path traversal. Slugs are lowercase, so
    they cannot collide with the uppercase escape sequences.
    """
    escaped_slug = regexp_replace(
        replace(slug, lit("/"), lit("%2F")), r"\A\.(?=\.?\z)", "%2E"
    )
    return concat(
        lit(f"bronze/{source}/"),
        escaped_slug,
        lit("/"),
        escaped_slug,
        lit("_"),
        label,
        lit(".json"),
    )


def _key_segment(key: ColumnOrName, position: int) -> Column:
    return split_part(key, lit("/"), lit(position))


def source_from_key(key: ColumnOrName = "object_key") -> Column:
    """Extract the source (weather or activities) from an object key."""
    return _key_segment(key, 2)


def city_from_key(key: ColumnOrName = "object_key") -> Column:
    """Extract the city slug from an object key. The directory determines the city, regardless of the payload."""
    return replace(
        regexp_replace(_key_segment(key, 3), r"\A%2E(?=\.?\z)", "."),
        lit("%2F"),
        lit("/"),
    )


def file_name_from_key(key: ColumnOrName = "object_key") -> Column:
    """Extract the file name, including its extension, from an object key."""
    return _key_segment(key, 4)


def key_label(key: ColumnOrName = "object_key") -> Column:
    """Extract the load label from a file named ``{city}_{label}.json``, returning null for other names."""
    file_name = file_name_from_key(key)
    prefix = concat(_key_segment(key, 3), lit("_"))
    label = regexp_replace(substr(file_name, length(prefix) + 1), r"\.json\z", "")
    return when(file_name.startswith(prefix) & is_json_key(key), label)


def is_json_key(key: ColumnOrName = "object_key") -> Column:
    """Check for the ``.json`` extension that silver jobs read. ``.JSON`` and ``.json.tmp`` do not match."""
    return as_column(key).endswith(".json")
