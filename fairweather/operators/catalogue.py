"""Parse city catalogue files, select cities and build the city dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, struct, when, xxhash64

from fairweather.execution import evaluate_once
from fairweather.functions import quoted
from fairweather.functions.keys import city_slug
from fairweather.functions.numbers import plain_double, plain_integer
from fairweather.functions.payloads import parse_csv_record, csv_records
from fairweather.operators.ranking import first_per_group, to_sort_columns, top_n_rows
from fairweather.schemas import CITY_COLUMNS

DEFAULT_CITY_COUNT = 50
POPULATION_ORDER = ("-population", "city_id")


def parse_catalogue_files(files: DataFrame) -> DataFrame:
    """Return one typed row per CSV record, with its ``record_number`` and its file's object_key and landed_at."""
    records = files.select(
        "object_key",
        "landed_at",
        posexplode(csv_records("body")).alias("record_number", "text"),
    )
    parsed = evaluate_once(
        records.filter(col("record_number") > 0),
        "fields",
        parse_csv_record("text", list(CITY_COLUMNS)),
    )
    return cast_city_columns(
        parsed.select("object_key", "landed_at", "record_number", "fields.*")
    )


def cast_city_columns(df: DataFrame) -> DataFrame:
    """Cast the catalogue's numeric columns from strings. Values that are not plain numbers become null; no rows are dropped."""
    casts = {
        "city_id": plain_integer("city_id"),
        "lat": plain_double("lat"),
        "lng": plain_double("lng"),
        "population": plain_integer("population", zero_fraction=True),
    }
    return df.withColumns(
        {name: expr for name, expr in casts.items() if name in df.columns}
    )


def conform_city_schema(df: DataFrame) -> DataFrame:
    """Order and cast columns to match the catalogue schema, keeping any extra columns at the end.

    A missing ``admin_name`` is null. A row without a ``city_id`` gets a hash of its values, so that tie-breaking is
    deterministic.
    """
    defaults = {
        name: lit(None).cast(CITY_COLUMNS[name]) for name in ("city_id", "admin_name")
    }
    with_defaults = df.withColumns(
        {name: default for name, default in defaults.items() if name not in df.columns}
    )
    schema_columns = [
        col(name).cast(data_type) for name, data_type in CITY_COLUMNS.items()
    ]
    typed = with_defaults.select(
        *schema_columns, *map(quoted, df.drop(*CITY_COLUMNS).columns)
    )
    return typed.withColumn("city_id", coalesce("city_id", xxhash64(*CITY_COLUMNS)))


def get_top_cities(catalogue: DataFrame, n: int = DEFAULT_CITY_COUNT) -> DataFrame:
    """Return the ``n`` most populous cities. Null populations sort last and ties are broken by lowest id."""
    return catalogue.orderBy(*to_sort_columns(POPULATION_ORDER)).limit(n)


def build_city_dimension(cities: DataFrame) -> DataFrame:
    """Project catalogue rows to the published dimension schema, without deduplicating."""
    return cities.select(
        "city",
        "lat",
        col("lng").alias("lon"),
        "country",
        col("iso2").alias("country_code"),
        "population",
    )


def filter_by_country(catalogue: DataFrame, country: str) -> DataFrame:
    """Return the rows that match ``country`` exactly."""
    return catalogue.filter(col("country") == country)


def get_named_cities(catalogue: DataFrame) -> DataFrame:
    """Return the rows with a non-null city name, adding its ``slug``."""
    return catalogue.filter(col("city").isNotNull()).withColumn(
        "slug", city_slug("city")
    )


def deduplicate_by_slug(catalogue: DataFrame) -> DataFrame:
    """Keep the most populous city per slug, so that joins with fact tables do not fan out.

    ``city`` is the slug, as in the fact tables, and ``city_name`` is the display name.
    """
    deduplicated = first_per_group(
        get_named_cities(catalogue), ["slug"], POPULATION_ORDER
    )
    return deduplicated.select(
        col("slug").alias("city"),
        col("city").alias("city_name"),
        "lat",
        col("lng").alias("lon"),
        "country",
        col("iso2").alias("country_code"),
        "population",
        "city_id",
    )


def get_city_centres(catalogue: DataFrame) -> DataFrame:
    """Return catalogue rows as the (city_id, lat, lon) points that the spatial operators expect."""
    return catalogue.select("city_id", "lat", col("lng").alias("lon"))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per city_id, ordered by file landing time and then position in the file."""
    latest_first = ["-landed_at", "-object_key", "-record_number"]
    return first_per_group(
        records.dropna(subset="city_id"), ["city_id"], latest_first
    ).select(*CITY_COLUMNS)


def apply_revisions(catalogue: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert whole rows by city_id. ``change`` is inserted, updated or kept.

    Revisions do not cover any extra columns in the catalogue, so those keep their values.
    """
    extra_columns = list(map(quoted, catalogue.drop(*CITY_COLUMNS, "change").columns))
    old, new = col("_old"), col("_new")
    change = (
        when(old.isNull(), "inserted").when(new != old, "updated").otherwise("kept")
    )
    joined = catalogue.select(
        "city_id", struct(*CITY_COLUMNS).alias("_old"), *extra_columns
    ).join(
        revisions.select("city_id", struct(*CITY_COLUMNS).alias("_new")),
        "city_id",
        "full",
    )
    merged_columns = [coalesce(new, old)[name].alias(name) for name in CITY_COLUMNS]
    return joined.select(*merged_columns, change.alias("change"), *extra_columns)


def diff_top_cities(
    before: DataFrame, after: DataFrame, n: int = DEFAULT_CITY_COUNT
) -> DataFrame:
    """Return each city among the ``n`` most populous in either catalogue, with its old and new position.

    ``status`` is entered, left, renamed or stayed. A city that entered, or whose slug changed, has no documents yet.
    """

    def rank_top_cities(catalogue: DataFrame, prefix: str) -> DataFrame:
        ranked = top_n_rows(
            catalogue.select("city_id", "city", "population"), POPULATION_ORDER, n
        )
        return ranked.select(
            "city_id",
            *[col(name).alias(f"{prefix}_{name}") for name in ("city", "position")],
        )

    status = (
        when(col("old_position").isNull(), "entered")
        .when(col("new_position").isNull(), "left")
        .when(city_slug("old_city").eqNullSafe(city_slug("new_city")), "stayed")
        .otherwise("renamed")
    )
    return (
        rank_top_cities(before, "old")
        .join(rank_top_cities(after, "new"), "city_id", "full")
        .withColumn("status", status)
    )
