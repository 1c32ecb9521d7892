"""Deduplicate search result features into attractions and categorise them.

The map data often has several objects for one landmark. Deduplication takes two passes: the first keeps the
top-ranked row per rounded location, and the second keeps the top-ranked remaining row per exact name. The ``city``
parameter is the name of the column that identifies a city.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    when,
)

from fairweather.execution import materialize
from fairweather.functions.geo import grid_cell
from fairweather.functions.tags import CATEGORIES, categories_of, is_category, tag_array
from fairweather.operators.joins import lookup_join
from fairweather.operators.ranking import first_per_group

LOCATION_DECIMALS = 3

# Rank by rating; the other columns are tie-breakers that keep the result deterministic.
_RANKING_ORDER = (
    "-rate",
    "dist",
    "id",
    "name",
    "kinds",
    "lat",
    "lon",
    "feature",
    "row_id",
)


def _get_ranking_order(features: DataFrame) -> list[str]:
    columns = features.columns
    return [name for name in _RANKING_ORDER if name.lstrip("-") in columns]


def nullify_empty_strings(features: DataFrame) -> DataFrame:
    """Replace empty names and tag lists with null. The source uses empty strings for missing values."""
    return features.withColumns(
        {name: nullif(name, lit("")) for name in ("name", "kinds")}
    )


def deduplicate_by_location(
    features: DataFrame, city: str = "city", decimals: int = LOCATION_DECIMALS
) -> DataFrame:
    """Keep the top-ranked row per city and rounded location, preserving its original coordinates."""
    cell_columns = grid_cell(decimals=decimals)
    return first_per_group(
        features.withColumns(cell_columns),
        [city, *cell_columns],
        _get_ranking_order(features),
    ).drop(*cell_columns)


def deduplicate_by_name(features: DataFrame, city: str = "city") -> DataFrame:
    """Keep the top-ranked row per city and name. Each city keeps at most one unnamed row."""
    return first_per_group(features, [city, "name"], _get_ranking_order(features))


def deduplicate(features: DataFrame, city: str = "city") -> DataFrame:
    """Deduplicate features into attractions, by location and then by name. The order of the passes affects the result."""
    return deduplicate_by_name(deduplicate_by_location(features, city), city)


def audit_deduplication(features: DataFrame) -> DataFrame:
    """Return every feature with its ``outcome`` (kept, same_location or same_name) and the id that superseded it."""
    rows = materialize(
        features.withColumns({"row_id": monotonically_increasing_id(), **grid_cell()})
    )
    # Struct join keys treat null fields as equal, matching how the two deduplication passes group rows.
    rows = rows.withColumns(
        {
            "location": struct("city", "cell_lat", "cell_lon"),
            "naming": struct("city", "name"),
        }
    )
    winner = struct("row_id", "id")

    location_deduped = first_per_group(
        rows, ["city", "cell_lat", "cell_lon"], _RANKING_ORDER
    )
    location_winners = location_deduped.select("location", winner.alias("at_location"))
    name_winners = deduplicate_by_name(location_deduped).select(
        "naming", winner.alias("of_name")
    )
    with_winners = lookup_join(
        lookup_join(rows, location_winners, ["location"]),
        name_winners,
        ["naming"],
        "left",
    )

    is_location_duplicate, is_name_duplicate = (
        col("row_id") != col(f"{winner_col}.row_id")
        for winner_col in ("at_location", "of_name")
    )
    return with_winners.select(
        "city",
        "id",
        "name",
        "rate",
        "cell_lat",
        "cell_lon",
        when(is_location_duplicate, "same_location")
        .when(is_name_duplicate, "same_name")
        .otherwise("kept")
        .alias("outcome"),
        when(is_location_duplicate, col("at_location.id"))
        .when(is_name_duplicate, col("of_name.id"))
        .alias("winner_id"),
    )


def count_deduplication_rows(features: DataFrame) -> DataFrame:
    """Count each city's rows before and after deduplication."""
    features = materialize(features)
    feature_counts = features.groupBy("city").agg(count("*").alias("feature_count"))
    return feature_counts.join(
        deduplicate(features).groupBy("city").agg(count("*").alias("attraction_count")),
        "city",
    )


def _explode_category_tags(
    attractions: DataFrame, categories: tuple[str, ...]
) -> DataFrame:
    return attractions.withColumn("kind", explode(tag_array())).filter(
        is_category("kind", categories)
    )


def explode_by_category(
    attractions: DataFrame, city: str = "city", categories: tuple[str, ...] = CATEGORIES
) -> DataFrame:
    """Return one row per attraction and occurrence of a tag in ``categories``."""
    return _explode_category_tags(attractions, categories).select(
        city, "name", "kind", "rate", "dist", "lat", "lon"
    )


def count_by_category(
    attractions: DataFrame, city: str = "city", categories: tuple[str, ...] = CATEGORIES
) -> DataFrame:
    """Return the exact count of distinct ids per city and category."""
    by_kind = _explode_category_tags(attractions, categories).groupBy(city, "kind")
    return by_kind.agg(count_distinct("id").alias("attraction_count"))


def pivot_category_counts(attractions: DataFrame) -> DataFrame:
    """Return ``count_by_category`` pivoted to one row per city, with total and uncategorised attraction counts."""
    # Pre-aggregate by id to avoid twelve distinct counts, which would expand every row twelve times.
    by_id = (
        attractions.withColumn("categories", categories_of())
        .groupBy("city", "id")
        .agg(
            count("*").alias("attraction_count"),
            *[
                bool_or(array_contains("categories", kind)).alias(kind)
                for kind in CATEGORIES
            ],
            count_if(size("categories") == 0).alias("uncategorised"),
        )
    )
    return by_id.groupBy("city").agg(
        F.sum("attraction_count").alias("attraction_count"),
        *[count(when(col(kind), col("id"))).alias(kind) for kind in CATEGORIES],
        F.sum("uncategorised").alias("uncategorised"),
    )
