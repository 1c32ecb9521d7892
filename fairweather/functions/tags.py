"""Expressions for the comma-separated tag lists of points of interest."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    lit,
    sort_array,
    split,
    trim,
)

from fairweather.functions import ColumnOrName, as_column

# Top-level tags, spelled exactly as in the places source.
CATEGORIES = (
    "accomodations",
    "adult",
    "amusements",
    "architecture",
    "cultural",
    "historic",
    "industrial_facilities",
    "natural",
    "other",
    "religion",
    "sport",
    "tourist_facilities",
)


def tag_array(kinds: ColumnOrName = "kinds") -> Column:
    """Split the list into an array of trimmed tags, keeping duplicates and empty strings."""
    return split(trim(kinds), " *, *")


def tag_set(kinds: ColumnOrName = "kinds") -> Column:
    """Return the distinct, non-empty tags as a sorted array."""
    return sort_array(array_distinct(array_remove(tag_array(kinds), "")))


def is_category(tag: ColumnOrName, categories: tuple[str, ...] = CATEGORIES) -> Column:
    """Check whether the tag exactly matches one of the categories."""
    return as_column(tag).isin(list(categories))


def categories_of(
    kinds: ColumnOrName = "kinds", categories: tuple[str, ...] = CATEGORIES
) -> Column:
    """Return the distinct categories in the list, or an empty array if it has none or is null."""
    return array_intersect(lit(list(categories)), coalesce(tag_array(kinds), array()))
