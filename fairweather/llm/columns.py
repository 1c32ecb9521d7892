"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

# In Java regular expressions, whitespace is exactly U+0020 and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each reference in a lambda."""
    return transform(array(value), func)[0]


def array_sum(values: Column, initial_value: float = 0) -> Column:
    return aggregate(values, lit(initial_value), lambda acc, x: acc + x)


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1). It is deterministic, so task retries get the same value."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def row_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a hashed join key for a row. Unlike an id, it is never null and is shared only by rows with equal content."""
    return struct(
        xxhash64(id_col).alias("id"),
        xxhash64(*map(xxhash64, content_cols)).alias("content"),
    )
