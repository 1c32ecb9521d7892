"""Skew-tolerant joins that choose whether to broadcast from measured table sizes."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    floor,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
    zeroifnull,
)

from fairweather.execution import materialize_with_count, materialize_with_metric

MAX_FILTER_VALUES = 1000
MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 500_000

# Estimated size of one value in a broadcast table, excluding string contents.
BYTES_PER_VALUE = 16

# A bitmap filter has at most this many 4 KB pages, or 32 MB in total.
MAX_BITMAP_PAGES = 8192
_PAGE_BITS = 2**15
_KEYS_PER_PAGE = 1024


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed table to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed partitions
    across tasks. Splitting requires both sides to come directly from a shuffle, which is not the case for a
    lookup just grouped by these keys. Adding the key hash to the join keys forces that shuffle.
    """
    key_hash = xxhash64(*keys)
    rows = rows.withColumn("_key_hash", key_hash)
    lookup = lookup.withColumn("_key_hash", key_hash)
    return rows.join(lookup, ["_key_hash", *keys], how).drop("_key_hash")


def choose_join_strategy(size_bytes: int) -> str:
    """Return the join hint for a table of the given size."""
    return "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge"


def materialize_for_join(lookup: DataFrame) -> tuple[DataFrame, str]:
    """Materialize a table of primitive columns and return it with a join hint based on its measured size."""
    string_bytes = [
        zeroifnull(octet_length(name))
        for name, data_type in lookup.dtypes
        if data_type == "string"
    ]
    row_bytes = sum(string_bytes, lit(BYTES_PER_VALUE * len(lookup.columns)))
    materialized, size_bytes = materialize_with_metric(lookup, F.sum(row_bytes))
    return materialized, choose_join_strategy(size_bytes or 0)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize the table and hint a broadcast join if it is small, or a sort-merge join otherwise.

    AQE only learns the size after it has started shuffling the other side as well. Measuring up front
    avoids that shuffle, which matters when the other side is very large.
    """
    materialized, strategy = materialize_for_join(lookup)
    return materialized.hint(strategy)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], matches: str, row_id: str
) -> DataFrame:
    """Salted inner join with a materialized lookup whose ``matches`` column holds each lookup row's match count.

    AQE detects skew in a join's input but not in its output. Rows of keys with a large output are therefore
    salted by ``row_id``, and the corresponding lookup rows are replicated for each salt.
    """
    salt_counts = lookup.groupBy(*keys).agg(
        ceil(F.sum(matches) / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter("_salts > 1"))
    num_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(row_id, num_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop(
        "_salts", "_salt"
    )


def prefilter_by_keys(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Filter out at scan time the rows that a later join with the single-column ``keys_df`` would drop.

    Up to ``MAX_FILTER_VALUES`` distinct keys become an IN filter, which avoids shuffling the whole large side.
    With more keys, the rows are returned unchanged and the join does the filtering.
    """
    values = [row[0] for row in keys_df.distinct().take(MAX_FILTER_VALUES + 1)]
    return rows.filter(key.isin(values)) if len(values) <= MAX_FILTER_VALUES else rows


def filter_by_bitmap(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str,
    pages: int = MAX_BITMAP_PAGES,
    how: str = "left_semi",
) -> DataFrame:
    """Keep rows whose key is in ``keys_df`` using a fixed-size broadcast bitmap. Hash collisions cause false positives.

    With ``how="left_anti"``, return the complement.
    """
    page_col = unique_column_name(rows, "page")
    bits_col = unique_column_name(rows, "bits")
    position = pmod(xxhash64(key), lit(pages * _PAGE_BITS))
    page_number = floor(position / _PAGE_BITS)
    bit_offset = position % _PAGE_BITS
    set_bits = (
        keys_df.select(page_number.alias(page_col), bit_offset.alias(bits_col))
        .distinct()
        .repartition(page_col)
    )
    bitmap = set_bits.groupBy(page_col).agg(
        bitmap_construct_agg(bits_col).alias(bits_col)
    )
    byte = conv(
        F.hex(substring(bits_col, (bit_offset / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_bit_set = (page_number == col(page_col)) & (
        getbit(byte, (bit_offset % 8).cast("int")) == 1
    )
    return rows.join(broadcast(bitmap), is_bit_set, how)


def approx_semi_join(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Semi join with the single-column ``keys_df`` without shuffling ``rows``, allowing a few false positives.

    ``keys_df`` is read twice, so materialize it if it is expensive. Its column must have the same type as ``key``.
    """
    key_col = unique_column_name(rows, "key")
    return filter_by_bitmap(
        rows.withColumn(key_col, key),
        keys_df.toDF(key_col),
        key_col,
        _bitmap_page_count(keys_df.count()),
    ).drop(key_col)


def sparse_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup_join`` that shuffles only the rows likely to match. ``rows`` is read twice."""
    lookup, count = materialize_with_count(lookup)
    candidates, unmatched = (
        filter_by_bitmap(rows, lookup, key, _bitmap_page_count(count), how)
        for how in ("left_semi", "left_anti")
    )
    return lookup_join(candidates, lookup, [key], "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _bitmap_page_count(key_count: int) -> int:
    return min(key_count // _KEYS_PER_PAGE + 1, MAX_BITMAP_PAGES)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
