"""Helpers for joining results onto input DataFrames with arbitrary columns and potentially wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, to_json

from fairweather.execution import materialize_with_metric
from fairweather.operators.joins import (
    choose_join_strategy,
    materialize_for_join,
    filter_by_bitmap,
    unique_column_name,
)


def with_lookup_column(
    rows: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the value for each row's key in the (key, value) table ``lookup_df``, or null if absent.

    The lookup table is broadcast only if its measured size is small, which avoids shuffling wide rows. The join key is
    computed before the join, so its source columns are shuffled only if the caller reads them downstream.
    """
    lookup_df, size_bytes = materialize_with_metric(
        lookup_df, F.sum(octet_length(to_json(struct("*"))))
    )
    key_col = unique_column_name(rows, "fact_key")
    value_col = unique_column_name(rows, "fact")
    lookup_df = lookup_df.toDF(key_col, value_col).hint(
        choose_join_strategy(size_bytes or 0)
    )
    joined_df = rows.withColumn(key_col, key).join(lookup_df, key_col, "left")
    return joined_df.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def fetch(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Inner join wide ``rows`` with ``wanted``, a table of simple columns that selects a subset of them by key.

    If ``wanted`` is too large to broadcast, ``rows`` is prefiltered with a bitmap of its keys before a shuffle join.
    The false positive rate is 4% at ten million keys, a third at a hundred million, and eventually approaches 100%.
    """
    wanted, strategy = materialize_for_join(wanted)
    candidates_df = (
        rows if strategy == "broadcast" else filter_by_bitmap(rows, wanted, key)
    )
    return candidates_df.join(wanted.hint(strategy), key)
