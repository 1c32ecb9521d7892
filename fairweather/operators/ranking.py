"""Top-N selection over a whole DataFrame or per group.

A sort order is a sequence of column names, where a ``-`` prefix means descending. Nulls sort last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, row_number


def to_sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to sort expressions for ``orderBy``."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark also applies limits of up to 1,000 on the map side, so each task shuffles at most ``n``
    rows per group, regardless of group size.
    """
    position = row_number().over(
        Window.partitionBy(*keys).orderBy(*to_sort_columns(order_by))
    )
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_n_per_group(df, keys, order_by, 1).drop("position")


def top_n_rows(df: DataFrame, order_by: Sequence[str] = (), n: int = 30) -> DataFrame:
    """Return the first ``n`` rows (arbitrary if unordered), prepending a 1-based ``position`` after the limit."""
    sort_columns = to_sort_columns(order_by)
    top_rows = (df.orderBy(*sort_columns) if sort_columns else df).limit(n)
    position = row_number().over(Window.orderBy(*sort_columns or [lit(0)]))
    return top_rows.select(position.alias("position"), "*")
