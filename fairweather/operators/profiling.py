"""Exact data profiling for any table. Profiles are DataFrames, so they can be stored, compared and alerted on."""

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    first,
    floor,
    inline,
    isnan,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from fairweather.execution import materialize
from fairweather.functions import quoted
from fairweather.operators.joins import union_all

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean_value", "std_dev", "min_value", *QUARTILES, "max_value")

_COLUMN_KEY = ["table_name", "column_name"]

_FieldColumn = Callable[[StructField], Column]


class DuplicateKeyError(ValueError):
    """Raised when a table has multiple rows for a key that should be unique."""


def prepend_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify what a profile describes."""
    return rows.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def profile_columns(table: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts in one pass. NaN counts as null."""

    def profile_column(position: int, name: str, data_type) -> Column:
        is_missing = table[name].isNull()
        if isinstance(data_type, (FloatType, DoubleType)):
            is_missing |= isnan(table[name])
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - count_if(is_missing)).alias("non_null_count"),
            count_if(is_missing).alias("null_count"),
        )

    profiles = [
        profile_column(position, field.name, field.dataType)
        for position, field in enumerate(table.schema, 1)
    ]
    return table.agg(array(*profiles).alias("columns")).select(inline("columns"))


def describe_numeric(
    tables: Mapping[str, DataFrame], frequencies: DataFrame | None = None
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact interpolated quartiles of every column.

    ``describe_columns`` passes precomputed ``frequencies`` to avoid scanning the tables again.
    """
    if frequencies is None:
        frequencies = _value_frequencies(tables, value=_cast_to_double)
    numeric_frequencies = frequencies.dropna(subset="value").select(
        "column_id", "value", "frequency"
    )
    statistics = _column_metadata(tables).join(
        _describe_frequencies(numeric_frequencies), "column_id", "left"
    )
    return statistics.select(*_COLUMN_KEY, "value_count", *STATISTICS).fillna(
        {"value_count": 0}
    )


def describe_columns(
    tables: Mapping[str, DataFrame], identifiers: Sequence[str] = ()
) -> DataFrame:
    """Return one profile row per column of the given tables, including empty tables. Each table is scanned once.

    Each row has the ``value_count``, the ``repeated_values`` metrics unless the column is floating-point, and
    the ``describe_numeric`` statistics if the column is numeric and not in ``identifiers``.
    """

    def as_measure(field: StructField) -> Column:
        is_measure = (
            isinstance(field.dataType, NumericType) and field.name not in identifiers
        )
        return _cast_to_double(field) if is_measure else lit(None).cast("double")

    def as_text(field: StructField) -> Column:
        column = quoted(field.name)
        return (
            column.cast("string")
            if _is_exact_type(field)
            else when(column.isNotNull(), "")
        )

    raw_frequencies = _value_frequencies(tables, value=as_measure, text=as_text)
    frequencies = materialize(
        raw_frequencies.withColumn("is_filled", col("text").isNotNull()).drop("text")
    )
    statistics = describe_numeric(tables, frequencies).drop("value_count")
    return _value_count_stats(tables, frequencies).join(statistics, _COLUMN_KEY, "left")


def _cast_to_double(field: StructField) -> Column:
    return quoted(field.name).cast("double")


def _is_exact_type(field: StructField) -> bool:
    return not isinstance(field.dataType, (FloatType, DoubleType))


def _index_fields(tables: Mapping[str, DataFrame]) -> dict[str, dict[int, StructField]]:
    """Index each table's fields by ``column_id``, a surrogate key for the table and column name across all tables."""
    ids = itertools.count()
    return {
        name: {next(ids): field for field in table.schema}
        for name, table in tables.items()
    }


def _unpivot_fields(
    rows: DataFrame, fields: Mapping[int, StructField], **column_builders: _FieldColumn
) -> DataFrame:
    """Unpivot each row into one row per field, with its ``column_id`` and a column for each of ``column_builders``."""
    structs = [
        struct(
            lit(column_id).alias("column_id"),
            *[build(field).alias(name) for name, build in column_builders.items()],
        )
        for column_id, field in fields.items()
    ]
    return rows.select(inline(array(*structs)))


def _column_metadata(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name``, ``column_name`` and ``is_exact`` flag for each ``column_id``."""
    column_builders = dict(
        column_name=lambda field: lit(field.name),
        is_exact=lambda field: lit(_is_exact_type(field)),
    )
    one_row = next(iter(tables.values())).sparkSession.range(1, numPartitions=1)
    return union_all(
        prepend_labels(
            _unpivot_fields(one_row, fields, **column_builders), table_name=name
        )
        for name, fields in _index_fields(tables).items()
    )


def _value_frequencies(
    tables: Mapping[str, DataFrame], **column_builders: _FieldColumn
) -> DataFrame:
    """Count the ``frequency`` of each value per ``column_id``, including null, grouping by all ``column_builders``."""
    return union_all(
        _unpivot_fields(tables[name], fields, **column_builders)
        .groupBy("column_id", *column_builders)
        .agg(F.count("*").alias("frequency"))
        for name, fields in _index_fields(tables).items()
    )


def _value_count_stats(
    tables: Mapping[str, DataFrame], frequencies: DataFrame
) -> DataFrame:
    counts = frequencies.groupBy("column_id").agg(
        _sum_or_zero("frequency").alias("row_count"),
        F.sum(when(col("is_filled"), col("frequency"))).alias("value_count"),
        count_if("is_filled").alias("distinct_count"),
        (_sum_or_zero("frequency") - F.count("*")).alias("duplicate_count"),
    )
    column_stats = _column_metadata(tables).join(counts, "column_id", "left").fillna(0)
    exact_type_counts = [
        when(col("is_exact"), col(name)).alias(name)
        for name in ("distinct_count", "duplicate_count")
    ]
    return column_stats.select(
        *_COLUMN_KEY, "row_count", "value_count", *exact_type_counts
    )


def _describe_frequencies(frequencies: DataFrame) -> DataFrame:
    """Compute summary statistics from value frequencies.

    Spark's ``percentile`` collects all distinct values in one task, so rank them by range partition instead.
    """
    value = col("value")
    frequency = col("frequency")
    partitioned = materialize(
        frequencies.repartitionByRange("column_id", value).withColumn(
            "range", spark_partition_id()
        )
    )

    column_window = Window.partitionBy("column_id")
    range_keys = ["column_id", "range"]
    range_stats = partitioned.groupBy(*range_keys).agg(
        F.sum(frequency).alias("size"), F.sum(value * frequency).alias("sum")
    )
    range_stats = range_stats.select(
        *range_keys,
        (F.sum("size").over(column_window.orderBy("range")) - col("size")).alias(
            "values_before"
        ),
        F.sum("size").over(column_window).alias("value_count"),
        (F.sum("sum").over(column_window) / F.sum("size").over(column_window)).alias(
            "mean_value"
        ),
    )
    running_count = F.sum(frequency).over(
        Window.partitionBy(*range_keys).orderBy("value")
    )
    ranked = partitioned.join(range_stats, range_keys).withColumn(
        "values_up_to", col("values_before") + running_count
    )

    count = col("value_count")

    def quantile(probability: float) -> Column:
        index = (count - 1) * probability
        lower, upper = (
            F.min(when(col("values_up_to") > rank, value))
            for rank in (floor(index), ceil(index))
        )
        return lower + (upper - lower) * (index - floor(index))

    return ranked.groupBy("column_id", "value_count").agg(
        first("mean_value").alias("mean_value"),
        sqrt(
            try_divide(
                F.sum(frequency * F.pow(value - col("mean_value"), 2)), count - 1
            )
        ).alias("std_dev"),
        F.min(value).alias("min_value"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max(value).alias("max_value"),
    )


def value_counts(table: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value, most frequent first."""
    counts = (
        table.dropna(subset=column).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    return counts.orderBy(desc("row_count"), column)


def distinct_values(table: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value`` of the column, including null."""
    return table.select(col(column).alias("value")).distinct()


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """Count rows, distinct non-null values, and duplicates (rows after the first for each value, including null)."""
    counts = table.groupBy(col(column).alias("value")).count()
    return counts.agg(
        _sum_or_zero("count").alias("row_count"),
        F.count("value").alias("distinct_count"),
        (_sum_or_zero("count") - F.count("*")).alias("duplicate_count"),
    )


def measure_key_uniqueness(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, the distinct key count and whether the keys are unique. Nulls compare as equal."""
    key_counts = table.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return combine_key_uniqueness(
        key_counts.select(
            col("_rows").alias("row_count"), lit(1).alias("distinct_keys")
        )
    )


def combine_key_uniqueness(partial_counts: DataFrame) -> DataFrame:
    """Combine (row_count, distinct_keys) from partitions with disjoint keys into a ``measure_key_uniqueness`` result."""
    totals = partial_counts.agg(
        _sum_or_zero("row_count").alias("row_count"),
        _sum_or_zero("distinct_keys").alias("distinct_keys"),
    )
    return totals.withColumn("is_unique", col("row_count") == col("distinct_keys"))


def require_unique(table: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` unless ``keys`` uniquely identify each row."""
    result = measure_key_uniqueness(table, keys).first()
    if not result.is_unique:
        raise DuplicateKeyError(
            f"{result.row_count} rows share {result.distinct_keys} values of ({', '.join(keys)})."
        )
