"""Numeric expressions: strict parsing, unit conversion and floating-point tolerance."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, try_divide, when

from fairweather.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
FLOAT_TOLERANCE = 1e-9


def plain_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, or return null. A bare cast would also accept ``NaN``, ``inf`` and ``1d``."""
    text = as_column(text)
    parsed = text.try_cast("double")
    is_numeric = text.rlike(r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z")
    return when(is_numeric & (F.abs(parsed) < float("inf")), parsed)


def plain_integer(text: ColumnOrName, zero_fraction: bool = False) -> Column:
    """Parse an integer, or return null. With ``zero_fraction``, ``123.0`` is parsed as 123."""
    fraction_pattern = r"(?:\.0*)?" if zero_fraction else ""
    return regexp_extract(text, rf"\A([+-]?\d+){fraction_pattern}\z", 1).try_cast(
        "bigint"
    )


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    return as_column(seconds) / SECONDS_PER_HOUR


def snap_to_zero(value: Column) -> Column:
    """Set values within ``FLOAT_TOLERANCE`` of zero to zero, removing noise from floating-point summation order."""
    return when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)


def weighted_mean(
    value: ColumnOrName, weight: ColumnOrName, over: WindowSpec | None = None
) -> Column:
    """Return the weighted mean of the non-null values in a group or window."""
    value = as_column(value)
    weight = as_column(weight)
    sums = F.sum(value * weight), F.sum(when(value.isNotNull(), weight))
    return try_divide(*(total.over(over) if over else total for total in sums))
