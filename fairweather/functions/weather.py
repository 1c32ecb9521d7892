"""Expressions that validate weather readings and classify days as dry or pleasant."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fairweather.functions import ColumnOrName

# Physically plausible (min, max) for each hourly reading, in degrees Celsius, mm, UV index and seconds.
PLAUSIBLE_RANGES = {
    "temperature_2m": (-90, 60),
    "rain": (0, 400),
    "uv_index": (0, 25),
    "sunshine_duration": (0, 3600),
}

DRY_DAY_THRESHOLD_MM = 1
MILD_HIGH_RANGE_CELSIUS = (18, 28)


def null_if_implausible(measure: str) -> Column:
    """Replace readings outside the plausible range with null."""
    return when(col(measure).between(*PLAUSIBLE_RANGES[measure]), col(measure))


def is_dry(daily_rain: ColumnOrName) -> Column:
    """Check whether daily rainfall is below the dry-day threshold.

    The total is rounded so that ten readings of 0.1 mm equal 1 mm regardless of summation order.
    """
    return F.round(daily_rain, 2) < DRY_DAY_THRESHOLD_MM


def is_pleasant() -> Column:
    """Check whether a daily silver record is mild and dry. A null temperature yields false."""
    return (
        col("daily_max_temperature").between(*MILD_HIGH_RANGE_CELSIUS)
        & is_dry("daily_rain")
    ).eqNullSafe(True)
