"""Date and time expressions. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_sub,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    overlay,
    substring,
    trunc,
    unix_date,
    when,
    year,
)

from fairweather.functions import ColumnOrName, as_column

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def to_local_date(ts: ColumnOrName) -> Column:
    """Return the date of a timestamp without time zone conversion."""
    return as_column(ts).cast("date")


def month_year(day: ColumnOrName) -> Column:
    """Format a date as a month and year label, such as ``03_2024``."""
    return concat(lpad(month(day), 2, "0"), lit("_"), lpad(year(day), 4, "0"))


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the ``month`` and ``month_year`` columns for a date."""
    return {"month": month(day), "month_year": month_year(day)}


def previous_month_bounds(run_date: ColumnOrName) -> tuple[Column, Column]:
    """Return the first and last day of the calendar month preceding ``run_date``."""
    month_start = trunc(run_date, "month")
    return add_months(month_start, -1), date_sub(month_start, 1)


def subtract_years(as_of: date | Column, years: int) -> Column:
    """Subtract ``years`` from a date. 29 February becomes the 28th in non-leap years."""
    return add_months(lit(as_of), -12 * years)


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month number that is continuous across years."""
    return year(day) * 12 + month(day)


def hours_since_epoch(ts: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, so that differences are unaffected by daylight saving time."""
    return unix_date(to_local_date(ts)).cast("bigint") * 24 + hour(ts)


def timestamp_at_hour(day: ColumnOrName, hours: ColumnOrName) -> Column:
    """Return the timestamp ``hours`` after midnight on ``day``."""
    return as_column(day).cast("timestamp_ntz") + make_dt_interval(hours=hours)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date formatted like ``2024-03-31``, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_minute(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted like ``2024-03-31T23:00``, returning null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}T\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_minute(ts: ColumnOrName) -> Column:
    """Format a timestamp as the inverse of ``parse_minute``. ``date_format`` would shift times in a DST gap."""
    return overlay(substring(as_column(ts).cast("string"), 1, 16), lit("T"), 11)
