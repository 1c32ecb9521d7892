"""Time series operations on weather data.

All window functions here run on daily rows, so partition size is bounded by the number of dates, regardless of how
many readings a city has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    date_add,
    explode,
    get,
    lead,
    lit,
    month,
    posexplode,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from fairweather.functions.dates import timestamp_at_hour, to_local_date, subtract_years
from fairweather.functions.numbers import snap_to_zero
from fairweather.functions.weather import is_dry, null_if_implausible
from fairweather.operators.weather_days import (
    HOURS_PER_DAY,
    aggregate_daily_per_load,
    average_by_hour,
    aggregate_by_hour,
    last_load_wins,
)
from fairweather.operators.weather_facts import TRAILING_YEARS


def compute_rolling_metrics(days: DataFrame) -> DataFrame:
    """Compute rolling temperature (7 and 30 calendar days) and rain (30 calendar days). Missing dates are skipped."""

    def trailing_window(num_days: int) -> WindowSpec:
        return (
            Window.partitionBy("city")
            .orderBy("day_number")
            .rangeBetween(1 - num_days, 0)
        )

    return days.withColumn("day_number", unix_date("date")).select(
        "city",
        "date",
        snap_to_zero(avg("daily_avg_temperature").over(trailing_window(7))).alias(
            "avg_temperature_7d"
        ),
        snap_to_zero(avg("daily_avg_temperature").over(trailing_window(30))).alias(
            "avg_temperature_30d"
        ),
        snap_to_zero(F.sum("daily_rain").over(trailing_window(30))).alias("rain_30d"),
        count("*").over(trailing_window(30)).cast("int").alias("days_30d"),
    )


def find_dry_spells(hourly: DataFrame, min_days: int = 3) -> DataFrame:
    """Find spells of at least ``min_days`` consecutive dry days. A day without a rain reading ends a spell."""
    days = last_load_wins(
        aggregate_daily_per_load(hourly, count("rain").alias("rain_readings"))
    )
    dry_days = days.filter((col("rain_readings") > 0) & is_dry("daily_rain"))
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    spell_id = unix_date("date") - row_number().over(
        Window.partitionBy("city").orderBy("date")
    )
    spells = (
        dry_days.withColumn("run", spell_id)
        .groupBy("city", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.max("daily_max_temperature").alias("max_temperature"),
        )
    )
    return spells.filter(col("day_count") >= min_days).drop("run")


def hour_of_day_profile(
    hourly: DataFrame, as_of: date, years: int = TRAILING_YEARS
) -> DataFrame:
    """Average the readings by city, calendar month and hour of day over the trailing years.

    Each load's day is pre-aggregated to one row of hourly sums and counts before the shuffle. The rows that remain
    after deduplication are then summed.
    """
    readings = {
        "avg_temperature": col("temperature_2m"),
        "avg_uv_index": col("uv_index"),
        "avg_sunshine_seconds": col("sunshine_duration"),
        "wet_share": (col("rain") > 0).cast("double"),
    }
    agg_exprs = {"row_count": "count(*)"}
    agg_exprs |= {
        f"{agg_func}_{name}": f"{agg_func}({name})"
        for name in readings
        for agg_func in ("sum", "count")
    }
    recent_hours = hourly.filter(
        to_local_date("ts") >= subtract_years(as_of, years)
    ).withColumns(readings)
    days = aggregate_by_hour(recent_hours, agg_exprs)
    hours = days.select(
        "city",
        month("date").alias("month"),
        posexplode(arrays_zip(*agg_exprs)).alias("hour", "of"),
    )
    means = [
        try_divide(F.sum(f"of.sum_{name}"), F.sum(f"of.count_{name}")).alias(name)
        for name in readings
    ]
    by_hour = hours.filter("of.row_count > 0").groupBy("city", "month", "hour")
    return by_hour.agg(F.sum("of.row_count").alias("row_count"), *means)


def interpolate_short_gaps(hourly: DataFrame, max_hours: int = 6) -> DataFrame:
    """Return a linearly interpolated temperature for each missing hour in gaps of up to ``max_hours`` (1 to 23)."""
    if not 0 < max_hours < HOURS_PER_DAY:
        raise ValueError(
            "A straight line can only stand in for part of a day: max_hours must be from 1 to 23."
        )

    # A gap is assigned to the day of the last reading before it, and may extend into the next day.
    city_window = Window.partitionBy("city").orderBy("date")
    next_day_temperatures = when(
        lead("date").over(city_window) == date_add("date", 1),
        lead("course").over(city_window),
    )
    days = average_by_hour(
        hourly, course=null_if_implausible("temperature_2m")
    ).withColumn("course", concat("course", coalesce(next_day_temperatures, array())))

    def temperature_at(hour: Column) -> Column:
        return get("course", hour)

    start = col("start")
    gap_hours = col("gap_hours")
    step = col("step")
    gap_starts = F.filter(
        lit(list(range(HOURS_PER_DAY))),
        lambda hour: temperature_at(hour).isNotNull()
        & temperature_at(hour + 1).isNull(),
    )
    gap_length = coalesce(
        *[
            when(temperature_at(start + hours + 1).isNotNull(), hours)
            for hours in range(1, max_hours + 1)
        ]
    )
    gaps = days.withColumn("start", explode(gap_starts)).withColumn(
        "gap_hours", gap_length
    )

    prev_value = temperature_at(start)
    next_value = temperature_at(start + gap_hours + 1)
    return gaps.withColumn("step", explode(sequence(lit(1), gap_hours))).select(
        "city",
        timestamp_at_hour("date", start + step).alias("ts"),
        snap_to_zero(
            prev_value + (next_value - prev_value) * step / (gap_hours + 1)
        ).alias("temperature_2m"),
        "gap_hours",
    )
