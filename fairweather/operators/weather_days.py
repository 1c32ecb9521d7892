"""Aggregation of hourly weather readings to daily rows.

Loads overlap, so aggregating across them would double-count a day's rain and sunshine. Each load is therefore
aggregated separately, and each day is deduplicated to a single winning load: the one whose file name sorts
last, which gives a backfill precedence over a monthly load.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    trunc,
    when,
    xxhash64,
)

from fairweather.execution import get_parallelism
from fairweather.functions.dates import calendar_parts, to_local_date
from fairweather.functions.numbers import seconds_to_hours, weighted_mean
from fairweather.operators.joins import materialize_for_join, salted_join
from fairweather.operators.ranking import first_per_group
from fairweather.schemas import DAILY_MEASURES, MEASURES

DAY_KEY = ("city", "date")
HOURS_PER_DAY = 24
HOURS_PER_SLICE = 10_000
HOURS_PER_TASK = 400_000


def aggregate_daily_per_load(
    hourly: DataFrame, *extra: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per city, source_file and date, with ``extra`` aggregates and load-level ``carry`` columns.

    Rain and sunshine are summed and UV uses the daily maximum, because hourly means would be diluted
    by night-time readings. Sums default to 0 when all values are null.
    """
    return hourly.groupBy(
        "city", "source_file", to_local_date("ts").alias("date"), *carry
    ).agg(
        count("*").alias("hour_count"),
        coalesce(F.sum("sunshine_duration"), lit(0.0)).alias("daily_sunshine_seconds"),
        avg("temperature_2m").alias("daily_avg_temperature"),
        F.max("temperature_2m").alias("daily_max_temperature"),
        F.min("temperature_2m").alias("daily_min_temperature"),
        coalesce(F.sum("rain"), lit(0.0)).alias("daily_rain"),
        F.max("uv_index").alias("daily_max_uv"),
        *extra,
    )


def aggregate_partial_days(hourly: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Run ``aggregate_daily_per_load`` on a subset of a day's rows, producing partial aggregates for ``merge_partial_days``."""
    return aggregate_daily_per_load(
        hourly, count("temperature_2m").alias("temperature_count"), carry=carry
    )


def merge_partial_days(
    partials: DataFrame, *extra: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates per load and day. The result is equivalent to aggregating all their hours at once."""
    return partials.groupBy("city", "source_file", "date", *carry).agg(
        F.sum("hour_count").alias("hour_count"),
        F.sum("daily_sunshine_seconds").alias("daily_sunshine_seconds"),
        weighted_mean("daily_avg_temperature", "temperature_count").alias(
            "daily_avg_temperature"
        ),
        F.max("daily_max_temperature").alias("daily_max_temperature"),
        F.min("daily_min_temperature").alias("daily_min_temperature"),
        F.sum("daily_rain").alias("daily_rain"),
        F.max("daily_max_uv").alias("daily_max_uv"),
        F.sum("temperature_count").alias("temperature_count"),
        *extra,
    )


def last_load_wins(days: DataFrame) -> DataFrame:
    """Deduplicate by city and date, keeping the row whose source_file sorts last."""
    return first_per_group(days, DAY_KEY, ["-source_file"])


def to_silver_schema(days: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Project daily rows to the silver schema, adding calendar parts and sunshine in hours."""
    sunshine_hours = seconds_to_hours("daily_sunshine_seconds").alias(
        "daily_sunshine_hours"
    )
    with_calendar = days.withColumns(calendar_parts("date"))
    return with_calendar.select(
        *DAY_KEY,
        "month",
        "month_year",
        *DAILY_MEASURES,
        sunshine_hours,
        "source_file",
        *carry,
    )


def silver_days(days_per_load: DataFrame) -> DataFrame:
    """Return the silver row for each city and date, taken from its winning load."""
    return to_silver_schema(last_load_wins(days_per_load))


def aggregate_daily_weather(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly readings to one silver row per city and date."""
    return silver_days(aggregate_daily_per_load(hourly))


def select_winning_loads(hourly: DataFrame) -> DataFrame:
    """Return the winning source_file for each city and date, with its ``hour_count``."""
    # Grouping by file first allows a hash aggregation; taking the max of a string would sort every hourly row.
    load_days = hourly.groupBy("city", to_local_date("ts").alias("date"), "source_file")
    return last_load_wins(load_days.agg(count("*").alias("hour_count")))


def select_hours_for_days(
    hourly: DataFrame, load_days: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Return the hourly rows for each distinct row of ``load_days``, a ``select_winning_loads`` result with extra columns.

    The days of each month are encoded as a bitmask. This makes the lookup table up to 31 times smaller, so the
    hourly rows are shuffled only if it is too large to broadcast. If a load has more than ``HOURS_PER_SLICE`` rows
    in a month, ``slice`` splits them into buckets of about that size; otherwise it is null.

    If ``partition_by`` names one of the extra columns, the result is repartitioned by it, at about
    ``HOURS_PER_TASK`` rows per partition.
    """
    by_month = load_days.groupBy(
        *load_days.drop("date", "hour_count").columns,
        trunc("date", "month").alias("_month"),
    )
    load_months, strategy = materialize_for_join(
        by_month.agg(
            expr("bit_or(shiftleft(1L, day(date)))").alias("_days"),
            F.sum("hour_count").alias("_hours"),
        )
    )
    # Row ids are deterministic for a scan, and are the only way to distinguish duplicate rows.
    with_month = hourly.withColumns(
        {
            "_month": trunc(to_local_date("ts"), "month"),
            "_row": monotonically_increasing_id(),
        }
    )
    join_keys = ["city", "source_file", "_month"]
    if strategy == "broadcast":
        candidates = with_month.join(broadcast(load_months), join_keys)
    else:
        candidates = salted_join(
            with_month, load_months, join_keys, matches="_hours", row_id="_row"
        )
    num_slices = ceil(col("_hours") / HOURS_PER_SLICE)
    sliced = candidates.withColumn(
        "slice", when(num_slices > 1, pmod(xxhash64("_row"), num_slices))
    )
    hours = sliced.filter("bit_get(_days, day(ts)) = 1").drop(
        "_month", "_days", "_hours", "_row"
    )
    return (
        _repartition_hours(hours, load_months, partition_by) if partition_by else hours
    )


def _repartition_hours(hours: DataFrame, load_months: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, or by key, date and slice if any key has too many rows for one task."""
    key_counts = load_months.groupBy(key).agg(F.sum("_hours").alias("hours"))
    total_rows, max_key_rows = (
        key_counts.agg(F.sum("hours"), F.max("hours")).fillna(0).first()
    )
    num_partitions = max(
        get_parallelism(hours.sparkSession), math.ceil(total_rows / HOURS_PER_TASK)
    )
    partition_keys = (
        [key] if max_key_rows <= HOURS_PER_TASK else [key, to_local_date("ts"), "slice"]
    )
    return hours.repartition(num_partitions, *partition_keys)


def hours_present() -> Column:
    """Return an aggregate expression for the bitmask of hours of the day that have a row."""
    return expr("bit_or(shiftleft(1, hour(ts)))").alias("hours_present")


def aggregate_by_hour(hourly: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Return, per city and date, the winning load's ``hours_present`` and each SQL aggregate as an array of 24 hourly values.

    Days are aggregated on the map side, so the shuffle moves one row per day instead of one per hour.
    """

    def build_hourly_array(name: str) -> Column:
        values = ", ".join(
            f"{aggregates[name]} FILTER (WHERE hour = {hour})"
            for hour in range(HOURS_PER_DAY)
        )
        return expr(f"array({values})").alias(name)

    hours = hourly.withColumns({"date": to_local_date("ts"), "hour": F.hour("ts")})
    days = hours.groupBy(*DAY_KEY, "source_file").agg(
        hours_present(), *map(build_hourly_array, aggregates)
    )
    return last_load_wins(days).drop("source_file")


def average_by_hour(hourly: DataFrame, **readings: Column) -> DataFrame:
    """Run ``aggregate_by_hour`` with the mean of each reading."""
    return aggregate_by_hour(
        hourly.withColumns(readings), {name: f"avg({name})" for name in readings}
    )


def aggregate_daily_with_load_time(hourly: DataFrame) -> DataFrame:
    """Run ``aggregate_daily_per_load`` and add ``load_time``, the latest ``loaded_at`` of the whole load."""
    days = aggregate_daily_per_load(hourly, F.max("loaded_at").alias("load_time"))
    return days.withColumn(
        "load_time", F.max("load_time").over(Window.partitionBy("city", "source_file"))
    )


def deduplicate_by_load_time(days_with_load_time: DataFrame) -> DataFrame:
    """Deduplicate by city and date, keeping the most recently arrived load. File name order only breaks ties."""
    return first_per_group(days_with_load_time, DAY_KEY, ["-load_time", "-source_file"])


def merge_newest_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` days into ``stored`` by load time. Both must be results of ``deduplicate_by_load_time``.

    ``change`` is "kept" for days only in ``stored``, "inserted" for days only in ``incoming`` and "updated" otherwise.
    """
    existing = stored.withColumn("change", lit("kept"))
    combined = existing.union(
        incoming.withColumn("change", lit("inserted")).select(*existing.columns)
    )
    is_matched = count("*").over(Window.partitionBy(*DAY_KEY)) > 1
    return deduplicate_by_load_time(
        combined.withColumn(
            "change", when(is_matched, "updated").otherwise(col("change"))
        )
    )


def latest_hours(hourly: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each city and hour, without mixing values across revisions."""
    return first_per_group(
        hourly,
        ["city", "ts"],
        ["-loaded_at", "-source_file", *[f"-{name}" for name in MEASURES]],
    )
