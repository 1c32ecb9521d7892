"""Data quality checks for hourly weather: gaps, out-of-range values, conflicting loads and late-arriving data."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    expr,
    inline,
    lag,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from fairweather.functions.dates import to_local_date, hours_since_epoch
from fairweather.functions.keys import backfill_label
from fairweather.functions.numbers import snap_to_zero
from fairweather.functions.weather import PLAUSIBLE_RANGES
from fairweather.operators.profiling import combine_key_uniqueness
from fairweather.operators.weather_days import (
    DAY_KEY,
    aggregate_daily_per_load,
    hours_present,
)

# The monthly job runs on this day and expects the previous month's data to have arrived.
RUN_DAY_OF_MONTH = 5

_NULL_COUNT_COLUMNS = {
    "temperature_2m": "null_temperature",
    "rain": "null_rain",
    "uv_index": "null_uv",
    "sunshine_duration": "null_sunshine",
}


def time_coverage(hourly: DataFrame) -> DataFrame:
    """Profile each load's time range, missing hours, duplicates and null measures. Timestamps must be on the hour."""
    # Encode each day's hours as a bitmask, so counting distinct hours shuffles only daily rows.
    days = hourly.groupBy("city", "source_file", to_local_date("ts")).agg(
        count("*").alias("row_count"),
        hours_present(),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *[
            count_if(col(measure).isNull()).alias(name)
            for measure, name in _NULL_COUNT_COLUMNS.items()
        ],
    )
    first_ts = F.min("first_ts")
    last_ts = F.max("last_ts")
    distinct_hours = F.sum(bit_count("hours_present"))
    return days.groupBy("city", "source_file").agg(
        F.sum("row_count").alias("row_count"),
        distinct_hours.alias("distinct_hours"),
        first_ts.alias("first_ts"),
        last_ts.alias("last_ts"),
        (
            hours_since_epoch(last_ts)
            - hours_since_epoch(first_ts)
            + 1
            - distinct_hours
        ).alias("missing_hours"),
        *[F.sum(name).alias(name) for name in _NULL_COUNT_COLUMNS.values()],
    )


def count_hours_per_load_day(hourly: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``hours_present`` per city, source_file and date. Timestamps must be on the hour."""
    days = hourly.groupBy("city", "source_file", to_local_date("ts").alias("date"))
    return days.agg(count("*").alias("row_count"), hours_present())


def measure_hour_uniqueness(load_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``measure_key_uniqueness`` metrics for ``keys`` and ``ts`` from ``count_hours_per_load_day`` output."""
    days = load_days.groupBy(*keys, "date").agg(
        F.sum("row_count").alias("row_count"),
        bit_count(bit_or("hours_present")).alias("distinct_keys"),
    )
    return combine_key_uniqueness(days)


def find_out_of_range_values(hourly: DataFrame) -> DataFrame:
    """Return one row per reading outside its plausible range, across all loads."""
    predicates = {
        measure: f"{measure} < {low} OR {measure} > {high}"
        for measure, (low, high) in PLAUSIBLE_RANGES.items()
    }
    invalid_rows = hourly.filter(" OR ".join(predicates.values()))
    invalid_values = invalid_rows.withColumns(
        {
            measure: when(expr(predicate), col(measure))
            for measure, predicate in predicates.items()
        }
    )
    return invalid_values.unpivot(
        ["city", "source_file", "ts"], list(predicates), "measure", "value"
    ).dropna(subset="value")


def find_missing_ranges(hourly: DataFrame, start: date, end: date) -> DataFrame:
    """Find each city's missing date ranges from ``start`` to ``end``, with the backfill label for each."""
    day_before_start = lit(start - timedelta(days=1))
    day_after_end = lit(end + timedelta(days=1))
    # Sentinel dates: out-of-range rows map to the day before start, and the day after end closes each city's last gap.
    day = when(to_local_date("ts").between(start, end), to_local_date("ts")).otherwise(
        day_before_start
    )
    existing_dates = hourly.select("city", day.alias("date")).distinct()

    city_window = Window.partitionBy("city").orderBy("date")
    adjacent_dates = existing_dates.select(
        "city",
        "date",
        lag("date").over(city_window).alias("previous"),
        lead("date").over(city_window).alias("next"),
    )

    def build_gap(earlier: Column, later: Column) -> Column:
        return struct(
            date_add(earlier, 1).alias("start_date"),
            date_sub(later, 1).alias("end_date"),
        )

    leading_gap = when(
        col("previous").isNull(), build_gap(day_before_start, col("date"))
    )
    gaps = adjacent_dates.select(
        "city",
        inline(
            array(leading_gap, build_gap(col("date"), coalesce("next", day_after_end)))
        ),
    )
    return gaps.filter("start_date <= end_date").withColumns(
        {
            "missing_days": date_diff("end_date", "start_date") + 1,
            "label": backfill_label("start_date", "end_date"),
        }
    )


def find_overlap_conflicts(hourly: DataFrame) -> DataFrame:
    """Find days present in multiple loads, with the file that takes precedence, the newest file and the value spread."""

    def compute_spread(measure: str) -> Column:
        return snap_to_zero(F.max(measure) - F.min(measure))

    days = aggregate_daily_per_load(
        hourly, F.max("loaded_at").alias("loaded_at")
    ).groupBy(*DAY_KEY)
    return days.agg(
        count("*").alias("load_count"),
        F.max("source_file").alias("winning_file"),
        F.max(struct("loaded_at", "source_file"))["source_file"].alias("newest_file"),
        compute_spread("daily_avg_temperature").alias("temperature_spread"),
        compute_spread("daily_rain").alias("rain_spread"),
    ).filter(col("load_count") > 1)


def arrivals_per_load(hourly: DataFrame) -> DataFrame:
    """Summarise arrivals per load and ``load_date``. A row is late if it was loaded after the run date for its month."""
    due_date = date_add(last_day(to_local_date("ts")), RUN_DAY_OF_MONTH)
    return hourly.groupBy(
        to_local_date("loaded_at").alias("load_date"), "city", "source_file"
    ).agg(
        count("*").alias("row_count"),
        count_if(to_local_date("loaded_at") > due_date).alias("late_rows"),
        F.min("ts").alias("oldest_ts"),
        F.max("ts").alias("newest_ts"),
    )


def aggregate_arrivals(
    arrivals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up the output of ``arrivals_per_load`` by ``keys``."""
    return arrivals.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("late_rows").alias("late_rows"),
        F.min("oldest_ts").alias("oldest_ts"),
        F.max("newest_ts").alias("newest_ts"),
        *extra_aggs,
    )


def arrivals_per_day(arrivals: DataFrame) -> DataFrame:
    """Roll up arrivals from one row per load_date and load to one row per load_date."""
    return aggregate_arrivals(arrivals, ["load_date"], count("*").alias("load_count"))
