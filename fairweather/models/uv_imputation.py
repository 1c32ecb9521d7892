"""Imputation of missing UV readings.

UV depends mainly on solar elevation, approximated by city, month and hour of day, and on cloud cover, measured by
the hour's sunshine duration. The model is therefore one linear regression of UV on sunshine per city, month and
hour. Groups without readings fall back to the regression for the city and hour, and then to the global one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    expr,
    get,
    greatest,
    least,
    lit,
    month,
    posexplode,
    struct,
    try_divide,
)

from fairweather.execution import materialize, materialize_with_metric
from fairweather.functions.dates import timestamp_at_hour
from fairweather.functions.numbers import seconds_to_hours
from fairweather.functions.weather import PLAUSIBLE_RANGES, null_if_implausible
from fairweather.operators.weather_days import average_by_hour

HELD_OUT_DAYS = (10, 20, 30)

# Sufficient statistics for the regression. They are additive, so the fallback models need no extra pass over the data.
_REGRESSION_AGGREGATES = {
    "hours": "count(*)",
    "uv": "sum(actual_uv)",
    "pairs": "count(sunshine)",
    "x": "sum(sunshine)",
    "y": "sum(if(sunshine IS NULL, NULL, actual_uv))",
    "xx": "sum(sunshine * sunshine)",
    "xy": "sum(sunshine * actual_uv)",
}

# Ridge penalty that shrinks the slope towards zero when sunshine has little variance.
_SLOPE_PENALTY = 0.05


def impute_uv(
    hourly: DataFrame, held_out_days: Sequence[int] = HELD_OUT_DAYS
) -> DataFrame:
    """Return ``predicted_uv`` for hours without a plausible reading and for days of the month held out for testing."""
    daily = average_by_hour(
        hourly,
        actual_uv=null_if_implausible("uv_index"),
        sunshine=seconds_to_hours(null_if_implausible("sunshine_duration")),
    ).withColumns(
        {
            "month": month("date"),
            "held_out": dayofmonth("date").isin(list(held_out_days)),
        }
    )
    # Partition by city and month so that the exploded hours are aggregated within the same task.
    daily = materialize(daily.repartition("city", "month"))

    stats = struct(
        *[
            expr(agg_sql).cast("double").alias(name)
            for name, agg_sql in _REGRESSION_AGGREGATES.items()
        ]
    )
    rolled_up_stats = struct(
        *[F.sum(f"by_month.{name}").alias(name) for name in _REGRESSION_AGGREGATES]
    )
    training = _explode_hours(daily.filter(~col("held_out"))).filter(
        col("actual_uv").isNotNull()
    )
    by_month, global_totals = materialize_with_metric(
        training.groupBy("city", "hour", "month").agg(stats.alias("by_month")),
        rolled_up_stats,
    )
    by_hour = by_month.groupBy("city", "hour").agg(rolled_up_stats.alias("by_hour"))
    global_stats = struct(
        *[
            lit(total).cast("double").alias(name)
            for name, total in zip(_REGRESSION_AGGREGATES, global_totals)
        ]
    )

    to_predict = _explode_hours(daily).filter(
        col("held_out") | col("actual_uv").isNull()
    )
    with_stats = to_predict.join(by_month, ["city", "hour", "month"], "left").join(
        by_hour, ["city", "hour"], "left"
    )
    min_uv, max_uv = (lit(float(bound)) for bound in PLAUSIBLE_RANGES["uv_index"])
    estimate = coalesce(
        _predict_linear(col("by_month")),
        _predict_linear(col("by_hour")),
        _predict_linear(global_stats),
        min_uv,
    )
    predicted = least(greatest(estimate, min_uv), max_uv).alias("predicted_uv")
    return with_stats.select(
        "city",
        timestamp_at_hour("date", "hour").alias("ts"),
        "held_out",
        "actual_uv",
        predicted,
    )


def _explode_hours(daily: DataFrame) -> DataFrame:
    """Explode the output of ``average_by_hour`` into one row per hour present in the source data."""
    hours = daily.select(
        *daily.drop("actual_uv").columns,
        posexplode("actual_uv").alias("hour", "actual_uv"),
    )
    return hours.filter("bit_get(hours_present, hour) = 1").withColumn(
        "sunshine", get("sunshine", "hour")
    )


def _predict_linear(stats: Column) -> Column:
    """Predict UV from the row's sunshine, falling back to the mean UV when sunshine is null."""
    mean_x = try_divide(stats["x"], stats["pairs"])
    slope = (stats["xy"] - mean_x * stats["y"]) / (
        stats["xx"] - mean_x * stats["x"] + _SLOPE_PENALTY
    )
    return stats["uv"] / stats["hours"] + coalesce(
        slope * (col("sunshine") - mean_x), lit(0.0)
    )
