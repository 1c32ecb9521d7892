"""Least-squares fit of each city's annual temperature cycle.

A fit only needs the means and covariances of its columns. These are built-in aggregates, so all cities are
fitted in a single aggregation, and each city's small system of normal equations is solved with column expressions.
"""

import itertools
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_distinct,
    covar_pop,
    date_diff,
    explode,
    expr,
    hypot,
    lit,
    sequence,
    sin,
    sqrt,
    trunc,
    try_divide,
)

from fairweather.execution import materialize

EPOCH = date(2023, 1, 1)
DAYS_PER_YEAR = 365.25

_TARGET_COLUMN = "daily_avg_temperature"

# Regularization that prevents extreme extrapolation for cities observed during only part of the year.
_FORECAST_RIDGE_PENALTY = 0.002


def _regression_terms() -> dict[str, Column]:
    years = date_diff("date", lit(EPOCH)) / DAYS_PER_YEAR
    return {
        "years": years,
        "sine": sin(2 * math.pi * years),
        "cosine": cos(2 * math.pi * years),
    }


def _count_calendar_months() -> Column:
    return expr("bit_count(bit_or(shiftleft(1, month(date))))")


def _compute_moments(
    daily: DataFrame, terms: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``mean_i`` for each term and ``cov_i_j`` for i <= j, per city. The temperature has the last index."""
    columns = list(enumerate([*terms, _TARGET_COLUMN]))
    observed = daily.filter(col(_TARGET_COLUMN).isNotNull()).withColumns(
        _regression_terms()
    )
    return observed.groupBy("city").agg(
        *[avg(name).alias(f"mean_{i}") for i, name in columns],
        *[
            covar_pop(left, right).alias(f"cov_{i}_{j}")
            for (i, left), (j, right) in itertools.combinations_with_replacement(
                columns, 2
            )
        ],
        *extra_aggs,
    )


def _solve_normal_equations(
    moments: DataFrame, terms: Sequence[str], penalty: float = 0.0
) -> DataFrame:
    """Add ``{term}_slope``, ``intercept`` and ``residual_variance`` by Gaussian elimination."""
    target_idx = len(terms)

    def cov(i: int, j: int) -> Column:
        return col(f"cov_{i}_{j}")

    system = moments.withColumns(
        {f"cov_{i}_{i}": cov(i, i) + penalty for i in range(target_idx)}
    )
    for pivot in range(target_idx):
        system = system.withColumns(
            {
                f"cov_{i}_{j}": cov(i, j)
                - try_divide(cov(pivot, i) * cov(pivot, j), cov(pivot, pivot))
                for i, j in itertools.combinations_with_replacement(
                    range(pivot + 1, target_idx + 1), 2
                )
            }
        )
    slopes = [col(f"{term}_slope") for term in terms]
    for i in reversed(range(target_idx)):
        remainder = cov(i, target_idx) - sum(
            cov(i, j) * slopes[j] for j in range(i + 1, target_idx)
        )
        system = system.withColumn(
            f"{terms[i]}_slope", try_divide(remainder, cov(i, i))
        )

    intercept = col(f"mean_{target_idx}") - sum(
        slope * col(f"mean_{i}") for i, slope in enumerate(slopes)
    )
    return system.withColumns(
        {
            "intercept": intercept,
            "residual_variance": F.abs(cov(target_idx, target_idx)),
        }
    )


def fit_cycle_and_trend(
    daily: DataFrame, min_timeline_months: int = 12, min_calendar_months: int = 6
) -> DataFrame:
    """Return the intercept, annual trend, seasonal amplitude and RMSE of each city with enough history."""
    terms = ["years", "sine", "cosine"]
    moments = _compute_moments(
        daily,
        terms,
        count("*").alias("day_count"),
        count_distinct(trunc("date", "month")).alias("timeline_months"),
        _count_calendar_months().alias("calendar_months"),
    )
    has_enough_history = (col("timeline_months") >= min_timeline_months) & (
        col("calendar_months") >= min_calendar_months
    )
    return _solve_normal_equations(moments.filter(has_enough_history), terms).select(
        "city",
        "day_count",
        "intercept",
        col("years_slope").alias("trend_per_year"),
        hypot("sine_slope", "cosine_slope").alias("amplitude"),
        sqrt("residual_variance").alias("rmse"),
    )


def forecast_temperature(
    daily: DataFrame, start: date, end: date, min_calendar_months: int = 6
) -> DataFrame:
    """Return predicted and actual daily mean temperatures from ``start`` to ``end``, training on earlier dates.

    The model only includes the annual cycle, since a trend estimated from a few years would be mostly noise.
    """
    daily = materialize(daily.select("city", "date", _TARGET_COLUMN))
    terms = ["sine", "cosine"]
    moments = _compute_moments(
        daily.filter(col("date") < start),
        terms,
        _count_calendar_months().alias("calendar_months"),
    )
    coefficients = _solve_normal_equations(
        moments.filter(col("calendar_months") >= min_calendar_months),
        terms,
        _FORECAST_RIDGE_PENALTY,
    )

    forecast_dates = coefficients.withColumn(
        "date", explode(sequence(lit(start), lit(end)))
    ).withColumns(_regression_terms())
    predicted = col("intercept") + sum(
        col(f"{term}_slope") * col(term) for term in terms
    )
    actual = daily.filter(col("date").between(start, end)).withColumnRenamed(
        _TARGET_COLUMN, "actual_temperature"
    )
    return forecast_dates.select(
        "city", "date", predicted.alias("predicted_temperature")
    ).join(actual, ["city", "date"], "left")
