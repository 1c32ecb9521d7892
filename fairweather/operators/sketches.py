"""Approximate aggregations using mergeable sketches, for when shuffling every distinct value is too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from fairweather.functions.tags import tag_set
from fairweather.operators.profiling import QUARTILES
from fairweather.schemas import MEASURES

SKETCH_GROUPS = 1000


def estimate_weather_quartiles(
    hourly: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate quartiles per city and measure as observed values with a relative rank error of at most ``rank_error``."""
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            count(measure).alias("value_count"),
            percentile_approx(measure, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
        ).alias(measure)
        for measure in MEASURES
    ]
    per_measure = (
        hourly.groupBy("city")
        .agg(*summaries)
        .unpivot("city", list(MEASURES), "measure", "summary")
    )
    return per_measure.filter(col("summary.value_count") > 0).select(
        "city",
        "measure",
        "summary.value_count",
        *[
            get("summary.quartiles", index).alias(name)
            for index, name in enumerate(QUARTILES)
        ],
    )


def estimate_distinct_per_tag(
    features: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count features per tag and estimate their distinct ids and names with HyperLogLog (about 1% error by default)."""

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, precision_bits))

    exploded = features.select("id", "name", explode(tag_set()).alias("kind"))
    return exploded.groupBy("kind").agg(
        count("*").alias("feature_count"),
        estimate_distinct("id").alias("approx_places"),
        estimate_distinct("name").alias("approx_names"),
    )


def estimate_frequent_names(places: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all names found in at least a ``min_support`` fraction of named rows, and none below half that fraction.

    Each task builds one fixed-size frequent-items sketch, and only the sketches are merged: first within
    ``SKETCH_GROUPS`` task groups, then across them. Counts are overestimated by less than a quarter of the threshold.
    """
    # A sketch that tracks m items has an error of at most 3.5 / m of the row count.
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    names = places.filter(col("name") != "").select(
        "name", (spark_partition_id() % SKETCH_GROUPS).alias("group")
    )
    # Spark fails if a task has no sketch to combine, so combine in one task and add a placeholder row to guarantee one.
    placeholder = places.sparkSession.range(1, numPartitions=1).select(lit(""), lit(0))
    partial_sketches = (
        names.union(placeholder)
        .groupBy("group")
        .agg(
            count_if(col("name") != "").alias("named_rows"),
            call_function(
                "approx_top_k_accumulate", col("name"), lit(max_items_tracked)
            ).alias("sketch"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    estimates = partial_sketches.repartition(1).agg(
        F.sum("named_rows").alias("named_rows"),
        call_function("approx_top_k_estimate", merged_sketch, lit(top_k)).alias(
            "items"
        ),
    )
    items = estimates.select(
        "named_rows", inline("items").alias("name", "approx_count")
    ).filter(col("name") != "")
    return items.filter(
        col("approx_count") >= 0.75 * min_support * col("named_rows")
    ).drop("named_rows")
