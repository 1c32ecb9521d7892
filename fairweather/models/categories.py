"""Predict the category of a place from the words in its name, using naive Bayes.

The model is a DataFrame with one row per word, trained with an aggregation and applied with a join, so it scales to
any vocabulary size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    log1p,
    right,
    size,
    when,
    zeroifnull,
    zip_with,
)

from fairweather.execution import materialize_with_metric
from fairweather.functions.names import name_words
from fairweather.functions.tags import categories_of
from fairweather.operators.joins import lookup_join

HELD_OUT_SUFFIXES = ("0", "5")

# Pseudo-count added to each word, distributed across the categories according to their priors.
_SMOOTHING = 2.0

# Weights are fixed-point integers (thousandths), so scores and predictions do not depend on summation order.
_WEIGHT_SCALE = 1000


def get_root_kinds(kinds_df: DataFrame) -> tuple[str, ...]:
    """Return the kinds without a parent. Safe to collect, as the hierarchy does not grow with the number of places."""
    roots = kinds_df.filter(col("parent_kind").isNull()).collect()
    if not roots:
        raise ValueError("The hierarchy has no top-level kinds.")
    return tuple(sorted(row.kind for row in roots))


def categorise_by_name(
    places_df: DataFrame,
    categories: tuple[str, ...],
    held_out_suffixes: tuple[str, ...] = HELD_OUT_SUFFIXES,
) -> DataFrame:
    """Return ``predicted_kind`` for each named place that is uncategorised or held out for evaluation.

    A categorised place is held out if its xid ends with one of ``held_out_suffixes``; ``is_correct`` is set for these.
    """
    named_df = (
        places_df.filter(col("name") != "").select("xid", "name", "kinds").distinct()
    )
    tokenized_df = named_df.select(
        "xid",
        "name",
        array_distinct(name_words("name")).alias("words"),
        categories_of("kinds", categories).alias("categories"),
    )
    is_categorised = size("categories") > 0
    is_held_out = is_categorised & right("xid", lit(1)).isin(list(held_out_suffixes))
    is_training = is_categorised & ~is_held_out

    category_counts = array(
        *[
            count_if(is_training & array_contains("categories", kind))
            for kind in categories
        ]
    )
    features_df, totals = materialize_with_metric(tokenized_df, category_counts)
    priors = [(total + 1) / (sum(totals) + len(categories)) for total in totals]
    weights_df = _fit_word_weights(
        features_df.filter(is_training), category_counts, priors
    )

    prediction = element_at(
        lit(list(categories)), array_position("scores", array_max("scores")).cast("int")
    )
    return _with_scores(features_df.filter(~is_training), weights_df, priors).select(
        "xid",
        "name",
        is_held_out.alias("held_out"),
        prediction.alias("predicted_kind"),
        when(is_held_out, array_contains("categories", prediction)).alias("is_correct"),
    )


def _fit_word_weights(
    training_df: DataFrame, category_counts: Column, priors: list[float]
) -> DataFrame:
    """Return each ``word`` with its ``weights``: a smoothed, scaled log-likelihood ratio per category."""

    def compute_weight(count: Column, prior: Column) -> Column:
        return floor(_WEIGHT_SCALE * log1p(count / (_SMOOTHING * prior)))

    counts_df = (
        training_df.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(category_counts.alias("counts"))
    )
    return counts_df.select(
        "word", zip_with("counts", lit(priors), compute_weight).alias("weights")
    )


def _with_scores(
    features_df: DataFrame, weights_df: DataFrame, priors: list[float]
) -> DataFrame:
    """Score each place against every category. Names with only out-of-vocabulary words fall back to the priors."""
    joined_df = lookup_join(
        features_df.withColumn("word", explode_outer("words")),
        weights_df,
        ["word"],
        "left",
    )
    scores = [
        zeroifnull(F.sum(get("weights", index)))
        + round(_WEIGHT_SCALE * math.log(prior))
        for index, prior in enumerate(priors)
    ]
    return joined_df.groupBy("xid", "name", "categories").agg(
        array(*scores).alias("scores")
    )
