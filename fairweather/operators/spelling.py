"""Exact edit-distance similarity join on the names of nearby places.

Candidate pairs come from blocking on a spatial grid, where most blocks contain only a few names. Oversized blocks
also use prefix filtering: two names are candidates only if they share several of their rarest bigrams. An edit
destroys at most two bigrams, so similar names always pass, while a common stem such as "Parish Church of" is too
frequent to generate candidates (based on Xiao, Wang and Lin, "Ed-Join", 2008). This produces dozens of signature rows
per name, so they are generated and matched within the block's partition, and shuffled only if it is too large for one task.
"""

import itertools
import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    from_json,
    get,
    levenshtein,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fairweather.execution import (
    get_parallelism,
    materialize,
    materialize_with_count,
    repartition_if_needed,
)
from fairweather.functions import geo
from fairweather.functions.names import character_bigrams
from fairweather.operators.joins import (
    BYTES_PER_VALUE,
    choose_join_strategy,
    lookup_join,
)

MAX_NAMES_PER_BLOCK = 100

# Target partition size, in names, for oversized blocks. A block larger than MAX_WHOLE_BLOCK is split across tasks.
MAX_NAMES_PER_TASK = 25_000
MAX_WHOLE_BLOCK = 100_000

_BLOCK_WIDTH_IN_RADII = 8

# Requiring more shared bigrams yields fewer candidate pairs but more signatures per name.
_MAX_SHARED_BIGRAMS = 6
_MAX_SIGNATURES = 100


def find_similar_names(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    radius_m: float,
    names_per_block: int = MAX_NAMES_PER_BLOCK,
) -> DataFrame:
    """Return distinct (name, similar_name, edits) rows for two DataFrames with ``name`` and valid ``lat`` and ``lon``.

    The result includes every pair of different names within ``max_edits`` edits whose rows are within ``radius_m``.
    The radius is only used to prune candidates, so some returned pairs may be farther apart.
    """
    search_radius_m = geo.arc_to_chord_m(radius_m) + geo.DISTANCE_TOLERANCE_M
    block_m = search_radius_m * _BLOCK_WIDTH_IN_RADII
    probes = _assign_blocks(
        left, explode(geo.neighbor_cube_keys(search_radius_m, block_m))
    )
    targets = materialize(_assign_blocks(right, geo.cube_key(block_m)).distinct())

    oversized_blocks, oversized_count = _find_oversized_blocks(targets, names_per_block)
    if oversized_count:
        combined = probes.withColumn("is_sought", lit(True)).union(
            targets.withColumn("is_sought", lit(False))
        )
        oversized_candidates = _match_oversized_blocks(
            combined.join(oversized_blocks, "block", "left_semi").distinct(), max_edits
        )
        candidates = _join_candidates(
            probes, targets.join(oversized_blocks, "block", "left_anti"), "block"
        ).union(oversized_candidates)
    else:
        candidates = _join_candidates(probes, targets, "block")

    scored = candidates.withColumn(
        "edits", levenshtein("name", "similar_name", max_edits)
    )
    return scored.filter(col("edits") > 0).distinct()


def _assign_blocks(names: DataFrame, block_key: Column) -> DataFrame:
    return names.withColumns(geo.to_cartesian()).select(
        "name", block_key.alias("block")
    )


def _find_oversized_blocks(names: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Return the blocks with more than ``size`` names, with a size-based join hint, and their count."""
    blocks, count = materialize_with_count(
        names.groupBy("block").count().filter(col("count") > size).select("block")
    )
    return blocks.hint(choose_join_strategy(count * BYTES_PER_VALUE)), count


def _join_candidates(probes: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore the many keys per name, so it would broadcast a large side.
    target_names = targets.select(key, col("name").alias("similar_name")).hint("merge")
    return (
        probes.join(target_names, key)
        .filter("name != similar_name")
        .select("name", "similar_name")
    )


def _match_oversized_blocks(names: DataFrame, max_edits: int) -> DataFrame:
    names, name_count = materialize_with_count(names)
    skewed_blocks, skewed_count = _find_oversized_blocks(names, MAX_WHOLE_BLOCK)
    num_partitions = max(
        get_parallelism(names.sparkSession), math.ceil(name_count / MAX_NAMES_PER_TASK)
    )
    candidates = _match_within_partitions(
        names.join(skewed_blocks, "block", "left_anti").repartition(
            num_partitions, "block"
        ),
        max_edits,
    )
    if not skewed_count:
        return candidates
    return candidates.union(
        _match_across_partitions(
            names.join(skewed_blocks, "block", "left_semi"), max_edits
        )
    )


def _match_within_partitions(names: DataFrame, max_edits: int) -> DataFrame:
    """Find candidate pairs in names partitioned by block. Every key includes the block, so no extra shuffle is needed."""
    bigrams = names.withColumn("pair", explode(character_bigrams("name")))
    bigram_counts = bigrams.withColumn(
        "count", F.count("*").over(Window.partitionBy("block", "pair"))
    )
    signatures = _with_signatures(_rarest_bigrams(bigram_counts, max_edits), max_edits)
    target_names = collect_list(when(~col("is_sought"), col("name"))).over(
        Window.partitionBy("block", "signature")
    )
    probes = signatures.withColumn("offered", target_names).filter("is_sought")
    return probes.select("name", explode("offered").alias("similar_name")).filter(
        "name != similar_name"
    )


def _match_across_partitions(names: DataFrame, max_edits: int) -> DataFrame:
    bigrams = names.withColumn("pair", explode(character_bigrams("name")))
    bigram_counts = lookup_join(
        bigrams,
        bigrams.groupBy("block", "pair").count().hint("merge"),
        ["block", "pair"],
    )
    signatures = _with_signatures(
        repartition_if_needed(materialize(_rarest_bigrams(bigram_counts, max_edits))),
        max_edits,
    )
    return _join_candidates(
        signatures.filter("is_sought"), signatures.filter("NOT is_sought"), "signature"
    )


def _signature_bigram_counts(max_edits: int) -> tuple[int, int]:
    """Return the maximum number of bigrams the edits can destroy and the number of bigrams per signature."""
    max_lost = 2 * max_edits
    feasible_sizes = [
        n
        for n in range(1, _MAX_SHARED_BIGRAMS + 1)
        if math.comb(max_lost + n, n) <= _MAX_SIGNATURES
    ]
    return max_lost, max(feasible_sizes, default=1)


def _rarest_bigrams(bigram_counts: DataFrame, max_edits: int) -> DataFrame:
    sorted_bigrams = sort_array(collect_list(struct("count", "pair")))["pair"]
    rarest = F.slice(sorted_bigrams, 1, sum(_signature_bigram_counts(max_edits)))
    return bigram_counts.groupBy("block", "name", "is_sought").agg(
        rarest.alias("rarest")
    )


def _with_signatures(names: DataFrame, max_edits: int) -> DataFrame:
    """Explode to one row per ``signature``. Two names in a block that are within ``max_edits`` share at least one.

    With both names' bigrams sorted in the same order, their first ``signature_size`` common bigrams are
    preceded by at most ``max_lost`` others in each name.
    """
    max_lost, signature_size = _signature_bigram_counts(max_edits)

    def hash_bigrams(indices: Column) -> Column:
        return xxhash64(
            "block", *[get("rarest", indices[i]) for i in range(signature_size)]
        )

    combinations_json = json.dumps(
        list(itertools.combinations(range(max_lost + signature_size), signature_size))
    )
    signatures = transform(
        from_json(lit(combinations_json), "array<array<int>>"), hash_bigrams
    )
    return names.withColumn("signature", explode(array_distinct(signatures)))
