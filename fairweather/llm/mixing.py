"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of ``target / source size``. Within a source, these counts are accumulated
from a single random offset, and a document is emitted once for each integer that its interval of the cumulative sum
crosses. Documents are sorted by size, so the sample is also stratified by size, and each source deviates from its
target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from fairweather.execution import materialize
from fairweather.llm.columns import constant_array, text_or_empty, uniform, word_count
from fairweather.llm.frames import with_lookup_column, unique_column_name
from fairweather.llm.ranges import Ranges

# Maps a source's name and zero-based rank (code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Task cost model: the fixed cost per document on top of its size, and the maximum cost per range.
DOCUMENT_OVERHEAD = 500
MAX_RANGE_COST = 200_000_000
RANGES_PER_PARTITION = 4


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, using ``default`` for unlisted sources."""

    def get_weight(source: Column, _: Column) -> Column:
        names = [name for name in weights if name is not None]
        weight_map = map_from_arrays(
            constant_array(names, "string"),
            constant_array(map(weights.get, names), "double"),
        )
        weight = when(source.isNull(), weights.get(None)).otherwise(
            try_element_at(weight_map, source)
        )
        return coalesce(weight, lit(default))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns the values of ``cycle`` round-robin to the sorted sources."""
    return lambda _, rank: constant_array(cycle, "double")[
        (rank % len(cycle)).cast("int")
    ]


def plan_mix(
    records: DataFrame,
    weights: WeightFunction,
    budget_ratio: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to records with ``doc_id``, ``source`` and ``size`` columns.

    A budget of ``budget_ratio`` times the total size is split across sources by weight. Each target is capped at
    ``max_repeats`` times the size of its source, and the excess is redistributed to the other sources by weight.

    Null sources form one group and a null size counts as 0. Each row is sampled separately, including duplicates and
    rows with a null id. Ties in size are broken by a hash of the id, so results are deterministic. Sources of size 0
    are not sampled. Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    size = zeroifnull("size")
    source_key = struct(
        col("source").isNull().alias("unknown"),
        col("source").cast("string").alias("name"),
    )
    sort_key = struct(source_key.alias("source"), size.alias("size"))
    ranges = Ranges.of(
        records, sort_key, xxhash64(lit(seed), "doc_id"), size + DOCUMENT_OVERHEAD
    )
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges.balanced(
        min(
            sum(ranges.weights) / (RANGES_PER_PARTITION * num_partitions),
            MAX_RANGE_COST,
        )
    )

    sources_df = _with_targets(
        _compute_source_stats(ranges.records.select("place.key.*"), weights),
        budget_ratio,
        max_repeats,
    )
    allocations_df = sources_df.select(
        "source", struct("source_size", "target", "documents_before")
    )
    location_col = unique_column_name(records, "location")
    allocation_col = unique_column_name(records, "share")
    ranked_df = with_lookup_column(
        ranges.locate(records, location_col), source_key, allocations_df, allocation_col
    )

    source_size = col(allocation_col)["source_size"]
    target = col(allocation_col)["target"]
    sampling_rate = coalesce(try_divide(target, source_size), lit(0.0))
    rank_in_source = (
        col(location_col)["rows_before"] - col(allocation_col)["documents_before"]
    )
    offset = uniform(lit(seed), source_key)
    num_copies = floor(sampling_rate * (rank_in_source + 1) + offset) - floor(
        sampling_rate * rank_in_source + offset
    )
    output_cols = {
        "source_size": source_size,
        "target": target,
        "copies": least(num_copies, ceil(sampling_rate)),
    }
    return ranked_df.withColumns(output_cols).drop(location_col, allocation_col)


def mix_documents(
    documents: DataFrame,
    weights: WeightFunction,
    budget_ratio: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Emit each row unchanged as many times as ``plan_mix`` samples it, using word count (0 for null text) as size."""
    sized_df = documents.select(
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
        struct("*").alias("row"),
    )
    plan_df = plan_mix(sized_df, weights, budget_ratio, max_repeats, seed)
    return plan_df.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _compute_source_stats(sizes_df: DataFrame, weights: WeightFunction) -> DataFrame:
    """Compute each source's total size, its weight, and the number of documents in all preceding sources."""
    totals_df = materialize(
        sizes_df.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
    )
    ranges = Ranges.of(
        totals_df, col("source"), lit(0), col("documents") + DOCUMENT_OVERHEAD
    )
    ranked_df = ranges.balanced(MAX_RANGE_COST).locate(totals_df, "location")
    rank = col("location.rows_before")
    documents_before = col("location.weight_before") - rank * DOCUMENT_OVERHEAD
    weight = weights(col("source.name"), rank)
    return materialize(
        ranked_df.withColumns({"weight": weight, "documents_before": documents_before})
    )


def _with_targets(
    sources_df: DataFrame, budget_ratio: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the budget per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_repeats)
    budget_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * budget_per_weight >= cap
        total_size, num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(col("weight") * budget_per_weight, cap)
            )
        budget_per_weight = max(
            budget_per_weight,
            (budget_ratio * total_size - capped_size) / uncapped_weight,
        )
        prev_num_capped = num_capped
