"""Split a table into shards of nearly equal size, using range partitioning with sampled splitters.

A size-weighted sample of the keys partitions the table into many more ranges than there are shards. Ranges that are
skewed or straddle a shard boundary are resampled and split again. Consecutive ranges are then assigned to shards
by their exact sizes, so sampling errors do not accumulate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from fairweather.llm.columns import constant_array, text_or_empty
from fairweather.llm.frames import unique_column_name
from fairweather.llm.ranges import RANGE_SKEW_FACTOR, Ranges

RANGES_PER_SHARD = 32
BOUNDARY_SUBRANGES = 16
MAX_RANGE_SIZE = 2**30
ID_BYTES = 8


def document_size() -> Column:
    """Return the document size in bytes: the UTF-8 text plus the id."""
    return octet_length(text_or_empty()).cast("long") + ID_BYTES


def document_key() -> Column:
    """Return a hash sort key that interleaves sources and co-locates identical texts."""
    return xxhash64(text_or_empty())


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tiebreaker_col: str = "doc_id",
    max_group_share: float = 0.05,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it, ordered by ``key``, nulls first.

    Rows with the same key share a shard unless their total size exceeds roughly ``max_group_share`` of a shard, in
    which case they are split by a hash of ``tiebreaker_col``. Every row gets a unique slot, including duplicates and
    rows with a null tiebreaker. A null size counts as 0. Rows are never split, so shards may be empty next to a row
    the size of several shards, or when there are fewer rows than shards. Existing ``shard`` and ``slot`` columns are
    overwritten, and empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    ranges = Ranges.of(df, key, col(tiebreaker_col), size)
    shard_size = max(sum(ranges.weights), 1) / num_shards
    range_size = min(shard_size / RANGES_PER_SHARD, MAX_RANGE_SIZE)

    def get_subrange_size(start: int, weight: int) -> float | None:
        if start // shard_size != (start + weight - 1) // shard_size:
            return range_size / BOUNDARY_SUBRANGES
        return range_size if weight > RANGE_SKEW_FACTOR * range_size else None

    max_group_size = max_group_share * shard_size
    ranges = ranges.subdivided([range_size], max_group_size)
    ranges = ranges.subdivided(
        list(map(get_subrange_size, ranges.weights_before, ranges.weights)),
        max_group_size,
    )

    midpoints = [
        start + weight / 2
        for start, weight in zip(ranges.weights_before, ranges.weights)
    ]
    shard_by_range = [
        min(int(midpoint // shard_size), num_shards - 1) for midpoint in midpoints
    ]
    first_row_by_shard: dict[int, int] = {}
    shard_offsets = [
        first_row_by_shard.setdefault(shard, offset)
        for shard, offset in zip(shard_by_range, ranges.rows_before)
    ]

    location_col = unique_column_name(df, "location")
    location = col(location_col)
    shard_columns = {
        "shard": constant_array(shard_by_range, "int")[location["range"]],
        "slot": location["rows_before"]
        - constant_array(shard_offsets, "long")[location["range"]],
    }
    return ranges.locate(df, location_col).withColumns(shard_columns).drop(location_col)


def write_shards(documents_df: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents as Parquet to a new directory, partitioned by ``shard`` with files sorted by ``slot``."""
    sharded_df = assign_shards(
        documents_df, num_shards, document_key(), document_size()
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
