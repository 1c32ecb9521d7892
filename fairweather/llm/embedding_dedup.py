"""Near-duplicate embedding detection, using binary codes to select candidate pairs for exact comparison.

Identical vectors are deduplicated first. The codes of the remaining vectors, not the vectors themselves, are bucketed
by random-hyperplane LSH in several independent hash tables. Within a bucket, a pair is pruned if the upper confidence
bound of its estimated cosine similarity is below the threshold. Only vectors in a remaining candidate pair are fetched,
and their similarities are recomputed in double precision. Each pair is assigned to the first table in which it
collides, so links are counted locally and no list of pairs is ever shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from fairweather.execution import materialize
from fairweather.llm.binary_codes import (
    encode,
    estimate_cosines,
    rescale_vectors,
    standard_errors,
    unpack_codes,
)
from fairweather.llm.tasks import merge_component_roots, map_groups, map_values
from fairweather.operators.components import connected_components, with_component
from fairweather.operators.joins import broadcast_if_small, lookup_join


@dataclass(frozen=True)
class _LshIndex:
    threshold: float
    confidence: float
    tables: int
    bits: int
    planes: dict[int, np.ndarray] = field(default_factory=dict)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket in each table. Integer-valued arithmetic gives the same result on all machines."""
        dim = codes["query"].shape[1]
        if dim not in self.planes:
            self.planes[dim] = np.round(
                np.random.default_rng(1).normal(0, 100, (dim, self.tables * self.bits))
            )
        sign_bits = (codes["query"] @ self.planes[dim] > 0).reshape(
            len(codes), self.tables, self.bits
        )
        return sign_bits @ (1 << np.arange(self.bits))

    def open_pairs(
        self, code: np.ndarray, table: np.ndarray, side: np.ndarray
    ) -> np.ndarray:
        """Return an upper-triangular mask of the pairs assigned to this cell that may reach the threshold."""
        codes = unpack_codes(code)
        upper_bound = estimate_cosines(codes) + self.confidence * standard_errors(
            codes, self.threshold
        )
        pair_mask = np.triu(
            (upper_bound >= self.threshold) & (side[:, None] == -side), 1
        )
        if pair_mask.any():
            for earlier_buckets in self.buckets(codes).T[: table[0]]:
                pair_mask &= earlier_buckets[:, None] != earlier_buckets
        return pair_mask


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    confidence: float = 4.5,
    bucket_size: int = 256,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each input row.

    Vectors are linked only if their cosine similarity is at least ``threshold``. A pair exactly at the threshold shares
    a bucket with probability ``recall`` regardless of input size, and more similar pairs with a higher probability.
    Estimates get a margin of ``confidence`` standard errors. Buckets hold at most ``bucket_size`` vectors on average,
    and oversized buckets are compared in blocks.

    An ``embedding`` that is null, empty or all zeros, or contains a null, NaN or infinity, is never linked. Vectors of
    different lengths are not linked to each other. Rows with a null id are not compared and are kept with a null
    component. Duplicate rows count as exact copies. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    num_bits = math.ceil(math.log2(max(embeddings.count() / bucket_size, 2)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    index = _LshIndex(
        threshold,
        confidence,
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        num_bits,
    )

    vector = col("embedding")
    vec_id = col("vec_id")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = vec_id.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    hash_cols = {
        name: when(is_valid, xxhash64(lit(name), vector))
        for name in ("digest", "check")
    }
    hashed_df = embeddings.select(vec_id.cast("long"), vector).withColumns(hash_cols)
    distinct_df = (
        hashed_df.dropna(subset="digest")
        .groupBy(*hash_cols)
        .agg(
            F.min(vec_id).alias("vec_id"),
            count("*").alias("copies"),
            any_value(vector).alias("embedding"),
        )
    )
    encoded_df = materialize(
        distinct_df.withColumn("coded", _encode_vector(vector, index)).select(
            *distinct_df.columns, "coded.*"
        )
    )

    node_keys = ["vec_id", "digest"]
    cell_cols = ["group", "table", "side"]
    candidates_df = map_groups(
        _build_bucket_cells(encoded_df, 2 * bucket_size),
        "digest",
        _make_candidate_filter(index),
        [*cell_cols, *node_keys],
    )
    candidate_vectors_df = lookup_join(
        candidates_df,
        encoded_df.select(*node_keys, "code", "copies", "embedding"),
        node_keys,
    )
    linked_df = materialize(
        map_groups(
            candidate_vectors_df,
            "digest",
            _make_exact_verifier(index),
            [*node_keys, "partners", "first"],
        )
    )

    components_df = connected_components(
        linked_df.select("first", "vec_id").toDF("src", "dst").distinct(),
        by_smallest=True,
    )
    neighbor_counts_df = linked_df.groupBy(*node_keys).agg(
        F.sum("partners").alias("partners")
    )
    link_counts_df = encoded_df.join(neighbor_counts_df, node_keys, "left").select(
        *hash_cols,
        "vec_id",
        (col("copies") - 1 + zeroifnull("partners")).alias("n_links")
    )
    clusters_df = with_component(link_counts_df, "vec_id", components_df).drop("vec_id")
    component_id = coalesce("component", vec_id)
    return lookup_join(hashed_df, clusters_df, list(hash_cols), "left").select(
        vec_id,
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(vec_id).alias("kept"),
    )


def _encode_vector(vector: Column, index: _LshIndex) -> Column:
    """Return a struct of the vector's packed binary ``code`` and its LSH ``buckets``."""

    def encode_batch(batch: pa.Array) -> pa.Array:
        vectors = batch.to_numpy(zero_copy_only=False)
        lengths = batch.value_lengths().to_numpy()
        packed_codes = [b""] * len(batch)
        buckets = np.empty((len(batch), index.tables), np.int64)
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            codes = encode(np.stack(vectors[row_indices]))
            buckets[row_indices] = index.buckets(codes)
            for row_index, code in zip(row_indices, codes):
                packed_codes[row_index] = code.tobytes()
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * index.tables, buckets.ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(packed_codes, pa.binary()), bucket_lists], ["code", "buckets"]
        )

    return map_values(
        vector, lambda: encode_batch, "struct<code: binary, buckets: array<long>>"
    )


def _build_bucket_cells(encoded_df: DataFrame, block_size: int) -> DataFrame:
    """Assign codes to one comparison cell per bucket, splitting oversized buckets into one cell per pair of blocks.

    ``side`` is 1 and -1 for the two blocks of a cell, and 0 when a block is compared with itself.
    """
    bucketed_df = encoded_df.select(
        "vec_id",
        "digest",
        "code",
        size("embedding").alias("length"),
        posexplode("buckets").alias("table", "key"),
    ).withColumn("bucket", xxhash64("length", "table", "key"))
    oversized_df = (
        bucketed_df.groupBy("bucket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    own_block = pmod("digest", num_blocks)
    other_block = col("other")
    block_pairs_df = bucketed_df.join(
        broadcast_if_small(oversized_df), "bucket", "left"
    )
    block_pairs_df = block_pairs_df.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    cell_id = xxhash64(
        "bucket", least(own_block, other_block), greatest(own_block, other_block)
    )
    side = signum(own_block - other_block).cast("byte").alias("side")
    return block_pairs_df.select(
        cell_id.alias("group"),
        cell_id.alias("cell"),
        "table",
        side,
        "vec_id",
        "digest",
        "code",
    )


def _make_candidate_filter(index: _LshIndex) -> Callable:
    def filter_candidates(cell, table, side, vec_id, digest, code):
        pair_mask = index.open_pairs(code, table, side)
        is_candidate = pair_mask.any(axis=0) | pair_mask.any(axis=1)
        return [column[is_candidate] for column in (cell, table, side, vec_id, digest)]

    return filter_candidates


def _make_exact_verifier(index: _LshIndex) -> Callable:
    def verify_candidates(table, side, vec_id, digest, code, copies, embedding):
        left, right = np.nonzero(index.open_pairs(code, table, side))
        vectors = rescale_vectors(np.stack(embedding))
        dot_products = vectors @ vectors.T
        squared_norms = dot_products.diagonal()
        is_link = (
            dot_products[left, right]
            / np.sqrt(squared_norms[left] * squared_norms[right])
            >= index.threshold
        )
        left, right = left[is_link], right[is_link]

        neighbor_counts = np.bincount(left, copies[right], len(copies)) + np.bincount(
            right, copies[left], len(copies)
        )
        roots = merge_component_roots(np.arange(len(copies)), left, right)
        min_ids = vec_id.copy()
        np.minimum.at(min_ids, roots, vec_id)
        return [
            column[neighbor_counts > 0]
            for column in (vec_id, digest, neighbor_counts, min_ids[roots])
        ]

    return verify_candidates
