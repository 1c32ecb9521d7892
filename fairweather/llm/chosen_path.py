"""Near-duplicate detection using a Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018. All documents start at the
root of each tree. A node samples ``1 / threshold`` MinHash signature positions on average and routes each document to
one child per sampled value. Two documents at the threshold are therefore expected to share one node per level, while
less similar pairs diverge quickly. Small nodes are compared exhaustively, and every edge is verified on the full
shingle sets.

A dense cluster of near-duplicates never splits. When such a cluster makes up most of a large node, it is connected
through a few pivots, compared with the node's other documents, and removed from the tree. This avoids generating all
pairs within the cluster.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fairweather.execution import (
    coalesce_by_row_count,
    materialize,
    materialize_and_coalesce,
    materialize_with_metric,
    empty_dataframe,
)
from fairweather.llm.columns import row_key, text_or_empty, uniform
from fairweather.llm.frames import with_lookup_column, fetch, unique_column_name
from fairweather.llm.shingles import (
    SIGNATURE_LENGTH,
    count_signature_matches,
    cluster_by_jaccard,
    shingle_set,
    minhash_sketch,
)
from fairweather.llm.tasks import merge_component_roots, map_groups
from fairweather.operators.components import connected_components, with_component
from fairweather.operators.joins import broadcast_if_small, lookup_join, union_all
from fairweather.schemas import BIGINT, make_struct

LEVELS_PER_SHUFFLE = 3
NUM_PIVOTS = 3

# Probability that a pair at the threshold has too few signature matches to reach exact verification.
SIGNATURE_MISS_PROBABILITY = 1e-5


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the near-duplicate search.

    Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The number of trees is chosen to reach ``recall`` in the worst case: a pair exactly at the threshold whose nodes
    stay larger than ``leaf_size`` down to ``max_depth``. Most pairs reach a leaf after three levels, where the false
    negative rate is ``SIGNATURE_MISS_PROBABILITY``. Nodes that are still large at the last level are compared in blocks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 400
    max_depth: int = 12

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 - SIGNATURE_MISS_PROBABILITY
        ):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        if min(self.shingle_words, self.leaf_size, self.max_depth) < 1:
            raise ValueError("Shingles, leaves and trees cannot be empty.")

    @property
    def shuffles(self) -> int:
        return math.ceil(self.max_depth / LEVELS_PER_SHUFFLE)

    @property
    def min_agreement(self) -> int:
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), SIGNATURE_MISS_PROBABILITY
            )
        )

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall.

        The nodes shared by a pair form a branching process, whose survival probability is computed level by level.
        """
        match_rate = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = (np.arange(SIGNATURE_LENGTH + 1) >= self.min_agreement).astype(
            float
        )
        for _ in range(self.shuffles * LEVELS_PER_SHUFFLE):
            extinction_prob = 1 - match_rate * survival_prob
            survival_prob = 1 - extinction_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * extinction_prob
            )
        match_pmf = self._agreement_chances()
        if match_pmf[survival_prob > 0].sum() <= self.recall:
            raise ValueError(
                "The signatures are too short for this recall at so low a threshold."
            )
        return next(
            num_trees
            for num_trees in count(1)
            if match_pmf @ (1 - survival_prob) ** num_trees <= 1 - self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial distribution of the number of signature matches for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def find_near_duplicates(
    documents: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its smallest id, and that document is kept. Texts are never truncated.
    Null texts and texts without words match nothing. Rows with the same id share their edges, except that a row whose
    shingle set also occurs under a smaller id joins that id's component. Rows with a null id are not compared and are
    kept with a null component. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(documents, config).drop("key")


def drop_near_duplicates(
    documents: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated on id and text."""
    duplicate_keys = (
        _assign_components(documents, config)
        .groupBy("key", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    keep_flags, has_kept_duplicates = materialize_with_metric(
        duplicate_keys, bool_or("kept")
    )
    flag_col = unique_column_name(documents, "kept")
    flagged_df = with_lookup_column(
        documents,
        _document_row_key(),
        keep_flags.filter("NOT kept").select("key", "kept"),
        flag_col,
    )
    kept_df = flagged_df.filter(isnull(flag_col)).drop(flag_col)
    return (
        kept_df.dropDuplicates(["doc_id", "text"]) if has_kept_duplicates else kept_df
    )


def _document_row_key() -> Column:
    return row_key("doc_id", "text")


def _assign_components(documents: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the ``find_near_duplicates`` result with each row's join ``key``."""
    doc_id = col("doc_id").cast("long")
    text = text_or_empty().cast("binary")
    texts = documents.select(doc_id, text.alias("text"))
    with_sketch = documents.select(
        _document_row_key().alias("key"),
        doc_id,
        minhash_sketch(text, config.shingle_words).alias("sketch"),
    )
    sketches = materialize(with_sketch.select("key", "doc_id", "sketch.*"))
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sketch_aggs = [any_value(name).alias(name) for name in ("n_shingles", "signature")]
    by_fingerprint = sketches.filter(is_comparable).groupBy("fingerprint")
    distinct_sets = materialize_and_coalesce(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )

    components = connected_components(
        _find_similarity_edges(distinct_sets, texts, config), by_smallest=True
    )
    component_lookup = with_component(
        distinct_sets.select("fingerprint", "doc_id"), "doc_id", components
    ).drop("doc_id")
    component = when(is_comparable, col("component")).otherwise(col("doc_id"))
    result_columns = component.alias("component_id"), component.eqNullSafe(
        col("doc_id")
    ).alias("kept")
    return lookup_join(sketches, component_lookup, ["fingerprint"], "left").select(
        "key", "doc_id", "n_shingles", *result_columns
    )


def _find_similarity_edges(
    distinct_sets: DataFrame, texts: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return (src, dst) edges that yield the same connected components as all matching pairs of distinct sets."""
    members = distinct_sets.withColumn(
        "node", explode(sequence(lit(1), lit(config.trees)))
    )
    is_large = col("size") > config.leaf_size
    # Components found so far in large nodes, and the documents to compare with each dominant component.
    known_components = empty_dataframe(
        distinct_sets.sparkSession, make_struct(node=BIGINT, component=BIGINT)
    )
    block_inputs = []
    leaves, large_node_texts = [], texts
    for seed in range(config.shuffles):
        assignments, (row_count, has_large_nodes) = materialize_with_metric(
            _drop_singleton_nodes(_expand_nodes(members, config), seed),
            struct(F.count("*"), bool_or(is_large)),
        )
        assignments = coalesce_by_row_count(assignments, row_count)
        leaves.append(assignments.filter(~is_large))
        if not has_large_nodes:
            break
        large_node_docs = materialize_and_coalesce(
            _aggregate_by_document(assignments.filter(is_large), seed)
        )
        # Large nodes only lose members, so fetch texts from the previous level instead of rescanning the corpus.
        large_node_texts = materialize(
            fetch(large_node_texts, large_node_docs.select("doc_id"), "doc_id")
        )
        pivot_edges = _verify_candidates(
            _group_by_pivots(large_node_docs, config, seed), large_node_texts, config
        )
        known_components = materialize_and_coalesce(
            connected_components(pivot_edges.union(known_components), by_smallest=True)
        )
        labeled_members = materialize_and_coalesce(
            _with_dominant_components(large_node_docs, known_components)
        )
        block_inputs.append(
            labeled_members.dropna(subset="crowd").select("crowd", "doc_id", "resident")
        )
        remaining = labeled_members.filter("NOT resident").select("node", "doc_id")
        next_level_docs = (
            remaining.groupBy("doc_id")
            .agg(collect_list("node").alias("nodes"))
            .join(distinct_sets, "doc_id")
        )
        members = materialize_and_coalesce(next_level_docs).withColumn(
            "node", explode("nodes")
        )
    else:
        # Compare all pairs in nodes that are still large at the maximum depth.
        both_sides = explode(array(lit(True), lit(False))).alias("resident")
        block_inputs.append(
            remaining.select(col("node").alias("crowd"), "doc_id", both_sides)
        )

    groups = _deduplicate_leaves(union_all(leaves))
    if block_inputs:
        groups = groups.unionByName(_build_block_pairs(union_all(block_inputs), config))
    return _verify_candidates(
        _find_candidate_clusters(
            groups, _with_side(distinct_sets, known_components), config
        ),
        texts,
        config,
    ).union(known_components)


def _draw(id_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), id_col)


def _expand_nodes(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Route each member ``LEVELS_PER_SHUFFLE`` levels down the tree. Branching is determined by each node's hash."""
    for _ in range(LEVELS_PER_SHUFFLE):
        num_branches = floor(1 / config.threshold + uniform("node"))
        members = members.withColumn("branch", explode(sequence(lit(1), num_branches)))
        branch_hash = xxhash64("node", "branch")
        minhash_value = col("signature")[
            pmod(branch_hash, lit(SIGNATURE_LENGTH)).cast("int")
        ]
        members = members.withColumn("node", xxhash64(branch_hash, minhash_value))
    return members.select("node", "doc_id")


def _drop_singleton_nodes(members: DataFrame, seed: int) -> DataFrame:
    """Drop single-member nodes, and add each node's ``size`` and ``pivot`` (the member with the lowest seeded hash)."""
    pivot = min_by("doc_id", _draw("doc_id", seed))
    node_stats = members.groupBy("node").agg(
        F.count("*").alias("size"), pivot.alias("pivot")
    )
    return lookup_join(members, node_stats.filter("size > 1"), ["node"])


def _aggregate_by_document(members: DataFrame, seed: int) -> DataFrame:
    """Aggregate across trees to one row per document, with its ``nodes``, their maximum ``size`` and a few ``pivots``."""
    sorted_pivots = sort_array(collect_set(struct(_draw("pivot", seed), "pivot")))[
        "pivot"
    ]
    return members.groupBy("doc_id").agg(
        collect_list(struct("node", "size")).alias("nodes"),
        F.max("size").alias("size"),
        F.slice(sorted_pivots, 1, NUM_PIVOTS).alias("pivots"),
    )


def _group_by_pivots(
    large_node_docs: DataFrame, config: SearchConfig, seed: int
) -> DataFrame:
    """Assign each document, along with its lowest-hash pivots, to one group of roughly ``leaf_size`` documents.

    The groups of a dense cluster share these pivots, so they merge into one component even if a pivot lies outside it.
    """
    group = xxhash64(
        col("pivots")[0],
        pmod(_draw("doc_id", seed), ceil(col("size") / config.leaf_size)),
    )
    return large_node_docs.select(
        group.alias("group"),
        explode(array_append("pivots", col("doc_id"))).alias("doc_id"),
    )


def _with_side(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``side``, the document's known component or its own id. Documents that share it are already connected."""
    joined = documents.join(
        components.select(col("node").alias("doc_id"), "component"), "doc_id", "left"
    )
    return joined.withColumn("side", coalesce("component", "doc_id")).drop("component")


def _with_dominant_components(
    large_node_docs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return one row per node and member, labeled with the node's dominant component.

    ``crowd`` is the component covering over half of the node, if any. ``resident`` is whether the member belongs to it.
    """
    members = materialize_and_coalesce(_with_side(large_node_docs, components)).select(
        "doc_id", "side", inline("nodes")
    )
    majority_counts = (
        members.groupBy("node", "size", "side").count().filter("2 * count > size")
    )
    dominant_components = broadcast_if_small(
        majority_counts.select("node", col("side").alias("crowd"))
    )
    joined = lookup_join(members, dominant_components, ["node"], "left")
    return joined.select(
        "node",
        "doc_id",
        "crowd",
        col("side").eqNullSafe(col("crowd")).alias("resident"),
    )


def _deduplicate_leaves(members: DataFrame) -> DataFrame:
    """Return one comparison group per distinct leaf, since many trees produce leaves with the same documents."""
    leaves = (
        members.groupBy("node")
        .agg(sort_array(collect_set("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    groups = leaves.select(
        xxhash64("ids").alias("group"),
        lit(0).alias("scope"),
        explode("ids").alias("doc_id"),
    )
    return groups.withColumn("resident", lit(None).cast("boolean"))


def _build_block_pairs(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Build groups of roughly ``leaf_size`` documents for a blocked cross join within each ``crowd``.

    Every pair of a ``resident`` and a non-resident document appears in exactly one group.
    """
    members = materialize_and_coalesce(members.distinct())
    is_resident = col("resident")
    block_counts = members.groupBy("crowd").agg(
        ceil(2 * count_if(is_resident) / config.leaf_size).alias("resident_blocks"),
        ceil(2 * count_if(~is_resident) / config.leaf_size).alias("visitor_blocks"),
    )

    def assign_blocks(is_own_side: Column, num_blocks_col: str) -> Column:
        own_block = array(pmod(xxhash64("doc_id"), col(num_blocks_col)))
        return explode(
            when(is_own_side, own_block).otherwise(
                sequence(lit(0), col(num_blocks_col) - 1)
            )
        )

    block_pairs = (
        lookup_join(
            members,
            broadcast_if_small(block_counts.filter("visitor_blocks > 0")),
            ["crowd"],
        )
        .withColumn("resident_block", assign_blocks(is_resident, "resident_blocks"))
        .withColumn("visitor_block", assign_blocks(~is_resident, "visitor_blocks"))
    )
    group = xxhash64("crowd", "resident_block", "visitor_block")
    return block_pairs.select(
        group.alias("group"), group.alias("scope"), "doc_id", "resident"
    )


def _find_candidate_clusters(
    groups: DataFrame, distinct_sets: DataFrame, config: SearchConfig
) -> DataFrame:
    """Compare signatures pairwise within each group, and return clusters of candidate near-duplicates.

    Clusters with the same first document are merged within a ``scope`` to avoid fetching texts once per tree. The size
    of a merged cluster is bounded by the leaves containing that document.
    """
    min_agreement = config.min_agreement
    min_size_ratio = config.threshold * (1 - 1e-9)

    def cluster_candidates(doc_id, scope, side, n_shingles, signature):
        size_ok = n_shingles[:, None] >= min_size_ratio * n_shingles
        is_candidate = (
            (count_signature_matches(np.stack(signature)) >= min_agreement)
            & size_ok
            & size_ok.T
            & (side[:, None] != side)
        )
        has_candidate = is_candidate.any(axis=1)
        roots = merge_component_roots(np.arange(len(doc_id)), *np.nonzero(is_candidate))
        return scope[has_candidate], doc_id[roots[has_candidate]], doc_id[has_candidate]

    # In a block pair, use the resident flag as the side so that only pairs across the two blocks are candidates.
    side = coalesce(col("resident").cast("long"), "side")
    with_signatures = (
        groups.join(distinct_sets.drop("fingerprint"), "doc_id")
        .withColumn("side", side)
        .drop("resident")
    )
    candidates = map_groups(
        with_signatures, "doc_id", cluster_candidates, ["scope", "first", "doc_id"]
    )
    return candidates.select(xxhash64("scope", "first").alias("group"), "doc_id")


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, config: SearchConfig
) -> DataFrame:
    """Cluster each group by exact Jaccard similarity, and return edges from each cluster's first document to the rest."""
    shingle_words = config.shingle_words
    threshold = Fraction(config.threshold).limit_denominator(10**6)

    def find_edges(doc_id, text):
        root_ids = doc_id[
            cluster_by_jaccard(
                [shingle_set(content, shingle_words) for content in text], threshold
            )
        ]
        return root_ids[root_ids != doc_id], doc_id[root_ids != doc_id]

    candidate_texts = fetch(texts, groups.distinct(), "doc_id")
    return map_groups(
        candidate_texts.filter(col("text").cast("string").rlike(r"\S")),
        "doc_id",
        find_edges,
        ["src", "dst"],
    )
