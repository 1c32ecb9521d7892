import random
from collections import Counter
from itertools import combinations

import pytest

from fairweather.execution import get_parallelism
from fairweather.llm import chosen_path, queries
from fairweather.llm.chosen_path import (
    SearchConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from fairweather.operators import joins
from tests.helpers import find_connected_components, collect_sorted_rows
from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text


def shingles(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_dedup(texts: dict[int, str], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_near_duplicate(left: set, right: set) -> bool:
        return 0 < 4 * max(len(left), len(right)) <= 5 * min(
            len(left), len(right)
        ) and (9 * len(left & right) >= 4 * (len(left) + len(right)))

    components = find_connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ],
    )
    return sorted(
        (n, len(shingle_sets[n]), min(members), n == min(members))
        for members in components
        for n in members
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def test_sample_matches_brute_force(spark, medium_tables):
    texts = dict(
        queries.read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, medium_tables)
    ) == brute_force_dedup(texts, 2)


def test_matches_pairs_at_threshold_but_not_just_below(spark):
    texts = []
    for seed in range(300):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2]).upper()]
    actual = collect_sorted_rows(find_near_duplicates(make_documents(spark, texts)))
    assert (
        actual == brute_force_dedup(dict(enumerate(texts)), 5)
        and sum(not kept for *_, kept in actual) == 150
    )


@pytest.mark.parametrize("max_depth", [3, 6])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark, max_depth):
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 100)
    chain_words = generate_text(3, 500).split()
    texts = [
        apply_random_edits(base_text, 1 + seed % 12, seed) for seed in range(150)
    ] + [base_text] * 40
    texts += [
        f"{shared_passage} {generate_text(100 + seed, 5 + seed % 30)}"
        for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    random.Random(4).shuffle(texts)
    config = SearchConfig(
        shingle_words=2, recall=0.9999, leaf_size=30, max_depth=max_depth
    )
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, texts), config)
    ) == brute_force_dedup(dict(enumerate(texts)), 2)


def test_work_scales_linearly_with_cluster_size(spark, monkeypatch):
    group_sizes = []
    original_map_groups = chosen_path.map_groups

    def map_groups_spy(df, *args):
        group_sizes.extend(
            row["count"] for row in df.groupBy("group").count().collect()
        )
        return original_map_groups(df, *args)

    monkeypatch.setattr(chosen_path, "map_groups", map_groups_spy)
    cluster_df = make_documents(
        spark,
        [apply_random_edits(generate_text(1, 200), 1, seed) for seed in range(2000)],
    )
    assert collect_sorted_rows(
        find_near_duplicates(cluster_df, SearchConfig(leaf_size=100)).filter("kept"),
        "doc_id",
    ) == [(0,)]
    assert max(group_sizes) < 200 and sum(group_sizes) < 10 * 2000


def test_component_lookups_are_per_document_with_bounded_partitions(
    spark, monkeypatch, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lookups = []
    original_with_side = chosen_path._with_side

    def with_side_spy(df, components):
        lookups.append((df.count(), df.rdd.getNumPartitions()))
        return original_with_side(df, components)

    monkeypatch.setattr(chosen_path, "_with_side", with_side_spy)
    cluster_df = make_documents(
        spark,
        [apply_random_edits(generate_text(1, 200), 1, seed) for seed in range(300)],
    )
    assert collect_sorted_rows(
        find_near_duplicates(cluster_df, SearchConfig(leaf_size=100)).filter("kept"),
        "doc_id",
    ) == [(0,)]
    assert lookups and all(
        row_count <= 300 and num_partitions <= get_parallelism(spark)
        for row_count, num_partitions in lookups
    )


def test_corpus_is_fetched_twice_regardless_of_tree_depth(spark, monkeypatch):
    source_dfs, original_fetch = [], chosen_path.fetch

    def fetch_spy(df, *args):
        source_dfs.append(df)
        return original_fetch(df, *args)

    monkeypatch.setattr(chosen_path, "fetch", fetch_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    texts = [
        f"{generate_text(2, 100)} {generate_text(100 + seed, 10 + seed % 20)}"
        for seed in range(90)
    ]
    config = SearchConfig(shingle_words=2, recall=0.9999, leaf_size=10, max_depth=6)
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, texts), config)
    ) == brute_force_dedup(dict(enumerate(texts)), 2)
    assert len(source_dfs) == 5 and sum(df is source_dfs[0] for df in source_dfs) == 2


def test_drops_duplicate_that_shares_its_id_with_another_text(spark):
    rows = [
        (3, generate_text(1, 50)),
        (7, generate_text(1, 50)),
        (7, generate_text(2, 50)),
        (9, generate_text(2, 50)),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    assert collect_sorted_rows(deduplicated_df) == [rows[0], rows[2]]


def test_tree_count_increases_with_depth_and_recall():
    assert (
        SearchConfig(max_depth=3).trees
        < SearchConfig().trees
        < SearchConfig(recall=0.9999).trees
    )
    assert SearchConfig(threshold=1).trees == 1


def test_short_texts_form_one_shingle_and_case_folding_is_ascii_only(spark):
    texts = ["a b", "A\nB", "b a", "é", "É", "a", "a a", "a a a"]
    assert collect_sorted_rows(
        find_near_duplicates(
            make_documents(spark, texts), SearchConfig(shingle_words=2)
        ),
        "doc_id",
        "component_id",
    ) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 6),
    ]


def test_handles_edge_case_rows(spark):
    assert collect_sorted_rows(
        find_near_duplicates(make_edge_case_documents(spark))
    ) == [
        (-(2**63), 2, -(2**63), True),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        (4, 1, 4, True),
        *[(5, 76, 5, True)] * 2,
        (6, 76, 5, False),
        (2**63 - 1, 59_996, 2**63 - 1, True),
        (None, 56, None, True),
    ]
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-(2**63), 1, 2, 3, 4, 5, 2**63 - 1, None]
    )
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
