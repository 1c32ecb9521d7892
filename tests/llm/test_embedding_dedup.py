import numpy as np
import pytest

from fairweather.llm import queries
from fairweather.llm.binary_codes import encode, estimate_cosines, standard_errors
from fairweather.llm.embedding_dedup import find_near_duplicate_vectors
from tests.helpers import find_connected_components, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return sorted(
        (n, adjacency[n].sum(), min(members), n == min(members))
        for members in components
        for n in members
    )


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


@pytest.mark.parametrize(
    "dimensions, cosine", [(64, 0.9), (64, 0.0), (3, 0.9), (100, 0.5)]
)
def test_cosine_estimates_are_unbiased_and_match_standard_error(dimensions, cosine):
    pair = np.zeros((2, dimensions))
    pair[0, 0], pair[1, :2] = 1, (cosine, (1 - cosine**2) ** 0.5)
    encodings = [encode(pair, seed) for seed in range(800)]
    z_scores = np.array(
        [
            (estimate_cosines(codes) - cosine) / standard_errors(codes, cosine)
            for codes in encodings
        ]
    )[:, 0, 1]
    assert (
        abs(z_scores.mean()) < 0.12
        and 0.9 < z_scores.std() < 1.1
        and np.abs(z_scores).max() < 4.5
    )


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:1000], 0.9001, rng),
            make_vectors_at_cosine(base_vectors[1000:], 0.8999, rng),
        ]
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, vectors), bucket_size=64)
    )
    expected = brute_force_dedup(vectors)
    assert all(row[1] <= expected_row[1] for row, expected_row in zip(actual, expected))
    assert (
        sum(row[1] for row in actual)
        >= 0.995 * sum(expected_row[1] for expected_row in expected)
        == 1990
    )


def test_dense_clusters_are_compared_in_blocks_without_double_counting_pairs(spark):
    rng = np.random.default_rng(2)
    cluster = (
        np.ones(48) + rng.normal(size=(400, 48)) * np.linspace(0.01, 0.4, 400)[:, None]
    )
    duplicates = cluster[:5].repeat(30, 0)
    unrelated = rng.normal(size=(200, 48))
    vectors = rng.permutation(
        np.concatenate([cluster, duplicates, 3 * cluster[:9], unrelated])
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors),
        recall=1 - 1e-7,
        confidence=6,
        bucket_size=32,
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors)


def test_sample_matches_brute_force(spark, small_tables):
    rows = (
        queries.read_table(spark, small_tables, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert (
        collect_sorted_rows(queries.near_duplicate_embeddings(spark, small_tables))
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [3.0, 1.0]),
        *[(23, [3e300, 1e300])] * 2,
    ]
    df = spark.createDataFrame(
        [
            *enumerate(invalid_vectors),
            *valid_rows,
            (24, [1e-310] * 5000),
            (None, [3.0, 1.0]),
        ],
        SCHEMA,
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(with_clashing_columns(df))
    ) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 2, 22, True),
        *[(23, 2, 22, False)] * 2,
        (24, 0, 24, True),
        (None, 0, None, True),
    ]
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
