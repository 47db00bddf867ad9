"""Test that LSH near-duplicate search finds the same pairs as brute-force comparison, each exactly once."""

import math

import numpy as np

from gridledger.llm import embedding_dedup
from gridledger.llm.embedding_dedup import HashFamily, find_near_duplicate_vectors
from tests.llm.brute_force import cluster_by_cosine
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_matches_brute_force_on_chains_duplicates_and_tiled_cluster(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    base = unit(rng.standard_normal((150, 32)))
    neighbours = generate_vectors_at_cosine(base[:60], 0.93, rng)
    cluster = base[0] + rng.choice([0.01, 0.03, 0.055], (300, 1)) * rng.standard_normal(
        (300, 32)
    )
    parts = [
        base,
        7 * neighbours,
        generate_vectors_at_cosine(neighbours, 0.93, rng),
        generate_vectors_at_cosine(base[60:], 0.899, rng),
        cluster,
        cluster[:5],
    ]
    vectors = rng.permutation(np.concatenate(parts)).astype(np.float32)
    vectors_df = create_dataframe(
        spark, "vec_id bigint, embedding array<float>", enumerate(vectors.tolist())
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df, recall=1 - 1e-8, bucket_rows=32)
    ) == cluster_by_cosine(vectors, 0.9)


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles

    def tiles_spy(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    vectors = rng.standard_normal(16) + 0.02 * rng.standard_normal((5000, 16))
    vectors_df = create_dataframe(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    assert set(
        collect_sorted_rows(
            find_near_duplicate_vectors(vectors_df, bucket_rows=64),
            "n_links",
            "component_id",
        )
    ) == {(4999, 0)}
    assert tile_row_counts[0] < len(vectors)


def test_maintains_recall_at_threshold_for_large_tables():
    rng = np.random.default_rng(1)
    vectors = unit(rng.standard_normal((3000, 64)))
    family = HashFamily.tuned(buckets=10_000, threshold=0.9, recall=0.999, seed=0)
    keys = family.keys(vectors)
    assert (keys == family.keys(generate_vectors_at_cosine(vectors, 0.9, rng))).any(
        axis=1
    ).mean() >= 0.995
    assert (keys[1:] == keys[:-1]).mean() < 2 / 10_000


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0],
    ]
    near_duplicates = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e298], [1e-300, 0.0]]
    rows = [
        *enumerate(singletons + near_duplicates),
        (10, [1.0, 0.0]),
        (11, None),
        (None, [1.0, 0.0]),
    ]
    rows += [(20, [3.0, 1.0, 0.0]), (21, [3.0, 0.0, 1.0])]
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, "vec_id bigint, embedding array<double>", rows)
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors_df)) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(10)],
        *[(vec_id, 3, 10, vec_id == 10) for vec_id in range(10, 14)],
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
