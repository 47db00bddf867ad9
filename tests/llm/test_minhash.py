"""Test that MinHash near-duplicate groups match those from brute-force pairwise comparison."""

import random

import pytest

from gridledger.llm.components import find_components
from gridledger.llm.minhash import (
    MINHASHES_PER_HALF,
    halves_per_collection,
    find_near_duplicate_groups,
)
from gridledger.sources.storage import scratch_tables
from tests.llm.brute_force import find_connected_components, cluster_by_shingles
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    create_dirty_documents,
    words,
)
from tests.support import create_dataframe, collect_sorted_rows


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; sharing 16 falls below it.
    texts = generate_edge_case_texts() | {
        20: " ".join(words(24, 1)),
        21: " ".join(words(21, 1)),
    }
    texts |= {
        22: " ".join(words(24, 2)),
        23: " ".join(words(20, 2)),
        24: "ÄB c",
        25: "äb c",
        26: "Äb\tC",
    }
    actual = collect_sorted_rows(
        find_near_duplicate_groups(create_dirty_documents(spark, texts), threshold=0.85)
    )
    assert actual == sorted(cluster_by_shingles(texts, "0.85"))
    assert [root for doc_id, _, root, _ in actual if 20 <= doc_id <= 26] == [
        20,
        20,
        22,
        23,
        24,
        25,
        24,
    ]


@pytest.mark.parametrize("block_shingles", [250_000, 3000])
def test_matches_brute_force_on_chains_dense_clusters_and_boilerplate(
    spark, block_shingles
):
    rng, texts = random.Random(0), []

    def mutate_words(base: list[str], count: int) -> list[str]:
        positions = rng.sample(range(len(base)), count)
        return [
            f"new{rng.random()}" if position in positions else word
            for position, word in enumerate(base)
        ]

    chain = words(100, 1)
    for _ in range(40):
        texts.append(chain := mutate_words(chain, 2))
    cluster = [mutate_words(words(100, 2), rng.randint(1, 4)) for _ in range(150)]
    texts += cluster + [mutate_words(text, 2) for text in cluster[:40]]
    texts += [
        words(60, 3) + words(rng.randint(4, 40), seed) for seed in range(100, 220)
    ]
    corpus = dict(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    actual_df = find_near_duplicate_groups(
        documents(spark, corpus), block_shingles=block_shingles
    )
    assert collect_sorted_rows(actual_df) == sorted(cluster_by_shingles(corpus, "0.8"))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_collection_size_meets_false_negative_rate_target(threshold):
    collection_miss_rate = (
        1 - threshold**MINHASHES_PER_HALF
    ) ** halves_per_collection(threshold, 1e-5)
    assert 1 - (1 - collection_miss_rate) ** 2 <= 1e-5


def test_finds_connected_components_across_partitions(spark, many_partitions):
    rng = random.Random(0)
    path = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(1000, 1300)],
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    with scratch_tables(spark) as scratch:
        actual = collect_sorted_rows(
            find_components(
                create_dataframe(spark, "a bigint, b bigint", edges).repartition(8),
                scratch,
            )
        )
    assert actual == sorted(
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    )
