"""Tests for BagMinHash and near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.bag_minhash import (
    ShingleBags,
    count_shingles,
    compute_signatures,
    find_similar_pairs,
    hash_shingles,
)
from forecourt.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import (
    replace_random_words,
    documents,
    generate_text,
    shingle_bag,
    weighted_jaccard,
)


def find_near_duplicate_pairs(texts: list[str]) -> list[tuple[int, int]]:
    bags = list(enumerate(map(shingle_bag, texts)))
    return [
        (a, b)
        for (a, bag_a), (b, bag_b) in combinations(bags, 2)
        if weighted_jaccard(bag_a, bag_b) >= 0.8
    ]


def expected_clusters(texts: list[str]) -> list[tuple]:
    clusters = brute_force.components(
        [*find_near_duplicate_pairs(texts), *((i, i) for i in range(len(texts)))]
    )
    return [
        (i, min(cluster), len(cluster), i == min(cluster))
        for cluster in clusters
        for i in cluster
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate borderline near duplicates, a chain of edits, texts sharing a passage, and repeated-word texts."""
    rng = random.Random(5)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(120)
    ] + chain
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(90)]
    texts += [generate_text(rng, rng.randint(1, 200)) for _ in range(40)] + [
        "la " * size for size in (20, 84, 104, 400)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 40, [1] * 30),
        ([1], [10]),
        ([9], [10]),
        ([3, 20, 1], [30, 7, 1]),
        ([5000, 2], [3000, 2]),
        ([2, 2], [1]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    bag_indices = np.repeat([0, 1], [len(one), len(other)])
    shingles = np.r_[np.arange(len(one)), np.arange(len(other))].astype(np.uint64)
    bags = ShingleBags(2, bag_indices, shingles, np.array(one + other))
    match_rate = np.mean(
        [np.equal(*compute_signatures(bags, 256, seed * 1000)) for seed in range(40)]
    )
    intersection = sum(map(min, one, other))
    assert match_rate == pytest.approx(
        intersection / (sum(one) + sum(other) - intersection), abs=0.02
    )


def test_signatures_are_independent_of_batch():
    texts = generate_near_duplicate_texts()[:30] + ["la " * 500, ""]
    unbatched_signatures = [
        compute_signatures(count_shingles(hash_shingles([text], 5)), 160)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(count_shingles(hash_shingles(texts, 5)), 160),
        unbatched_signatures,
    )


def test_similar_pairs_in_tile_match_brute_force(monkeypatch):
    monkeypatch.setattr("forecourt.llm.bag_minhash.PRODUCT_CELLS", 10_000)
    texts = generate_near_duplicate_texts()
    assert sorted(
        zip(*find_similar_pairs(hash_shingles(texts, 5), 0.8))
    ) == find_near_duplicate_pairs(texts)


@pytest.mark.parametrize("block_shingles", [3000, 500_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    texts = generate_near_duplicate_texts()
    result_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(block_shingles=block_shingles),
    )
    assert_same_rows(result_df.collect(), expected_clusters(texts))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_keeps_one_unmodified_row_per_cluster_for_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("forecourt.operators.key_set.BROADCAST_BYTES", broadcast_bytes)
    text = generate_text(random.Random(1), 80)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *[(20, text)] * 3,
        (20, f"{text} more"),
        (None, text.upper()),
        (None, "own"),
    ]
    input_df = corpus.with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(input_df).collect()
    assert sorted(str(row.doc_id) for row in deduplicated) == [
        "0",
        "20",
        "3",
        "4",
        "5",
        "6",
        "7",
        "None",
    ]
    assert set(deduplicated) <= set(input_df.collect())


def test_empty_input(spark):
    assert (
        drop_near_duplicates(
            spark.createDataFrame([], corpus.DOCUMENT_SCHEMA)
        ).collect()
        == []
    )


def test_sample_table_matches_brute_force(spark, small):
    texts = [
        row.text
        for row in queries.table(spark, small, "documents").orderBy("doc_id").collect()
    ]
    assert_same_rows(
        queries.near_duplicates(spark, small).collect(), expected_clusters(texts)
    )
