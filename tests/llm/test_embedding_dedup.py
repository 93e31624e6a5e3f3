"""Tests for the embedding range join against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.batches import BATCH_BYTES_CONFIG_KEY
from forecourt.llm.embedding_dedup import cluster_embeddings, assign_cells
from forecourt.llm.tiles import assign_tiles
from tests import brute_force
from tests.brute_force import make_df
from tests.comparing import assert_same_rows, connect
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_close_pairs_are_compared_in_exactly_one_cell_and_most_cells_are_pruned():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(900, 3)))
    radius = 0.2
    cells, probes = assign_cells(vectors, vectors[[*range(60), 0]], radius)
    left, right = np.nonzero(
        np.linalg.norm(vectors[:, None] - vectors, axis=2) <= radius
    )
    pair_counts = (
        (cells[left] == cells[right]).astype(int)
        + probes[left, cells[right]]
        + probes[right, cells[left]]
    )
    assert set(pair_counts) == {1}
    assert probes.mean() < 0.06


def test_tiles_cover_each_host_pair_once_and_have_bounded_size(spark):
    df = make_df(
        spark,
        [(i % 2, i, i < 60) for i in range(200)] + [(7, 999, False)],
        "g int, m int, host boolean",
    )
    tiles = {}
    for row in assign_tiles(df, ["g"], "m", 10).collect():
        tiles.setdefault((row.g, row.low_block, row.high_block), []).append(row)
    compared_pairs = [
        (a.m, b.m)
        for (_, low, high), members in tiles.items()
        for a in members
        for b in members
        if a.m < b.m and (low == high or a.block != b.block)
    ]
    assert sorted(compared_pairs) == [
        (a, b) for a in range(60) for b in range(a + 2, 200, 2)
    ]
    assert max(map(len, tiles.values())) <= 40


@pytest.mark.parametrize(
    ("dimensions", "cell_rows", "block_rows"), [(4, 16, 24), (48, 2048, 4096)]
)
def test_links_and_components_match_brute_force(
    spark, settings, tmp_path, dimensions, cell_rows, block_rows
):
    # Use a batch size small enough to split a tile across several batches.
    settings({BATCH_BYTES_CONFIG_KEY: "2000"})
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(300, dimensions))
    cluster = (
        scattered[0]
        + rng.normal(size=(150, dimensions))
        * np.linalg.norm(scattered[0])
        * 0.27
        / dimensions**0.5
    )
    vectors = np.vstack([scattered, cluster, *[scattered[:4]] * 12]).astype(np.float32)
    labels = np.where(np.arange(len(vectors)) < 300, np.arange(len(vectors)) % 3, 0)
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = {
        i: int(min(group))
        for group in brute_force.components(zip(*np.nonzero(adjacency)))
        for i in group
    }
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], i == component_ids[i])
        for i in range(len(labels))
    ]

    input_df = make_df(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    assert_same_rows(
        cluster_embeddings(input_df, 0.93, cell_rows, block_rows).collect(), expected
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        connect(str(tmp_path)).execute(queries.EMBEDDING_DUPLICATES_SQL).fetchall(),
        expected,
    )


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
        (33, [1.0, 0.0], 2),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [3e38, 1e37], 1),
        (None, [1e-40, 0.0], 1),
    ]
    actual = cluster_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    ).collect()
    assert_same_rows(
        actual,
        [
            *singletons,
            (2, 3, 2, True),
            (2, 3, 2, True),
            (3, 3, 2, False),
            (None, 3, 2, False),
        ],
    )


def test_empty_input(spark):
    assert (
        cluster_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_sample_table_matches_reference_sql(spark, small):
    result_df = queries.embedding_duplicates(spark, small)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(
        result_df.collect(),
        connect(small).execute(queries.EMBEDDING_DUPLICATES_SQL).fetchall(),
    )
