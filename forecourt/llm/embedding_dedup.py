"""Find near-duplicate embeddings with an exact range join over pivot-based (Voronoi) cells.

For unit vectors, cosine similarity >= t is equivalent to distance <= r = sqrt(2 - 2t). Each vector's home cell
is that of its nearest pivot. If x has a match in the cell of pivot p, the triangle inequality gives
d(x, p) <= d(x, home pivot) + 2r, and x lies within r of the boundary between the two cells. So x is replicated
only to cells that satisfy these bounds, and each cell is joined independently.

The bounds prune well on clustered data. No exact method prunes much on uniformly distributed high-dimensional
vectors, where the cost approaches a blocked all-pairs comparison within each label.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tiles import TILE_KEY, union_components, assign_tiles
from forecourt.operators.components import with_component
from forecourt.operators.lookup import broadcast_if_small, lookup, with_group_aggregates
from forecourt.storage.scratch import materialize

BLOCKING_KEYS = ("label", "dimensions")
MAX_PIVOTS = 1024
CHUNK_ROWS = 256
# Widens the bounds beyond any floating-point error in the distances, so rounding never prunes a true match.
EPSILON = 1e-6


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a boolean mask of the other cells it is replicated to.

    Replication between any two cells goes in one direction only, so no pair of vectors is compared twice.
    """
    pivot_dist = _pairwise_distances(vectors, pivots)
    home_cells = pivot_dist.argmin(axis=1)
    home_dist = pivot_dist.min(axis=1, keepdims=True)
    within_range = pivot_dist <= home_dist + 2 * radius + EPSILON
    near_boundary = (
        pivot_dist**2 - home_dist**2
        <= 2 * radius * _pairwise_distances(pivots, pivots)[home_cells] + EPSILON
    )
    offset = np.arange(len(pivots)) - home_cells[:, None]
    direction_mask = (offset != 0) & ((offset > 0) == (offset % 2 == 0))
    return home_cells, within_range & near_boundary & direction_mask


def _place(radius: float, table: pa.Table, pivots: pa.Table) -> pa.Table:
    home_cells, replica_mask = assign_cells(
        _to_unit_vectors(table), _to_unit_vectors(pivots.sort_by("node")), radius
    )
    replica_rows, replica_cells = np.nonzero(replica_mask)
    assigned = table.select([*BLOCKING_KEYS, "node", "copies", "vector"]).take(
        np.r_[np.arange(len(table)), replica_rows]
    )
    assigned = assigned.append_column(
        "cell", pa.array(np.r_[home_cells, replica_cells])
    )
    return assigned.append_column(
        "host", pa.array(np.arange(len(assigned)) < len(table))
    )


def _cells(distinct_vectors: DataFrame, radius: float, cell_rows: int) -> DataFrame:
    """Assign vectors to home and replica cells. A label's pivots are shuffled to each slice, never broadcast."""
    aggregates = F.count("*").alias("size"), F.min("node").alias("first_node")
    with_sizes = with_group_aggregates(
        distinct_vectors, BLOCKING_KEYS, *aggregates, spread_by=["node"]
    )
    with_sizes = with_sizes.withColumn("slices", F.ceil(F.col("size") / cell_rows))
    sliced = materialize(
        with_sizes.withColumn("slice", F.pmod(F.hash("node"), "slices"))
    )
    pivots = sliced.filter(
        f"node = first_node OR pmod(xxhash64(node), size) < least(slices, {MAX_PIVOTS}) - 1"
    )
    slice_pivots = lookup(
        sliced.select(*BLOCKING_KEYS, "slice").distinct(),
        pivots.select(*BLOCKING_KEYS, "node", "vector"),
        BLOCKING_KEYS,
        "inner",
    )
    schema = (
        sliced.select(*BLOCKING_KEYS, "node", "copies", "vector").schema.toDDL()
        + ", cell long, host boolean"
    )
    cogrouped = sliced.groupBy(*BLOCKING_KEYS, "slice").cogroup(
        materialize(slice_pivots).groupBy(*BLOCKING_KEYS, "slice")
    )
    return materialize(
        cogrouped.applyInArrow(
            lambda table, pivot_table: _place(radius, table, pivot_table), schema
        )
    )


def _join_tile(threshold: float, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    vectors = _to_unit_vectors(tile)
    copy_counts = tile["copies"].to_numpy()
    left_block, right_block = (tile[name][0].as_py() for name in TILE_KEY)
    left_idx, right_idx = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (left_block, right_block)
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    right_vectors = vectors[right_idx].T
    for start in range(0, len(left_idx), CHUNK_ROWS):
        chunk_idx = left_idx[start : start + CHUNK_ROWS]
        is_match = vectors[chunk_idx] @ right_vectors >= threshold
        if left_block == right_block:
            is_match &= chunk_idx[:, None] < right_idx
        rows, columns = np.nonzero(is_match)
        np.add.at(link_counts, chunk_idx[rows], copy_counts[right_idx[columns]])
        np.add.at(link_counts, right_idx[columns], copy_counts[chunk_idx[rows]])
        roots = union_components(roots, chunk_idx[rows], right_idx[columns])
    return pa.table(
        {"node": tile["node"], "root": tile["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    cell_rows: int = 2048,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster vectors by linking those with the same `label` and double-precision cosine similarity >= `threshold`.

    Reads `vec_id`, `embedding` and `label`, and ignores other columns. Returns one row per input row:
    `vec_id`, `n_links` (number of other rows linked directly), `component_id` (smallest id in the connected
    component) and `kept` (whether the row has that id). Each label gets about one pivot per `cell_rows` vectors,
    and every cell is joined in tiles of about `block_rows` by `block_rows`. Neither setting affects the result.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to each other,
    and `component_id` is null only if every id in the component is null. Empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, not at {threshold}.")
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    # Collapse exact duplicates into one node, keyed by a 128-bit hash, so a large group is compared only once.
    digest = "format_string('%016x%016x', xxhash64(1, label, embedding), xxhash64(2, embedding, label))"
    rows = embeddings.selectExpr(
        "vec_id",
        "label",
        "embedding AS vector",
        f"IF({is_valid}, {digest}, NULL) AS node",
    )
    rows = materialize(rows)
    valid_rows = rows.dropna(subset="node")
    aggregates = F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    distinct_vectors = valid_rows.groupBy("node", "label").agg(
        F.first("vector").alias("vector"), *aggregates
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("dimensions", F.size("vector"))
    )

    cells = _cells(distinct_vectors, math.sqrt(2 - 2 * threshold), cell_rows)
    tiles = assign_tiles(cells, [*BLOCKING_KEYS, "cell"], "node", block_rows).groupBy(
        *BLOCKING_KEYS, "cell", *TILE_KEY
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(threshold, tile)

    matches = materialize(
        tiles.applyInArrow(join_tile, "node string, root string, links long")
    )
    nodes = lookup(
        distinct_vectors.drop("vector"),
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        ["node"],
    )
    nodes = with_component(
        nodes.filter("copies > 1 OR links > 0"),
        "node",
        matches.selectExpr("node AS a", "root AS b"),
    )
    nodes = with_group_aggregates(
        nodes, ["component"], F.min("first_id").alias("smallest"), spread_by=["node"]
    )
    nodes = materialize(
        nodes.selectExpr("node", "copies - 1 + coalesce(links, 0) AS links", "smallest")
    )
    result = lookup(
        valid_rows.select("vec_id", "node"), broadcast_if_small(nodes), ["node"]
    )
    result = result.unionByName(
        rows.filter("node IS NULL").select("vec_id"), allowMissingColumns=True
    )
    result = result.selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))
