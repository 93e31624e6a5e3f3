"""Pairwise comparison of rows within a group, split into tiles of bounded size regardless of group size.

Each tile returns one row per member rather than its matching pairs, whose number can grow quadratically.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import with_group_aggregates

TILE_KEY = ("low_block", "high_block")


def assign_tiles(
    df: DataFrame,
    group_keys: Sequence[str],
    id_col: str,
    block_size: int,
    weight_expr: str = "1",
) -> DataFrame:
    """Replicate each row to its tiles within the group, adding its `block` and the tile's block pair (TILE_KEY).

    The boolean `host` column splits rows into two sets, each hash-partitioned into blocks whose `weight_expr`
    sums to about `block_size`. A host row is paired with every other row in its group in exactly one tile, either
    across two blocks or within a block paired with itself. Non-host rows are never paired with each other.
    """
    block_counts = (
        F.expr(
            f"int(ceil(sum(IF(host, {weight_expr}, 0)) / {block_size})) AS host_blocks"
        ),
        F.expr(
            f"int(ceil(sum(IF(host, 0, {weight_expr})) / {block_size})) AS guest_blocks"
        ),
    )
    with_block_counts = with_group_aggregates(
        df, group_keys, *block_counts, spread_by=[id_col], having="host_blocks > 0"
    )
    hash_expr = f"hash({', '.join(group_keys)}, {id_col})"
    replicated = with_block_counts.selectExpr(
        *df.columns,
        f"IF(host, pmod({hash_expr}, host_blocks), host_blocks + pmod({hash_expr}, guest_blocks)) AS block",
        "explode(sequence(0, host_blocks + IF(host, guest_blocks, 0) - 1)) AS partner",
    )
    tile_key_exprs = (
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )
    return replicated.selectExpr(*df.columns, "block", *tile_key_exprs)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on edges (`left[i]`, `right[i]`). `roots` maps each member to its component's lowest index."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
