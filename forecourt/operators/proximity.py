"""Exact distance searches between points given as `lat` and `lon` in microdegrees."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.sphere import (
    EARTH_RADIUS_KM,
    to_cartesian,
    arc_to_chord_km,
    distance_km,
)
from forecourt.operators.best_row import top_n_per_key
from forecourt.operators.cell_tree import (
    AXES,
    LEAF_POINTS,
    SPLIT_FACTOR,
    CellTree,
    cell_id,
    distance_to,
    node_distance_bounds,
)
from forecourt.operators.components import with_component
from forecourt.operators.lookup import lookup
from forecourt.operators.spreading import ensure_parallelism
from forecourt.storage.scratch import materialize

# Leaves compared as packed blocks can be larger than leaves searched row by row.
BLOCK_POINTS = 512
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM
# Well above the floating-point error of a distance, well below the spacing between distinct positions.
_TOLERANCE_KM = 1e-8


def _placed(points: DataFrame) -> DataFrame:
    with_xyz = points.withColumns(to_cartesian("lat", "lon"))
    return (
        with_xyz
        if "scope" in points.columns
        else with_xyz.withColumn("scope", F.expr("string(NULL)"))
    )


def _build_leaf_blocks(leaves: DataFrame) -> DataFrame:
    """Return one row per leaf with its points (`members`) and their bounding sphere (x, y, z and `radius`)."""
    squared_diagonal = " + ".join(f"pow(max({axis}) - min({axis}), 2)" for axis in AXES)
    return leaves.groupBy(F.col("cell").alias("block"), "scope").agg(
        F.expr("collect_list(struct(x, y, z, spot, count)) AS members"),
        F.expr(f"sqrt({squared_diagonal}) / 2 + {_TOLERANCE_KM} AS radius"),
        *(F.expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in AXES),
    )


def count_within(
    points: DataFrame, km: float, leaf_points: int = BLOCK_POINTS
) -> DataFrame:
    """Count same-scope points within `km` of each distinct `scope`, `lat` and `lon`, itself included, as `within`.

    A search radius crosses many cells in dense areas, so the points of a leaf traverse the tree as one block.
    Blocks are exploded only after the last join, and each point is compared only with points in boundary leaves.
    """
    chord_sql = f"{arc_to_chord_km(km)!r}D"
    positions = (
        points.groupBy("scope", "lat", "lon")
        .count()
        .withColumn("spot", F.monotonically_increasing_id())
    )
    positions = materialize(_placed(positions))
    tree = CellTree(positions, 2 * arc_to_chord_km(km), {"count": "sum"}, leaf_points)
    blocks = materialize(_build_leaf_blocks(tree.leaves))

    def prune(candidates: DataFrame) -> DataFrame:
        return candidates.filter(f"near - radius <= {chord_sql}").withColumn(
            "open", F.expr(f"far + radius > {chord_sql}")
        )

    matches = tree.search_cells(blocks.drop("members"), f"{chord_sql} + radius", prune)
    matches = ensure_parallelism(
        materialize(matches.selectExpr("block", "node", "node.cell AS leaf"))
    )
    matches = lookup(
        matches, blocks.selectExpr("block AS leaf", "members AS others"), ["leaf"]
    )
    neighbour_counts = (
        lookup(matches, blocks.select("block", "members"), ["block"], "inner")
        .selectExpr("node", "others", "inline(members)")
        .withColumns(node_distance_bounds())
        .filter(f"near <= {chord_sql}")
        .selectExpr(
            "spot",
            *AXES,
            "node.count",
            f"explode_outer(IF(far > {chord_sql}, others, NULL)) AS other",
        )
        .filter(F.isnull("other") | (distance_to("other") <= F.expr(chord_sql)))
        .groupBy("spot")
        .agg(F.expr("sum(coalesce(other.count, count)) AS within"))
    )
    return positions.join(neighbour_counts, "spot").select(
        "scope", "lat", "lon", "within"
    )


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    km: float = MAX_DISTANCE_KM,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Find the nearest `target` within `km`, and its `distance_km`, for each `id` in the materialized `queries`.

    If both sides have an `owner`, targets with the query's owner are excluded. Ties are broken by the smallest
    target. Queries with no match are omitted.
    """
    if "owner" not in targets.columns:
        queries = queries.withColumn("owner", F.lit(0))
        targets = targets.withColumn("owner", F.lit(1))
    chord_km = arc_to_chord_km(km) + _TOLERANCE_KM
    # At each position, only the two smallest targets with distinct owners can appear in the result.
    per_owner = targets.groupBy("lat", "lon", "owner").agg(
        F.min("target").alias("target")
    )
    representative = F.expr("struct(owner, target, lat, lon, x, y, z)")
    positions = _placed(top_n_per_key(per_owner, ["lat", "lon"], ["target"], count=2))
    positions = materialize(positions).withColumns(
        {"low": representative, "high": representative}
    )

    # A cell contains another owner's target if and only if its min or max owner differs from the query's.
    # The distance to that target is an upper bound on the nearest distance.
    owner_differs = {
        end: F.expr(f"node.{end}.owner IS DISTINCT FROM owner")
        for end in ("low", "high")
    }
    upper_bound = F.least(
        *(
            F.when(differs, distance_to(f"node.{end}"))
            for end, differs in owner_differs.items()
        )
    )
    min_upper_bound = F.min(upper_bound).over(Window.partitionBy("id"))
    bound_updates = {
        "bound": F.least("bound", min_upper_bound + _TOLERANCE_KM),
        "open": F.lit(True),
    }
    is_eligible = F.expr("near <= bound") & (
        owner_differs["low"] | owner_differs["high"]
    )

    def prune(candidates: DataFrame) -> DataFrame:
        return (
            candidates.filter(is_eligible)
            .withColumns(bound_updates)
            .filter("near <= bound")
        )

    tree = CellTree(positions, 2 * chord_km, {"low": "min", "high": "max"}, leaf_points)
    return (
        tree.search_points(
            _placed(ensure_parallelism(queries, "id")).withColumn(
                "bound", F.lit(chord_km)
            ),
            "bound",
            prune,
        )
        .withColumn(
            "distance_km", distance_km("lat", "lon", "node.low.lat", "node.low.lon")
        )
        .filter(f"distance_km <= {km!r}D")
        .groupBy("id")
        .agg(F.expr("min(struct(distance_km, node.low.target)) AS best"))
        .select("id", "best.target", "best.distance_km")
    )


def with_proximity_component(
    points: DataFrame, km: float, leaf_points: int = LEAF_POINTS
) -> DataFrame:
    """Add each point's connected `component`, treating points at most `km` apart as adjacent.

    Points in a cube with a diagonal of `km` are all adjacent, so cubes serve as the graph's vertices, and one
    adjacent pair of points establishes an edge between two cubes (Gan and Tao, SIGMOD 2015).
    """
    chord_km = arc_to_chord_km(km)
    cube_side = chord_km / math.sqrt(3)
    with_cube = materialize(_placed(points).withColumn("cube", cell_id(cube_side)))
    positions = materialize(with_cube.select("x", "y", "z", "scope", "cube").distinct())
    representative = F.expr("struct(cube, x, y, z)")
    # Stop expanding a cell once it lies in a single cube and one of its two representative points is in range.
    representative_distance = F.least(distance_to("node.low"), distance_to("node.high"))
    needs_expansion = F.expr("node.low.cube != node.high.cube") | (
        representative_distance > chord_km
    )

    def prune(candidates: DataFrame) -> DataFrame:
        # Edges are undirected, so search only from the cube with the lower ID.
        return candidates.filter(
            f"near <= {chord_km!r}D AND node.high.cube > cube"
        ).withColumn("open", needs_expansion)

    tree = CellTree(
        positions.withColumns({"low": representative, "high": representative}),
        cube_side * SPLIT_FACTOR,
        {"low": "min", "high": "max"},
        leaf_points,
    )
    edges = tree.search_points(
        ensure_parallelism(positions), f"{chord_km!r}D", prune
    ).selectExpr("cube AS a", "node.high.cube AS b")
    return with_component(with_cube, "cube", edges).select(*points.columns, "component")
