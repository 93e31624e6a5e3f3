"""A hierarchical spatial index over the globe that subdivides dense grid cells, with one table per level.

A search descends the tree with one equi-join per level. Cells entirely inside or outside the search radius
are resolved from their aggregates without being expanded, and only sparse cells are compared point by point.
This avoids pairwise comparisons in dense clusters, regardless of their size.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sphere import EARTH_RADIUS_KM
from forecourt.operators.lookup import broadcast_if_small, lookup, with_group_aggregates
from forecourt.storage.scratch import materialize

PruneFunction = Callable[[DataFrame], DataFrame]

AXES = ("x", "y", "z")
# A cell with more points than this is split into SPLIT_FACTOR parts along each axis.
LEAF_POINTS = 128
SPLIT_FACTOR = 4
# Six-decimal coordinates allow few distinct positions within half a metre, so splitting stops there.
MIN_CELL_KM = 0.0005


def _grid_index(coordinate: str, side_km: float) -> str:
    return f"floor(({coordinate} + {EARTH_RADIUS_KM}) / {side_km!r}D)"


def cell_id(side_km: float, scope: str = "NULL") -> Column:
    """Return the ID of the grid cell containing x, y and z. Cells in different scopes have different IDs."""
    return F.expr(
        f"concat_ws(':', {', '.join(_grid_index(axis, side_km) for axis in AXES)}, {scope})"
    )


def _cell_path(side_km: float, max_depth: int) -> Column:
    """Return the ID of a point's deepest cell: its root cell ID, a slash, and one character per split.

    Dropping the last character of a cell's ID gives its parent's ID.
    """
    segments = []
    for depth in range(1, max_depth + 1):
        offsets = (
            f"{_grid_index(axis, side_km / SPLIT_FACTOR**depth)} % {SPLIT_FACTOR} * {SPLIT_FACTOR**i}"
            for i, axis in enumerate(AXES)
        )
        segments.append(f"chr({ord('0')} + {' + '.join(offsets)})")
    return F.concat(cell_id(side_km, "scope"), F.expr(" || ".join(["'/'", *segments])))


def _length(axis_template: str) -> Column:
    squares = (f"pow({axis_template.format(axis)}, 2)" for axis in AXES)
    return F.expr(f"sqrt({' + '.join(squares)})")


def distance_to(point: str) -> Column:
    """Return the Euclidean distance from the row's x, y and z to those of the struct `point`."""
    return _length(f"{{0}} - {point}.{{0}}")


def node_distance_bounds() -> dict[str, Column]:
    """Return `near` and `far`: bounds on the distance from the row's x, y and z to the points in its `node`."""
    return {
        "near": _length("greatest(node.{0}_min - {0}, {0} - node.{0}_max, 0D)"),
        "far": _length("greatest({0} - node.{0}_min, node.{0}_max - {0})"),
    }


class CellTree:
    """A spatial index over materialized `points`, which have x, y, z and a `scope`, with few rows per position.

    `aggregates` maps additional columns to the SQL aggregate function applied per cell. The `leaves`
    attribute holds the points with their leaf `cell`.
    """

    def __init__(
        self,
        points: DataFrame,
        side_km: float,
        aggregates: Mapping[str, str],
        leaf_points: int = LEAF_POINTS,
    ):
        self._side_km = side_km
        self._splits = max(0, math.ceil(math.log(side_km / MIN_CELL_KM, SPLIT_FACTOR)))
        self._folds = {
            f"{axis}_{bound}": (bound, axis)
            for axis in AXES
            for bound in ("min", "max")
        }
        self._folds |= {
            name: (aggregate, name) for name, aggregate in aggregates.items()
        }

        point_paths = points.withColumn("path", _cell_path(side_km, self._splits))
        sizes = materialize(self._cell_sizes(point_paths, leaf_points))
        level_aggs = (
            F.sum("count").alias("points"),
            F.count("*").alias("cells"),
            F.count_if("crowded").alias("crowded"),
        )
        levels = sorted(sizes.groupBy("depth").agg(*level_aggs).collect())
        self._size, root_count = (
            (levels[0].points, levels[0].cells) if levels else (0, 0)
        )
        # Levels with few cells cause join skew. Bound each level's size separately so upper levels always broadcast.
        self._most_cells = [
            root_count,
            *(
                level.crowded * SPLIT_FACTOR ** len(AXES)
                for level in levels
                if level.crowded
            ),
        ]
        self._depth = len(self._most_cells) - 1

        assignments = self._placed(
            point_paths, sizes.filter("crowded").select("cell", "crowded")
        )
        self.leaves = assignments.filter("crowded IS NULL").select(
            *points.columns, "cell"
        )
        cell_aggs = ", ".join(
            f"{aggregate}({column}) AS {name}"
            for name, (aggregate, column) in self._folds.items()
        )
        cells = assignments.groupBy("cell", "parent", "depth").agg(
            F.expr(f"struct(cell, {cell_aggs}) AS child")
        )
        self._cells = materialize(cells) if self._depth else cells

    def search_cells(
        self, queries: DataFrame, radius: str, prune: PruneFunction
    ) -> DataFrame:
        """Traverse the tree from the root cells within `radius` (SQL, in km) of each query's x, y, z and `scope`.

        At each level, `prune` receives one row per query and `node` (a struct of cell aggregates), with the
        `node_distance_bounds`. It drops irrelevant rows and adds `open`, a flag for whether to expand the cell.
        Returns the remaining rows: unexpanded cells and leaves.
        """
        frontier = queries
        for axis in AXES:
            min_index = _grid_index(
                f"greatest({axis} - ({radius}), -{EARTH_RADIUS_KM})", self._side_km
            )
            max_index = _grid_index(
                f"least({axis} + ({radius}), {EARTH_RADIUS_KM})", self._side_km
            )
            frontier = frontier.selectExpr(
                "*", f"explode(sequence({min_index}, {max_index})) AS _{axis}"
            )
        frontier = frontier.selectExpr(
            *queries.columns, "concat_ws(':', _x, _y, _z, scope) AS parent"
        )
        frontier = lookup(
            frontier, self._level(0), ["parent"], "inner"
        ).withColumnRenamed("child", "node")
        frontier = prune(frontier.withColumns(node_distance_bounds()))
        for depth in range(1, self._depth + 1):
            frontier = _descend_level(frontier, self._level(depth), prune)
        return frontier

    def search_points(
        self, queries: DataFrame, radius: str, prune: PruneFunction
    ) -> DataFrame:
        """Run `search_cells`, then expand the `open` leaves into one node per point."""
        point_fields = ", ".join(
            f"{column} AS {name}" for name, (_, column) in self._folds.items()
        )
        points = self._hinted(
            self.leaves.selectExpr(
                "cell AS parent", f"struct(cell, {point_fields}) AS child"
            )
        )
        return _descend_level(self.search_cells(queries, radius, prune), points, prune)

    def _nested(self, point_paths: DataFrame, max_depth: str) -> DataFrame:
        return (
            point_paths.selectExpr("*", f"explode(sequence(0, {max_depth})) AS depth")
            .selectExpr(
                "*", f"left(path, length(path) - {self._splits} + depth) AS cell"
            )
            .selectExpr("*", "left(cell, length(cell) - 1) AS parent")
        )

    def _cell_sizes(self, point_paths: DataFrame, leaf_points: int) -> DataFrame:
        """Count the points in all root cells and their `crowded` descendants."""
        roots = point_paths.selectExpr(
            "path", f"left(path, length(path) - {self._splits}) AS top"
        )
        roots = with_group_aggregates(
            roots, ["top"], F.count("*").alias("in_top"), spread_by=["path"]
        )
        counts = (
            self._nested(roots, f"IF(in_top > {leaf_points}, {self._splits}, 0)")
            .groupBy("cell", "depth")
            .count()
        )
        flagged = counts.selectExpr(
            "*", f"count > {leaf_points} AND depth < {self._splits} AS crowded"
        )
        return flagged.filter("depth = 0 OR crowded")

    def _placed(self, point_paths: DataFrame, dense_cells: DataFrame) -> DataFrame:
        """Return one row per point and cell on its root-to-leaf path, with `crowded` null for the leaf."""
        point_cells = self._nested(point_paths, str(self._depth))
        if not self._depth:
            return point_cells.selectExpr("*", "boolean(NULL) AS crowded")
        reachable = lookup(
            point_cells, self._hinted(dense_cells.toDF("parent", "split")), ["parent"]
        ).filter("depth = 0 OR split")
        return materialize(lookup(reachable, self._hinted(dense_cells), ["cell"]))

    def _level(self, depth: int) -> DataFrame:
        cells = self._cells.filter(f"depth = {depth}").select("parent", "child")
        return broadcast_if_small(cells, min(self._size, self._most_cells[depth]))

    def _hinted(self, df: DataFrame) -> DataFrame:
        """Broadcast `df` if small, using the point count as an upper bound on any level's row count."""
        return broadcast_if_small(df, self._size)


def _descend_level(
    frontier: DataFrame, level: DataFrame, prune: PruneFunction
) -> DataFrame:
    # An unexpanded cell gets a join key that matches no children, so it passes through unchanged, like a leaf.
    keyed = frontier.withColumn(
        "parent", F.expr("IF(open, node.cell, concat(node.cell, '.'))")
    )
    expanded = lookup(keyed, level, ["parent"]).selectExpr(
        "* EXCEPT (child, node)", "coalesce(child, node) AS node"
    )
    return prune(expanded.withColumns(node_distance_bounds()))
