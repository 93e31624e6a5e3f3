"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the ID of the lowest-hashing node among itself and its neighbours. The
graph shrinks by a constant factor on average, regardless of topology, so even a long chain converges in a
logarithmic number of iterations, and the edge count never grows. The first iteration compares the IDs
directly, which immediately resolves every star centred on its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import broadcast_if_small, lookup, with_group_aggregates
from forecourt.storage.scratch import materialize, drop_size_estimate


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return drop_size_estimate(materialize(normalized.distinct()))


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_expr(node: str) -> str:
        return f"xxhash64({iteration}, {node})" if iteration else "0"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF({rank_expr('a')} <= {rank_expr('b')}, a, b) AS leader",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(leader, struct({rank_expr('leader')}, leader)) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node that an edge (`a`, `b`) links to another node.

    Node IDs may be of any orderable type. A component is identified by one of its nodes, so an isolated node
    can use its own ID.
    """
    edges = _distinct_edges(edges)
    leader_maps: list[DataFrame] = []
    while edges.count():
        leader_maps.append(materialize(_select_leaders(edges, len(leader_maps))))
        edges = _distinct_edges(
            _contract_edges(edges, broadcast_if_small(leader_maps[-1]))
        )
    components = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = lookup(
            leaders,
            broadcast_if_small(components).withColumnRenamed("node", "leader"),
            ["leader"],
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node_col` in the graph defined by `edges`."""
    labelled = lookup(
        df,
        broadcast_if_small(connected_components(edges)).withColumnRenamed(
            "node", node_col
        ),
        [node_col],
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def build_star_edges(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Build one edge from each member of a group to the group's smallest member."""
    aggregates = F.min(member_col).alias("b"), F.count("*").alias("size")
    valid_memberships = memberships.dropna(subset=group_col)
    linked = with_group_aggregates(
        valid_memberships,
        [group_col],
        *aggregates,
        spread_by=[member_col],
        having="size > 1",
    )
    return linked.selectExpr(f"{member_col} AS a", "b")
