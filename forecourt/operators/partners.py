"""Exact counts of each member's partners (distinct members it shares a group with), without enumerating pairs.

Each member's groups are ranked by descending size, and a partner is counted in the first group they share. In the
largest group (`home`), all other members count. Members with the same prefix of ranked groups (`kind`) are
counted together. Prefixes with the same home have already been counted there, so only those with different homes
are compared. Large groups shared by many members therefore cost one count, even if their other groups differ.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.lookup import lookup, with_group_aggregates
from forecourt.storage.scratch import materialize


def _rank_memberships(memberships: DataFrame) -> DataFrame:
    """Drop singleton groups and add each membership's rank (`depth`), top group (`home`) and prefix hash (`kind`)."""
    group_size = F.count("*").alias("size")
    shared = with_group_aggregates(
        memberships, ["grp"], group_size, spread_by=["member"], having="size > 1"
    )
    window = Window.partitionBy("member").orderBy(F.desc("size"), "grp")
    # Identify each prefix by a running 128-bit hash to avoid collecting a member's groups.
    prefix_hash = F.concat_ws(
        ":",
        *(F.bit_xor(F.xxhash64(F.lit(seed), "grp")).over(window) for seed in (1, 2)),
    )
    return shared.withColumns(
        {
            "depth": F.row_number().over(window),
            "home": F.first("grp").over(window),
            "kind": prefix_hash,
        }
    )


def kind_pairs(ranked: DataFrame) -> DataFrame:
    """Pair the prefixes within each group that differ in `home`, ordered by depth as `near` and `far`."""
    prefix_counts = ranked.groupBy("grp", "home", "depth", "kind").agg(
        F.count("*").alias("members"), F.min("member")
    )
    prefixes = prefix_counts.toDF("grp", "home", "depth", "name", "members", "example")
    prefixes = materialize(
        prefixes.selectExpr(
            "grp", "home", "struct(depth, name, members, example) AS kind"
        )
    )
    home_groups = prefixes.selectExpr("grp", "home AS other_home").distinct()
    candidates = lookup(prefixes, home_groups, ["grp"], "inner").filter(
        "home < other_home"
    )
    pairs = lookup(
        candidates,
        prefixes.toDF("grp", "other_home", "other"),
        ["grp", "other_home"],
        "inner",
    )
    return pairs.selectExpr(
        "least(kind, other) AS near", "greatest(kind, other) AS far"
    )


def _filter_first_shared_group(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Keep the prefix pairs that have no earlier group in common."""
    earlier_depths = pairs.filter("near.depth > 1").selectExpr(
        "near",
        "far",
        "near.example AS member",
        "explode(sequence(1, near.depth - 1)) AS depth",
    )
    earlier_groups = lookup(
        earlier_depths,
        ranked.select("member", "depth", "grp"),
        ["member", "depth"],
        "inner",
    )
    overlapping = lookup(
        earlier_groups.withColumn("member", F.col("far.example")),
        ranked,
        ["member", "grp"],
        "semi",
    )
    return lookup(pairs, overlapping.select("near", "far"), ["near", "far"], "anti")


def count_partners(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Count distinct `partners` for each member that has any. Memberships must be distinct and non-null."""
    ranked = materialize(
        _rank_memberships(
            memberships.selectExpr(f"{member_col} AS member", f"{group_col} AS grp")
        )
    )
    new_pairs = _filter_first_shared_group(materialize(kind_pairs(ranked)), ranked)
    increments = new_pairs.selectExpr(
        "stack(2, near.name, far.members, far.name, near.members) AS (kind, new)"
    )
    with_counts = lookup(
        ranked, increments.groupBy("kind").agg(F.sum("new").alias("new")), ["kind"]
    )
    partner_count = F.expr("sum(IF(depth = 1, size - 1, new)) AS partners")
    return with_counts.groupBy(F.col("member").alias(member_col)).agg(partner_count)
