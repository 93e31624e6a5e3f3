"""Test the generic operators against brute-force results, including skewed keys and edge cases."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from forecourt.operators.best_row import most_frequent, latest_per_key, latest_row_agg
from forecourt.operators.components import connected_components
from forecourt.operators.edit_distance import edit_distance_join
from forecourt.operators.kmeans import fit_centroids
from forecourt.operators.lookup import lookup, salted_lookup, with_group_aggregates
from forecourt.operators.medians import BUCKET_WIDTH, exact_medians
from forecourt.operators.partners import kind_pairs, count_partners
from forecourt.operators.ranking import with_global_row_number
from forecourt.operators.sampling import stratified_sample
from forecourt.operators.spreading import ensure_parallelism
from tests import brute_force
from tests.brute_force import make_df
from tests.comparing import assert_same_rows


def test_latest_row_breaks_ties_by_smallest_row_with_nulls_last(spark):
    df = spark.sql("""
        SELECT k, date(day) AS day, a, b FROM VALUES
            ('x', '2024-01-01', 'a', 1), ('x', '2024-05-01', NULL, 0), ('x', '2024-05-01', 'b', 2),
            ('x', '2024-05-01', 'b', 1), ('x', NULL, 'a', 0), (NULL, NULL, 'z', 9), (NULL, NULL, 'Z', NULL)
        AS t (k, day, a, b)""")
    window_df = latest_per_key(df, ["k"], "day")
    aggregate_df = (
        df.groupBy("k")
        .agg(latest_row_agg(df.columns, "day").alias("row"))
        .select("row.*")
    )
    for latest_df in (window_df, aggregate_df):
        assert {row.k: (row.a, row.b) for row in latest_df.collect()} == {
            "x": ("b", 1),
            None: ("Z", None),
        }


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 9), ('b', 3), ('a', 3), ('A', 1) AS t (v, n)"
    )
    assert counts_df.agg(most_frequent("v", "n")).first()[0] == "a"


def test_null_safe_lookup_is_opt_in(spark):
    df = spark.sql("SELECT explode(array('a', NULL)) AS k")
    assert lookup(df, df, ["k"], "semi").count() == 1
    assert lookup(df, df, ["k"], "semi", nulls_match=True).count() == 2


def test_group_aggregates_use_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 4 > 0, 'hot', string(id)) AS k", "sha1(string(id)) AS s"
    )
    totals_df = (
        with_group_aggregates(df, ["k"], F.count("*").alias("size"))
        .groupBy("k", "size")
        .agg(F.max("s"))
    )
    assert Counter(row.size for row in totals_df.collect()) == {45_000: 1, 1: 15_000}
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_global_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = with_global_row_number(
        spark.range(0, 1000, 1, 5).repartition(3), [F.desc("id")]
    )
    assert df.rdd.getNumPartitions() > 1
    assert {row.id + row.place for row in df.collect()} == {1000}


def test_ensure_parallelism_repartitions_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100 * cores, 1, cores)
    assert ensure_parallelism(df) is df
    assert ensure_parallelism(df.filter("id < 100")).select(
        F.spark_partition_id()
    ).distinct().count() == min(cores, 100)


def test_medians_are_exact(spark):
    rng = random.Random(1)
    values_by_key = {
        "one": [-7],
        "far apart": [-90_000_000, 90_000_001],
        "bucket edges": [-BUCKET_WIDTH, -1, 0, BUCKET_WIDTH],
        "copies": [5] * 500 + [10**8] * 499,
        "hot": [rng.randrange(-200_000, 200_000) for _ in range(3000)],
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    df = make_df(spark, [*rows, (None, 1)], "k string, v bigint")
    expected = {
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
    }
    assert set(map(tuple, exact_medians(df, ["k"], ["v"]).collect())) == expected


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    sizes = {"hot": 3001, "ten": 10, "eleven": 11, None: 1}
    rows = [(key, f"{key}-{i}") for key, size in sizes.items() for i in range(size)]
    df = make_df(spark, rows, "k string, id string")

    def collect_sample(source_df, seed):
        return set(stratified_sample(source_df, ["k"], "id", 10, seed).collect())

    sample = collect_sample(df, 1)
    assert Counter(row.k for row in sample) == {
        "hot": 301,
        "ten": 1,
        "eleven": 2,
        None: 1,
    }
    assert {
        key: sum(row.weight for row in sample if row.k == key) for key in sizes
    } == pytest.approx(sizes)
    assert (
        collect_sample(df.orderBy(F.desc("id")), 1) == sample != collect_sample(df, 2)
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000, 1 << 20])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("forecourt.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(600)]
    edges += [("hub", f"s{i}") for i in range(400)] * 2
    edges += [
        tuple(f"t{node}" for node in rng.sample(range(300), 2)) for _ in range(160)
    ]
    edges_df = make_df(
        spark, [*edges, ("loop", "loop"), ("half", None)], "a string, b string"
    )
    actual = connected_components(edges_df).collect()
    assert len(actual) == len(dict(actual))
    assert brute_force.groups(actual) == brute_force.components(edges)
    assert all(dict(actual)[component] == component for _, component in actual)


def test_connected_components_size_estimates_do_not_compound_across_iterations(spark):
    components_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    assert components_df.groupBy("component").count().first()["count"] == 41
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 1000
    )


def overlapping_groups() -> dict[str, set]:
    rng = random.Random(3)
    groups = {
        "hot": set(range(100)),
        "warm": set(range(60, 130)),
        "twin": set(range(60, 130)),
        "alone": {999},
    }
    return groups | {
        f"g{i}": set(rng.sample(range(200), rng.randint(1, 7))) for i in range(80)
    }


def grid_overlap_groups(side: int = 33) -> dict[str, set]:
    """Build two large, nearly identical groups of grid cells, plus one group per grid row and column."""
    groups = {
        "large": set(range(side * side - 1)),
        "other large": set(range(2, side * side)),
    }
    groups |= {f"row {i}": set(range(i * side, (i + 1) * side)) for i in range(side)}
    return groups | {
        f"column {i}": set(range(i, side * side, side)) for i in range(side)
    }


@pytest.mark.parametrize(
    "groups",
    [overlapping_groups(), grid_overlap_groups()],
    ids=["overlapping", "crossed"],
)
def test_count_partners_avoids_pair_explosion_in_large_groups(
    spark, monkeypatch, groups
):
    partners, pair_dfs = defaultdict(set), []
    for members in groups.values():
        for member in members:
            partners[str(member)] |= members - {member}

    def capture_kind_pairs(memberships_df):
        pair_dfs.append(kind_pairs(memberships_df))
        return pair_dfs[-1]

    monkeypatch.setattr("forecourt.operators.partners.kind_pairs", capture_kind_pairs)
    df = make_df(
        spark,
        [(str(m), name) for name, members in groups.items() for m in members],
        "m string, g string",
    )
    counts = count_partners(df, "m", "g").collect()
    assert sorted(map(tuple, counts)) == sorted(
        (member, len(others)) for member, others in partners.items() if others
    )
    assert pair_dfs[0].count() < sum(map(len, groups.values()))


def test_salted_joins_match_unsalted_join(spark):
    df = spark.range(3000).selectExpr("id", "nullif(least(id % 9, 2), 0) AS key")
    totals_df = df.groupBy("key").count()
    expected = (
        df.join(totals_df.toDF("other", "count"), F.expr("key <=> other"))
        .drop("other")
        .collect()
    )
    assert_same_rows(
        salted_lookup(df, totals_df, ["key"], ["id"], nulls_match=True).collect(),
        expected,
    )
    assert_same_rows(
        with_group_aggregates(df, ["key"], F.count("*"), spread_by=["id"]).collect(),
        expected,
    )


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(4)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.choice(
                [0, len(name) - 1, len(name), len(name) // 2, rng.randrange(len(name))]
            )
            name = (
                name[:index]
                + rng.choice(["", "A", "É", "\U0001f6e2"])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    short = [
        "".join(letters) for size in range(5) for letters in product("AB", repeat=size)
    ]
    long = [
        "".join(rng.choices("ABC ", k=size)) for size in (9, 23, 24, 25, 26, 47, 90)
    ]
    targets = {*short, *long}
    probes = {*short, *(add_typos(name) for name in long for _ in range(25))}
    matches_df = edit_distance_join(
        make_df(spark, zip(probes), "probe string"),
        make_df(spark, zip(targets), "target string"),
    )
    distances = [
        (p, t, brute_force.edits(p, t))
        for p in probes
        for t in targets
        if abs(len(p) - len(t)) <= 2
    ]
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


def test_centroids_converge_and_are_independent_of_partitioning(spark):
    rng = random.Random(5)
    points = [(int(rng.gauss(0, 2e5)), int(rng.gauss(0, 2e5))) for _ in range(600)] + [
        (80_000_000, 0)
    ] * 300
    df = make_df(spark, points, "lat bigint, lon bigint").checkpoint()
    centroids = fit_centroids(df, 12, seed=0)
    clusters = defaultdict(list)
    for point in ((lat / 1e6, lon / 1e6) for lat, lon in points):
        clusters[
            min(centroids, key=lambda centroid: math.dist(centroid, point))
        ].append(point)

    def compute_cost(centroid, members):
        return sum(math.dist(centroid, point) ** 2 for point in members)

    next_cost = sum(
        compute_cost([statistics.mean(axis) for axis in zip(*members)], members)
        for members in clusters.values()
    )
    assert len(centroids) == len(clusters) == 12
    assert next_cost >= 0.99 * sum(
        compute_cost(centroid, members) for centroid, members in clusters.items()
    )
    assert fit_centroids(df.coalesce(1), 12, seed=0) == centroids


def test_fewer_than_k_distinct_points_get_one_centroid_each(spark):
    df = make_df(
        spark, [(1, 1), (1, 2), (-23_456_789, 3)] * 7, "lat bigint, lon bigint"
    )
    assert sorted(fit_centroids(df, 12, seed=0)) == [
        (-23.456789, 3e-6),
        (1e-6, 1e-6),
        (1e-6, 2e-6),
    ]
