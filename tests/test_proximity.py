"""Test proximity searches against all-pairs brute force, using both shallow and deep spatial trees."""

import random

import pytest

from forecourt.operators.proximity import (
    MAX_DISTANCE_KM,
    count_within,
    nearest,
    with_proximity_component,
)
from tests import brute_force
from tests.brute_force import distance_km, make_df


def generate_edge_case_points() -> list[tuple[int, int]]:
    """Generate clusters, duplicates, a grid of distance ties, a chain, antimeridian and polar points, and outliers."""
    rng = random.Random(6)

    def sample_near(
        lat: int, lon: int, offset: int, count: int
    ) -> list[tuple[int, int]]:
        return [
            (lat + rng.randint(-offset, offset), lon + rng.randint(-offset, offset))
            for _ in range(count)
        ]

    return [
        *sample_near(-23_500_000, -46_600_000, 9_000, 200),
        *sample_near(-23_500_000, -46_600_000, 300, 80),
        *[(-23_501_000, -46_601_000)] * 150,
        *(
            (2_000 * row, 10_000_000 + 2_000 * column)
            for row in range(-2, 3)
            for column in range(5)
        ),
        *((5_000_000 + 2_690 * step, 5_000_000) for step in range(40)),
        *sample_near(0, 179_997_000, 3_000, 15),
        *sample_near(0, -179_997_000, 3_000, 15),
        *(
            (90_000_000 - rng.randint(0, 1) * 4_000, rng.randint(-180, 180) * 999_983)
            for _ in range(20)
        ),
        *sample_near(0, 0, 80_000_000, 30),
    ]


POINTS = {
    f"p{i:04d}": position for i, position in enumerate(generate_edge_case_points())
}
OWNERS = {name: "big" if i % 3 else f"o{i % 7}" for i, name in enumerate(POINTS)}

pytestmark = pytest.mark.parametrize("leaf_points", [8, 1000])


@pytest.fixture(scope="module")
def points(spark):
    rows = [(name, OWNERS[name], *position) for name, position in POINTS.items()]
    return make_df(
        spark, rows, "id string, owner string, lat bigint, lon bigint"
    ).checkpoint()


def test_count_within_matches_brute_force(points, leaf_points):
    actual = count_within(
        points.withColumnRenamed("owner", "scope"), 1.0, leaf_points
    ).collect()
    expected = {
        (
            OWNERS[name],
            *origin,
            sum(
                OWNERS[o] == OWNERS[name] and distance_km(origin, POINTS[o]) <= 1
                for o in POINTS
            ),
        )
        for name, origin in POINTS.items()
    }
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("km", [1.0, MAX_DISTANCE_KM])
def test_finds_nearest_point_with_different_owner(points, leaf_points, km):
    actual = nearest(
        points, points.withColumnRenamed("id", "target"), km, leaf_points
    ).collect()
    expected = {
        name: min(
            (distance_km(origin, dest), other)
            for other, dest in POINTS.items()
            if OWNERS[other] != OWNERS[name]
        )
        for name, origin in POINTS.items()
    }
    assert sorted(row.id for row in actual) == [
        name for name, (distance, _) in expected.items() if distance <= km
    ]
    for row in actual:
        assert (row.distance_km, row.target) == (
            pytest.approx(expected[row.id][0], abs=1e-9),
            expected[row.id][1],
        )


def test_proximity_components_match_brute_force(points, leaf_points):
    actual = (
        with_proximity_component(points, 0.3, leaf_points)
        .select("id", "component")
        .collect()
    )
    edges = [
        (a, b)
        for a in POINTS
        for b in POINTS
        if a <= b and distance_km(POINTS[a], POINTS[b]) <= 0.3
    ]
    assert len(actual) == len(POINTS)
    assert brute_force.groups(actual) == brute_force.components(edges)
