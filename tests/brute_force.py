"""Brute-force reference implementations for verifying the operators."""

import math
from collections.abc import Hashable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame with `rows` spread across several partitions."""
    return spark.createDataFrame(
        pd.DataFrame(list(rows), dtype=object), ddl
    ).repartition(4)


def distance_km(start: tuple[int, int], end: tuple[int, int]) -> float:
    """Return the great-circle distance in km between two (lat, lon) points given in microdegrees."""
    delta_lat, delta_lon, start_lat, end_lat = (
        math.radians(value / 1e6)
        for value in (end[0] - start[0], end[1] - start[1], start[0], end[0])
    )
    haversine = (
        math.sin(delta_lat / 2) ** 2
        + math.cos(start_lat) * math.cos(end_lat) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def edits(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of a graph as sets of nodes."""
    component_by_node: dict[Hashable, set] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, component_by_node.values()))


def groups(labelled_items: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (item, label) pairs by label and return the sets of items."""
    items_by_label: dict[Hashable, set] = {}
    for item, label in labelled_items:
        items_by_label.setdefault(label, set()).add(item)
    return set(map(frozenset, items_by_label.values()))
