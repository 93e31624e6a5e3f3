"""Sorting a larger tank history increases the partition count, not the partition size."""

import pytest
from pyspark.sql import functions as F

from forecourt.analysis import trends
from forecourt.plans.history import MONTH, tank_history_window
from forecourt.sources.catalog import TANK_SNAPSHOTS
from tests.comparing import assert_matches_statement
from tests.made_up import tank, write_rows

TANKS_PER_FILE = 50
CAPACITIES = {"2024-01-01": "1", "2024-02-01": "2"}


@pytest.fixture(params=[1, 3], ids="{} files per core".format)
def many_splits(spark, tmp_path, monkeypatch, request) -> str:
    monkeypatch.setattr("forecourt.storage.splits.SPLIT_BYTES", 6_000)
    for part in range(request.param * spark.sparkContext.defaultParallelism):
        tanks = [
            tank(f"{part}-{i}", day, m3)
            for i in range(TANKS_PER_FILE)
            for day, m3 in CAPACITIES.items()
        ]
        write_rows(
            tmp_path / "tank_snapshots.parquet" / f"{part}.parquet",
            TANK_SNAPSHOTS,
            tanks,
        )
    return str(tmp_path)


def capture_history_inputs(func_name: str, monkeypatch) -> list:
    captured = []
    original = getattr(trends, func_name)
    monkeypatch.setattr(
        trends,
        func_name,
        lambda history_df: captured.append(history_df) or original(history_df),
    )
    return captured


def max_tanks_per_partition(history_df) -> int:
    first_months_df = history_df.withColumn(
        "before", F.lag(MONTH).over(tank_history_window())
    ).filter("before IS NULL")
    return (
        first_months_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_tank_versions_sorts_at_most_one_split_per_task(
    spark, many_splits, monkeypatch
):
    captured = capture_history_inputs("version_periods", monkeypatch)
    assert_matches_statement(
        trends.tank_versions(spark, many_splits), many_splits, "tank_versions"
    )
    assert max_tanks_per_partition(*captured) <= TANKS_PER_FILE


def test_capacity_bridge_sorts_at_most_one_split_per_task(
    spark, many_splits, monkeypatch
):
    captured = capture_history_inputs("monthly_bridge", monkeypatch)
    assert_matches_statement(
        trends.capacity_bridge(spark, many_splits), many_splits, "capacity_bridge"
    )
    assert max_tanks_per_partition(*captured) <= TANKS_PER_FILE
