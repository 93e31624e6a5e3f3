"""Streams in bulk mode produce the same results as the default path with much less shuffle."""

import pytest

from forecourt.plans.history import to_monthly_facts
from forecourt.sources.catalog import TANK_SNAPSHOTS
from forecourt.streaming import tanks
from tests.comparing import assert_matches_statement
from tests.made_up import generate_edge_case_tables

# Lower bound on bytes per row for a single shuffle of the cleaned snapshots.
SHUFFLED_ROW_BYTES = 60


@pytest.fixture(autouse=True)
def in_bulk(monkeypatch):
    monkeypatch.setattr("forecourt.streaming.runner.is_large", lambda *_: True)
    monkeypatch.setattr(tanks, "BULK_ROWS", 0)


def test_monthly_capacity_does_not_shuffle_full_snapshots(
    spark, medium, shuffled_bytes
):
    num_rows = spark.read.parquet(f"{medium}/tank_snapshots.parquet").count()
    assert (
        0
        < shuffled_bytes(lambda: tanks.stream_monthly_capacity(spark, medium))
        < SHUFFLED_ROW_BYTES * num_rows
    )


def test_bulk_capacity_alerts_match_reference(spark, awkward, monkeypatch):
    monkeypatch.setattr(tanks, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        tanks,
        "materialize",
        lambda _: pytest.fail("A large batch must not be stored again."),
    )
    assert_matches_statement(
        tanks.stream_capacity_alerts(spark, awkward), awkward, "stream_capacity_alerts"
    )
