"""Stale snapshot rows in a large source are counted, but pruned before any shuffle."""

import pytest

from forecourt import schema
from forecourt.jobs.extract import extract_tanks
from forecourt.operators.best_row import prune_stale_rows
from forecourt.plans.intake import SourceReader
from forecourt.storage.lake import Lake
from tests.brute_force import make_df
from tests.comparing import assert_matches_statement, assert_same_rows


def test_prune_stale_rows_keeps_latest_rows_with_null_keys(spark):
    latest = [
        ("x", None, 2),
        ("x", None, 2),
        (None, "x", 1),
        (None, None, 3),
        ("x", "x", 1),
    ]
    df = make_df(
        spark, [*latest, ("x", None, 1), (None, None, 2)], "a string, b string, day int"
    )
    assert_same_rows(prune_stale_rows(df, df, ["a", "b"], "day").collect(), latest)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["keys", "filter"])
def test_bulk_extract_produces_same_rows_and_metrics(
    spark, awkward, tmp_path, monkeypatch, broadcast_bytes
):
    lake = Lake(spark, str(tmp_path))
    extract_tanks(spark, awkward, lake.root)
    expected_metrics = lake.read_figures(schema.TANKS)
    monkeypatch.setattr(SourceReader, "is_bulk", lambda *_: True)
    monkeypatch.setattr("forecourt.operators.key_set.BROADCAST_BYTES", broadcast_bytes)
    assert_matches_statement(
        extract_tanks(spark, awkward, lake.root), awkward, "extract_tanks"
    )
    assert lake.read_figures(schema.TANKS) == expected_metrics


def test_bulk_read_shuffles_only_latest_rows(
    spark, awkward, medium, monkeypatch, shuffled_bytes
):
    def measure_shuffle_bytes() -> int:
        return shuffled_bytes(SourceReader(spark, medium).entity(schema.TANKS).collect)

    baseline_bytes = measure_shuffle_bytes()
    monkeypatch.setattr(SourceReader, "is_bulk", lambda *_: True)
    assert 0 < measure_shuffle_bytes() < baseline_bytes / 3
    assert_matches_statement(
        SourceReader(spark, awkward).entity(schema.TANKS), awkward, "extract_tanks"
    )
