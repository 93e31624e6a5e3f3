"""Bulk mode builds the same tank history as the default path and shuffles only tanks with duplicates."""

from datetime import date

import pytest

from forecourt.jobs.history import tank_history
from forecourt.plans.intake import SourceReader
from tests.comparing import assert_matches_statement


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["keys", "filter"])
def test_bulk_history_matches_reference(
    spark, awkward, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(SourceReader, "is_bulk", lambda *_: True)
    monkeypatch.setattr("forecourt.operators.key_set.BROADCAST_BYTES", broadcast_bytes)
    tank_history(spark, awkward, str(tmp_path))
    rebuilt_df = tank_history(spark, awkward, str(tmp_path), months=[date(2024, 2, 1)])
    assert_matches_statement(rebuilt_df, awkward, "tank_history")


def test_bulk_history_reduces_shuffle_bytes(spark, medium, monkeypatch, shuffled_bytes):
    baseline_bytes = shuffled_bytes(lambda: tank_history(spark, medium))
    monkeypatch.setattr("forecourt.storage.splits.SPLIT_BYTES", 200_000)
    assert 0 < shuffled_bytes(lambda: tank_history(spark, medium)) < baseline_bytes / 5
