"""The tank and history tables share a scan of a large source and match the output of separate runs."""

import pytest

from forecourt import schema
from forecourt.jobs.extract import extract_into, prepare_lake
from forecourt.jobs.refresh import full_refresh
from forecourt.plans.intake import SourceReader
from forecourt.storage.lake import Lake
from tests.comparing import assert_matches_statement
from tests.made_up import tank


def test_bulk_refresh_scans_snapshots_four_times(
    spark, sources, monkeypatch, rows_read
):
    monkeypatch.setattr(SourceReader, "is_bulk", lambda *_: True)
    days = [
        f"{year}-{month:02}-01" for year in range(2018, 2026) for month in range(1, 13)
    ]
    rows = [tank(f"T{i}", day, "100") for i in range(20) for day in days] + [
        tank("T1", "2020-01-09", "5")
    ]
    source_dir = sources(tank_snapshots=rows)
    num_read = rows_read(
        lambda: assert_matches_statement(
            full_refresh(spark, source_dir), source_dir, "full_refresh"
        )
    )
    assert round(num_read / len(rows)) == 4


@pytest.mark.parametrize(
    ("tables", "broadcast_bytes"),
    [("awkward", 1 << 20), ("awkward", 0), ("empty", 1 << 20)],
    ids=["keys", "filter", "empty"],
)
def test_extract_with_history_produces_same_rows_and_metrics(
    spark, request, tmp_path, monkeypatch, tables, broadcast_bytes
):
    source_dir = request.getfixturevalue(tables)
    expected_metrics = prepare_lake(spark, source_dir, None, schema.TANKS).read_figures(
        schema.TANKS
    )
    monkeypatch.setattr(SourceReader, "is_bulk", lambda *_: True)
    monkeypatch.setattr("forecourt.operators.key_set.BROADCAST_BYTES", broadcast_bytes)
    lake = extract_into(
        Lake(spark, str(tmp_path)),
        SourceReader(spark, source_dir),
        [schema.TANKS],
        with_history=True,
    )
    assert_matches_statement(lake.read(schema.TANKS), source_dir, "extract_tanks")
    assert_matches_statement(lake.read(schema.TANK_HISTORY), source_dir, "tank_history")
    assert lake.read_figures(schema.TANKS) == expected_metrics
