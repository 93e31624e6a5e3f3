"""Merges and streams match the batch result regardless of input order or batching, and resume after a restart."""

import os
import random
from datetime import date

import pytest

from forecourt import schema
from forecourt.jobs import station_merge
from forecourt.jobs.history import tank_history
from forecourt.session import run_concurrently
from forecourt.sources.catalog import STATION_REGISTRY, STATION_UPDATES, TANK_SNAPSHOTS
from forecourt.streaming import stations, tanks
from tests.comparing import assert_matches_statement
from tests.made_up import generate_edge_case_tables, tank, write_rows

OLD_TIMESTAMP = 1_000_000_000


def test_change_log_is_idempotent(spark, awkward, tmp_path):
    station_merge.station_change_log(spark, awkward, str(tmp_path))
    rerun_df = station_merge.station_change_log(spark, awkward, str(tmp_path))
    assert_matches_statement(rerun_df, awkward, "station_change_log")


def test_rebuild_overwrites_only_requested_month_partitions(spark, sources, tmp_path):
    days = ["2024-01-01", "2024-02-01", "2024-03-01"]
    tank_history(
        spark,
        sources(tank_snapshots=[tank("A", day, "1") for day in days]),
        str(tmp_path),
    )
    corrected_dir = sources(tank_snapshots=[tank("A", day, "2") for day in days[:2]])
    rebuilt_df = tank_history(
        spark, corrected_dir, str(tmp_path), months=[date(2024, 2, 1), date(2024, 3, 1)]
    )
    assert sorted(
        (row.snapshot_month.month, row.tancagem_m3) for row in rebuilt_df.collect()
    ) == [(1, 1), (2, 2)]
    assert (
        tmp_path / schema.TANK_HISTORY.folder / "snapshot_month=2024-01-01"
    ).is_dir()


def test_streams_ingest_new_files_incrementally(spark, awkward, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    source_dir = tmp_path / "sources"
    write_rows(
        source_dir / "station_registry.parquet",
        STATION_REGISTRY,
        tables["station_registry"],
    )
    streams = (
        tanks.stream_latest_tanks,
        tanks.stream_monthly_capacity,
        tanks.stream_capacity_alerts,
    )
    streams += (stations.stream_station_updates,)
    for new_parts in ([0], [1], [2, 3]):
        for source in (TANK_SNAPSHOTS, STATION_UPDATES):
            for part in new_parts:
                write_rows(
                    source_dir / f"{source.name}.parquet/{part}.parquet",
                    source,
                    tables[source.name][part::4],
                )
        results = run_concurrently(
            spark,
            lambda job: job(spark, str(source_dir), str(tmp_path / job.__name__)),
            streams,
        )
    for job, result in zip(streams, results):
        assert_matches_statement(result, awkward, job.__name__)
