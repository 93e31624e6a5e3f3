"""Reports on the latest tank records of a large source do not group or sort stale snapshots."""

import random
from pathlib import Path

import pytest

from forecourt.analysis.storage import capacity_rollup
from forecourt.dashboard.market import distributor_table, infra_market
from tests.comparing import assert_matches_statement
from tests.made_up import distributor, product, state, station, tank, write_sources

NUM_TANKS = 6_000
NUM_STATIONS = 12


@pytest.fixture(scope="module")
def long_history(tmp_path_factory) -> str:
    """Write sources whose snapshots exceed one input split, with every tank changing every month."""
    # The names are synthetic. Random ones take as much space in a shuffle as in the file.
    rng = random.Random(1)
    snapshots = [
        tank(
            str(i),
            f"2024-{month:02d}-01",
            str(month),
            nome_empresarial=rng.randbytes(140).hex(),
        )
        for month in range(1, 13)
        for i in range(NUM_TANKS - month)
    ]
    return write_sources(
        tmp_path_factory.mktemp("long_history"),
        tank_snapshots=snapshots,
        station_registry=[
            station(station_id) for station_id in range(1, NUM_STATIONS + 1)
        ],
        station_products=[
            product(station_id) for station_id in range(1, NUM_STATIONS + 1)
        ],
        distributor_registry=[distributor(900)],
        population_sheet=[state("São Paulo", "1000")],
    )


@pytest.mark.parametrize("report", [capacity_rollup, infra_market, distributor_table])
def test_report_matches_reference_without_shuffling_stale_snapshots(
    spark, long_history, shuffled_bytes, report
):
    def run() -> None:
        assert_matches_statement(
            report(spark, long_history), long_history, report.__name__
        )

    assert (
        0
        < shuffled_bytes(run)
        < Path(long_history, "tank_snapshots.parquet").stat().st_size / 3
    )
