"""Test the outputs, reports, failure handling and restarts of the extract, transform and load jobs."""

import logging
from datetime import date

import pytest

from forecourt import schema
from forecourt.analysis.trends import capacity_monthly_series
from forecourt.cli import main
from forecourt.dashboard.overview import kpis
from forecourt.errors import MissingInputError, QualityGateError, SettingsError
from forecourt.jobs import extract, refresh
from forecourt.jobs.dashboard import dashboard_refresh
from forecourt.jobs.history import tank_history
from forecourt.jobs.quarantine import rejected_rows
from forecourt.jobs.refresh import LakeRefresh
from forecourt.jobs.tank_merge import tank_incremental_merge
from forecourt.quality.audits import audit_width
from forecourt.quality.gate import Thresholds, failed_checks, quality_gate
from forecourt.sources.catalog import STATION_REGISTRY
from forecourt.storage.lake import Lake
from forecourt.streaming.tanks import stream_latest_tanks
from tests.comparing import assert_matches_statement
from tests.made_up import (
    cnpj,
    distributor,
    product,
    state,
    station,
    tank,
    write_rows,
    write_sources,
)

VALID_TABLES = {
    "station_registry": [station(1)],
    "station_products": [product(1, latitude="-23,5", longitude="-46.6")],
    "distributor_registry": [distributor(900)],
    "tank_snapshots": [tank("A", "2024-01-01", "10")],
    "population_sheet": [state("São Paulo", "1000")],
}
INVALID_TABLES = {
    "station_registry": [
        station(1),
        station(1, data_publicacao="01/01/2001"),
        station(2, cnpj="none"),
        station(3, uf="XX"),
        station(4, uf="RJ", cep="123456789"),
        station(5, codigo_isimp="6"),
        station(6),
        station(7, codigo_isimp=None),
    ],
    "station_products": [
        *VALID_TABLES["station_products"],
        product(6),
        product(8, cnpj="none"),
        product(1, uf="XX"),
    ],
    "distributor_registry": [
        distributor(900),
        distributor(900, situacao="autorizada "),
        distributor(900, situacao="CANCELADA", data_publicacao="01/01/2001"),
        distributor(901, situacao=None),
    ],
    "tank_snapshots": [
        tank("A", "2024-01-01", "10"),
        tank("A", "2024-02-01", "10"),
        tank("A", "15/03/2024", "99"),
        tank("A", "never", "10", cnpj=None),
        tank(None, "2024-01-01", "2.345", segmento="REFINARIA"),
    ],
    "population_sheet": VALID_TABLES["population_sheet"],
}


@pytest.fixture(scope="module")
def sound(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("sound"), **VALID_TABLES)


@pytest.fixture(scope="module")
def flawed(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("flawed"), **INVALID_TABLES)


@pytest.fixture(scope="module")
def flawed_lake(spark, flawed, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    assert main(["refresh", flawed, lake.root]) == 0
    return lake


def test_missing_source_fails_before_any_write(spark, tmp_path):
    write_rows(tmp_path / "station_registry.parquet", STATION_REGISTRY, [station(1)])
    with pytest.raises(MissingInputError, match="tank_snapshots"):
        extract.run_extract(spark, str(tmp_path), str(tmp_path / "lake"))
    assert not (tmp_path / "lake").exists()


def test_cli_runs_layers_independently(spark, sound, tmp_path):
    assert main(["extract", sound, str(tmp_path)]) == 0
    assert sorted(path.name for path in tmp_path.iterdir()) == ["interim", "reference"]
    assert main(["transform", str(tmp_path)]) == 0
    assert len(list(tmp_path.glob("processed/*/_SUCCESS"))) == 5


def test_extract_rejects_unsupported_mode(spark, sound):
    with pytest.raises(SettingsError, match="'download' is not supported"):
        extract.extract_stations(spark, sound, mode="download")


def test_extract_parses_snapshots_with_additional_date_formats(spark, flawed):
    tanks_df = extract.extract_tanks(
        spark, flawed, date_formats=["yyyy-MM-dd", "d/M/yyyy"]
    ).filter("tag = 'A'")
    assert [(row.data, row.tancagem_m3) for row in tanks_df.collect()] == [
        (date(2024, 3, 15), 99)
    ]


def test_verify_ids_drops_invalid_rows_except_in_product_sheet(
    spark, sources, tmp_path
):
    invalid_id = {"cnpj": cnpj(2)[:-1] + str((int(cnpj(2)[-1]) + 1) % 10)}
    folder = sources(
        **{
            name: [*rows, *(row | invalid_id for row in rows)]
            for name, rows in VALID_TABLES.items()
        }
    )
    assert main(["extract", folder, str(tmp_path), "--verify-ids"]) == 0
    ids = [
        {row.cnpj for row in Lake(spark, str(tmp_path)).read(table).collect()}
        for table in schema.EXTRACTED_TABLES[:4]
    ]
    assert ids == [{cnpj(1)}, {cnpj(900)}, {cnpj(900)}, {cnpj(1), None}]
    assert extract.extract_stations(spark, folder).count() == 2


def test_cli_filters_map_points(spark, flawed_lake, capsys):
    for filters, shown in [
        ([], True),
        (["--state", "RJ"], False),
        (["--supplier", "X", "--supplier", "AURORA"], True),
    ]:
        assert main(["run", "map_points_filtered", flawed_lake.root, *filters]) == 0
        assert ("Vila Alta" in capsys.readouterr().out) == shown


def test_warehouse_files_match_declared_schema(spark, flawed_lake):
    for table in schema.WAREHOUSE_TABLES:
        stored_df = spark.read.parquet(flawed_lake.path(f"warehouse/{table.name}-*"))
        assert stored_df.dtypes == [(field.name, field.type) for field in table.fields]


@pytest.mark.parametrize("report", [kpis, audit_width])
def test_reports_return_same_results_from_lake_and_sources(
    spark, flawed, flawed_lake, report
):
    assert_matches_statement(report(spark, flawed_lake.root), flawed, report.__name__)


def test_cli_output_and_exit_codes(spark, flawed_lake, tmp_path, capsys):
    assert (
        main(
            [
                "sql",
                flawed_lake.root,
                "SELECT codigo_isimp FROM dim_postos",
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("1",)]
    assert main(["run", "top_brands", flawed_lake.root]) == main(["list"]) == 0
    assert {"AURORA", "capacity_bridge"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )
    assert (
        main(["run", "no_such_report", flawed_lake.root])
        == main(["load", flawed_lake.root, "--strict"])
        == 1
    )
    assert "4 in dim_postos" in capsys.readouterr().err


def test_quality_gate_applies_thresholds_and_blocks_load(spark, sound, tmp_path):
    assert failed_checks(quality_gate(spark, sound, Thresholds(states=1))) == []
    with pytest.raises(QualityGateError, match="states is 1.0, needs 27.0"):
        LakeRefresh(spark, sound, str(tmp_path), gate=Thresholds()).run()
    assert not (tmp_path / "warehouse").exists()


def test_quarantine_preserves_all_raw_columns(spark, flawed, tmp_path):
    rejected_rows(spark, flawed, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/postos"))
    assert quarantined_df.columns == [*STATION_REGISTRY.columns, "reason"]
    assert {(row.codigo_isimp, row.reason) for row in quarantined_df.collect()} == {
        ("2", "cnpj"),
        ("3", "uf"),
    }
