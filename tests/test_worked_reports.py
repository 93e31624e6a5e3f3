"""Check each report against hand-calculated results for a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from forecourt.dashboard.market import distributor_table, top_distributors
from forecourt.entry_points import discover_entry_points
from tests.brute_force import distance_km
from tests.comparing import assert_same_values
from tests.made_up import (
    cnpj,
    distributor,
    product,
    state,
    station,
    tank,
    write_sources,
)

LATE_ON_THE_1ST = datetime(2026, 5, 1, 23, 59, 59)
EARLY_ON_THE_2ND = datetime(2026, 5, 2)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
DECEMBER = date(2024, 12, 1)
NEXT_JANUARY = date(2025, 1, 1)
ALFA, BETA = cnpj(900), cnpj(901)
TANKS = "fct_tancagem_tanques"
COMPANIES = "fct_tancagem_agregada"
PRODUCTS = "fct_simp_postos"
ALFA_ETHANOL = {"nome_empresarial": "ALFA", "grupo_produtos": "Etanol"}
BETA_COMPANY = {"nome_empresarial": "BETA", "cnpj": BETA}

SOURCE_TABLES = {
    "population_sheet": [state("São Paulo", "400000"), state("Rio de Janeiro", "0")],
    # Stations 1 and 5 share a code, 6 has a null code, 7 has a null state, and the state of 8 has no population row.
    "station_registry": [
        station(1, bairro="Centro"),
        station(2, municipio=" VILA ALTA", bandeira="Brisa"),
        station(3, bandeira=None),
        station(4, municipio="VILA ALTA", bairro="CENTRO"),
        station(5, codigo_isimp="1", municipio="Outra", bandeira="ZETA"),
        station(6, codigo_isimp=None, uf="RJ", municipio="VILA ALTA", cep="123456789"),
        station(7, uf=None),
        station(8, uf="MG", cep="12345678"),
        station(1, data_publicacao="01/01/2001"),
        station(20, cnpj="x", data_publicacao="31/02/2020"),
        station(21, uf="XX", data_publicacao="2020"),
    ],
    # Station 2 lies just across a grid cell boundary, 3 has its coordinates swapped, and 9 is not in the registry.
    "station_products": [
        product(1, latitude="-10", longitude="-40"),
        product(
            1, latitude="-10,0", longitude="-40", produto="ETANOL", tancagem_m3="5.005"
        ),
        product(
            2, latitude="-10.000001", longitude="-40", vinculacao_distribuidor="Brisa"
        ),
        product(3, latitude="-40", longitude="-10", produto="ETANOL", tancagem_m3="1,5")
        | {"vinculacao_distribuidor": "Não informado"},
        product(4, vinculacao_distribuidor=None, produto=None),
        product(4, vinculacao_distribuidor=None, produto=None, latitude="-10"),
        product(
            8,
            latitude="0",
            longitude="0",
            vinculacao_distribuidor="BRISA",
            produto="Etanol",
        ),
        product(9),
        product(9, cnpj="x", uf="RJ", municipio="Víla Alta", produto="Gasolina"),
        product(6, codigo_isimp=None, produto=None),
        product(1, uf="XX"),
    ],
    "distributor_registry": [
        *[distributor(900)] * 2,
        distributor(
            1, cnpj=cnpj(1, 2), nome_reduzido="AURORA ", situacao="CANCELADA", uf="MG"
        ),
        distributor(902, nome_reduzido=None, situacao="Habilitada", uf=None),
    ],
    # Tank A's February snapshot is corrected a year later with a different state; tank C overflows the column precision.
    "tank_snapshots": [
        tank("A", "2024-01-01", "100", **ALFA_ETHANOL),
        tank("A", "2024-02-01", "150", **ALFA_ETHANOL),
        tank("A", "2025-01-01", "1250", **ALFA_ETHANOL),
        tank("A", "2024-02-20", "200", **ALFA_ETHANOL, uf="RJ", arquivo="2025/02.csv"),
        tank("A", "never", "1", arquivo="2025/02.csv"),
        tank(None, "2024-12-31", None, nome_empresarial="ALFA"),
        tank(
            "B",
            "2024-02-01",
            "1250",
            **BETA_COMPANY,
            cod_instalacao="8",
            uf="RJ",
            grupo_produtos="Diesel",
        ),
        tank(
            "C",
            "2025-01-01",
            "1e14",
            **BETA_COMPANY,
            cod_instalacao=None,
            uf=None,
            segmento=None,
            grupo_produtos="Gás",
        ),
    ],
    "station_updates": [
        *[station(1, bandeira="Brisa", bairro="Centro", recebido_em=LATE_ON_THE_1ST)]
        * 2,
        station(
            2,
            municipio="VILA ALTA",
            data_publicacao="02/02/2020",
            recebido_em=EARLY_ON_THE_2ND,
        ),
        station(3, data_publicacao="01/01/2001", recebido_em=EARLY_ON_THE_2ND),
        station(
            4,
            municipio="VILA ALTA",
            bairro="CENTRO",
            bandeira=None,
            recebido_em=EARLY_ON_THE_2ND,
        ),
        station(10, recebido_em=EARLY_ON_THE_2ND),
        station(11, uf="XX", recebido_em=EARLY_ON_THE_2ND),
    ],
}

# Filter condition and columns for the larger reports, where only the relevant subset is checked.
REPORT_SELECTIONS = {
    "audit_not_null": ("null_rows > 0", "*"),
    "company_groups": ("int(cnpj_root) IN (1, 7, 900, 901)", "*"),
    "field_parse_report": ("unreadable > 0 OR column_name = 'latitude'", "*"),
    "map_grid": ("cells_per_degree = 10", "*"),
    "station_upsert": (
        "outcome != 'kept' OR bandeira IS NULL",
        "cnpj",
        "bandeira",
        "recebido_em",
        "outcome",
    ),
}

EXPECTED = {
    "audit_pk": [
        ("dim_postos", "1", None, None, 2, False),
        ("dim_postos", None, None, None, 1, True),
        (TANKS, ALFA, "7", None, 1, True),
        (TANKS, BETA, None, "C", 1, True),
        (COMPANIES, BETA, None, "GAS", 1, True),
        (PRODUCTS, "4", None, None, 1, True),
    ],
    "audit_fk": [
        ("dim_distribuidores", "uf", True, 2, 1, 1),
        ("dim_postos", "uf", True, 7, 1, 1),
        ("dim_postos", "vinculacao_distribuidor_norm", False, 5, 3, 2),
        (TANKS, "uf", True, 3, 0, 0),
        (TANKS, "cnpj", False, 4, 2, 1),
        (COMPANIES, "cnpj", False, 4, 2, 1),
        (PRODUCTS, "codigo_isimp", True, 6, 0, 0),
    ],
    "audit_not_null": [
        ("dim_postos", "codigo_isimp", 8, 1),
        (TANKS, "cod_instalacao", 4, 1),
        (TANKS, "tag", 4, 1),
        (COMPANIES, "segmento", 4, 1),
        (PRODUCTS, "produto", 6, 1),
    ],
    "audit_width": [
        ("dim_postos", "cep", "length", 1, 9),
        (TANKS, "tancagem_m3", "precision", 1, None),
        (COMPANIES, "tancagem_total_m3", "precision", 1, None),
        (COMPANIES, "tancagem_media_m3", "precision", 1, None),
    ],
    "kpis": [(8, 2, 2500, 5, "8", "0.0 M m³", "5 (62%)")],
    "density_per_capita": [
        ("SP", "Sudeste", "São Paulo", 5, 400_000, 1.3, 1, 1),
        ("RJ", "Sudeste", "Rio de Janeiro", 1, 0, None, 2, 2),
    ],
    "map_coverage": [
        ("SP", 5, 4, 80, -17.50000025, -32.5),
        ("RJ", 1, 0, 0, -15, -51),
        ("Brasil", 8, 5, 62.5, -14.5, -51),
    ],
    "distributor_list": [("AURORA", 1), ("BRISA", 2), ("Brisa", 3)],
    "product_coverage": [
        (1, "ETANOL", 2, 5.01, 4),
        (2, "GASOLINA", 2, 20, 4),
        (3, "Etanol", 1, 10, 2),
    ],
    "top_companies": [
        (1, "ALFA", 1250, 1, "SP", "1.2 mil m³"),
        (2, "BETA", 1250, 1, "RJ", "1.2 mil m³"),
    ],
    "capacity_by_segment": [("TERMINAL", 2500, 2, 1, 1), (None, None, 1, None, 2)],
    "capacity_by_product": [
        ("DIESEL", 1250, 0.5, 1),
        ("ETANOL", 1250, 0.5, 2),
        ("GAS", None, None, 3),
    ],
    "capacity_rollup": [
        ("town", "Sudeste", "SP", "VILA ALTA", 2, 1, 1250, 1250, None),
        ("town", "Sudeste", "RJ", "VILA ALTA", 1, 1, 1250, 1250, None),
        ("town", None, None, "VILA ALTA", 1, 1, 0, 0, None),
        ("state", "Sudeste", "SP", None, 2, 1, 1250, 1250, 3.125),
        ("state", "Sudeste", "RJ", None, 1, 1, 1250, 1250, None),
        ("state", None, None, None, 1, 1, 0, 0, None),
        ("region", "Sudeste", None, None, 3, 2, 2500, 2500, None),
        ("region", None, None, None, 1, 1, 0, 0, None),
        ("country", None, None, None, 4, 2, 2500, 2500, None),
    ],
    "company_groups": [
        ("00000001", 2, 2, 1, 1, 0, 0, True),
        ("00000007", 1, 0, 1, 0, 0, 0, False),
        ("00000900", 1, 1, 0, 1, 2, 1250, True),
        ("00000901", 1, 1, 0, 0, 2, 1250, False),
    ],
    "brand_state_product_capacity": [
        ("AURORA", "SP", "GASOLINA", 1, 10, 2, 0.5),
        ("BRISA", "SP", "GASOLINA", 1, 10, 2, 0.5),
        ("AURORA", "SP", "ETANOL", 1, 5.01, 2, 1),
        ("NAO INFORMADO", "SP", "ETANOL", 1, 0, 2, 0),
        (None, "SP", None, 1, 20, 4, 1),
        ("BRISA", "MG", "ETANOL", 1, 10, 2, 1),
    ],
    "extract_quality_report": [
        ("postos", 11, 0, 1, 1, 1, 8),
        ("distribuidores", 4, 0, 0, 0, 1, 3),
        ("tancagem", 8, 1, 0, 0, 3, 4),
        ("simp_postos", 11, 0, 1, 1, 0, 10),
    ],
    "model_quality_report": [
        ("stations", 8, None),
        ("no_latitude", 3, 37.5),
        ("no_supplier", 3, 37.5),
        ("distributors", 3, None),
        ("active", 2, 200 / 3),
        ("autorizada", 1, 100 / 3),
        ("tanks", 4, None),
        ("distribution_tanks", 3, 75),
        ("capacity_m3", 2500, None),
        ("sheet_with_latitude", 6, 60),
        ("sheet_orphans", 3, 30),
        ("fact_stations", 5, None),
        ("fact_products", 2, None),
        ("states", 2, None),
        ("population", 400_000, None),
    ],
    "field_parse_report": [
        ("station_registry", "data_publicacao", 0, 9, 2, "2020"),
        ("tank_snapshots", "data_ref", 0, 7, 1, "never"),
        ("station_products", "tancagem_m3", 0, 10, 1, "1,5"),
        ("station_products", "latitude", 5, 6, 0, None),
    ],
    "snapshot_file_lineage": [
        ("2024/01.csv", 1, 1, JANUARY, JANUARY, 0, 0),
        ("2024/02.csv", 2, 2, FEBRUARY, FEBRUARY, 0, 1),
        ("2024/12.csv", 1, 1, date(2024, 12, 31), date(2024, 12, 31), 0, 1),
        ("2025/01.csv", 2, 2, NEXT_JANUARY, NEXT_JANUARY, 0, 2),
        ("2025/02.csv", 2, 1, date(2024, 2, 20), date(2024, 2, 20), 1, 0),
    ],
    "product_orphans": [
        ("9", 2, 1, 22, cnpj(9), "SP"),
        (None, 1, 0, 28, cnpj(6), "SP"),
    ],
    "brand_coverage": [
        ("AURORA", 2, 2, 1, True),
        ("BRISA", 2, 0, 0, False),
        ("NAO INFORMADO", 1, 0, 0, False),
    ],
    "town_spellings": [
        ("SP", "VILA ALTA", "Vila Alta", 2, 4, 16),
        ("SP", "OUTRA", "Outra", 1, 1, 1),
        ("RJ", "VILA ALTA", "VILA ALTA", 3, 3, 3),
        ("MG", "VILA ALTA", "Vila Alta", 1, 2, 2),
    ],
    "registry_reconciliation": [
        (cnpj(5), "cnpj", "1", cnpj(5), cnpj(1)),
        (cnpj(5), "municipio_norm", "1", "OUTRA", "VILA ALTA"),
        (cnpj(5), "brand", "1", "ZETA", "AURORA"),
        (cnpj(6), "no_sheet_row", None, None, None),
        (cnpj(7), "no_sheet_row", "7", None, None),
        (cnpj(8), "uf", "8", "MG", "SP"),
        (cnpj(8), "brand", "8", "AURORA", "BRISA"),
    ],
    "product_sheet_conflicts": [("4", "latitude", 2, 2, 1, True)],
    "station_upsert": [
        (cnpj(1), "Brisa", LATE_ON_THE_1ST, "updated"),
        (cnpj(2), "AURORA", EARLY_ON_THE_2ND, "updated"),
        (cnpj(3), None, None, "kept"),
        (cnpj(4), None, EARLY_ON_THE_2ND, "updated"),
        (cnpj(10), "AURORA", EARLY_ON_THE_2ND, "inserted"),
    ],
    "station_change_log": [
        (cnpj(1), "bandeira", "AURORA", "Brisa", LATE_ON_THE_1ST),
        (cnpj(2), "data_publicacao", "2020-02-01", "2020-02-02", EARLY_ON_THE_2ND),
        (cnpj(2), "bandeira", "Brisa", "AURORA", EARLY_ON_THE_2ND),
        (cnpj(4), "bandeira", "AURORA", None, EARLY_ON_THE_2ND),
    ],
    "brand_switches": [
        ("AURORA", "BRISA", 1, 0.2, 0),
        ("BRISA", "AURORA", 1, 1, 0),
        ("AURORA", "NAO INFORMADO", 1, 0.2, 1),
    ],
    "capacity_monthly_series": [
        (ALFA, JANUARY, "AURORA", 1, 100, None, None),
        (ALFA, FEBRUARY, "AURORA", 1, 200, 100, None),
        (ALFA, DECEMBER, "AURORA", 1, 0, None, None),
        (ALFA, NEXT_JANUARY, "AURORA", 1, 1250, 1250, 1150),
        (BETA, FEBRUARY, None, 1, 1250, None, None),
        (BETA, NEXT_JANUARY, None, 1, 0, None, None),
    ],
    "stale_tanks": [
        (ALFA, "7", None, date(2024, 12, 31), 1, None, True),
        (BETA, "8", "B", FEBRUARY, 11, 1250, False),
    ],
    "map_grid": [
        (10, -100, -400, 2, -10, -40, "AURORA"),
        (10, -101, -400, 1, -10.000001, -40, "BRISA"),
        (10, -400, -100, 1, -40, -10, None),
    ],
    "coordinate_outliers": [
        (
            cnpj(3),
            "swapped",
            -40,
            -10,
            distance_km((-40e6, -10e6), (-10_000_001, -40e6)),
        ),
        (cnpj(8), "zero", 0, 0, None),
    ],
    "fill_missing_coordinates": [
        (cnpj(4), -10, -40, "district", 1),
        *((cnpj(number), None, None, "none", 0) for number in (6, 7, 8)),
    ],
    "stream_monthly_capacity": [
        (JANUARY, "SP", "TERMINAL", 1, 100),
        (FEBRUARY, "RJ", "TERMINAL", 2, 1450),
        (DECEMBER, "SP", "TERMINAL", 1, 0),
        (NEXT_JANUARY, "SP", "TERMINAL", 1, 1250),
        (NEXT_JANUARY, None, None, 1, 0),
    ],
    "stream_station_updates": [
        (date(2026, 5, 1), "SP", 1, 0, 0, 1),
        (date(2026, 5, 2), "SP", 4, 0, 1, 1),
        (date(2026, 5, 2), None, 1, 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Yield a future for each report, running them concurrently because each leaves most cores idle."""
    source_dir = write_sources(tmp_path_factory.mktemp("country"), **SOURCE_TABLES)
    entry_points = discover_entry_points()

    def collect_report(name: str) -> list:
        condition, *columns = REPORT_SELECTIONS.get(name, ("true", "*"))
        return (
            entry_points[name](spark, source_dir)
            .filter(condition)
            .select(*columns)
            .collect()
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(collect_report, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_values(reports[name].result(), EXPECTED[name])


def test_lists_only_distributors_with_more_than_ten_stations(spark, sources):
    suppliers = ["AURORA"] * 11 + ["BRISA"] * 10 + ["CEDRO"] * 12
    branches = [
        (900, "Aurora", "SP"),
        (901, "Aurora", None),
        (902, "Brisa", "SP"),
        (903, "Cedro", "AC"),
    ]
    source_dir = sources(
        station_registry=[station(number + 1) for number in range(len(suppliers))],
        station_products=[
            product(number, vinculacao_distribuidor=name)
            for number, name in enumerate(suppliers, 1)
        ],
        distributor_registry=[
            distributor(number, nome_reduzido=name, uf=uf)
            for number, name, uf in branches
        ],
        tank_snapshots=[
            tank("A", "2024-01-01", "5"),
            tank("B", "2024-01-01", "7", segmento="REFINARIA"),
        ],
    )
    expected = [("Cedro", "Norte", 12), ("Aurora", "Sudeste", 11), ("Aurora", None, 11)]
    assert sorted(top_distributors(spark, source_dir).collect()) == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]
    assert distributor_table(spark, source_dir).collect() == [
        (*row, m3) for row, m3 in zip(expected, (0, 5, 0))
    ]
