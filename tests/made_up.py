"""Raw test data builders. All companies, IDs, locations, values and data quality issues are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources import catalog
from forecourt.sources.catalog import Source

SOURCES = (
    *catalog.REGISTRIES,
    catalog.STATION_UPDATES,
    catalog.STATION_SALES,
    catalog.POPULATION_SHEET,
)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Boundary values for each column's type, randomly injected into the edge-case tables.
BOUNDARY_VALUES = {
    "data_publicacao": ["01/01/0001", "10/10/1582", "31/12/9999"],
    "data_vinculacao": ["01/01/0001", "31/12/9999"],
    "data_ref": ["0001-01-01", "1582-10-10"],
    "tancagem_m3": [
        "999999999999.995",
        "-999999999999.99",
        "0.005",
        "0.004999",
        "1e-12",
        "1e20",
        "-1e20",
    ],
    "qtde_bico": ["0.5", "-0.5", "99999999.5"],
    "latitude": ["90", "-90", "89.9999995", "9999.9999995", "-0.0000005"],
    "longitude": ["180", "-180", "179.999999"],
    "tag": ["${x}", "a'b", "\\", "\x00", " "],
    "bandeira": ["\U0001f6e2", "\uffff"],
    "arquivo": ["/x.csv", "", "2024"],
}


def write_rows(path: Path, source: Source, rows: list[dict]) -> None:
    """Write source rows to one Parquet file. Missing columns are null; spreadsheet rows are numbered in order."""
    fields = [(name, pa.string()) for name in source.columns]
    if source.origin:
        fields.append((source.origin[0], ARROW_TYPES[source.origin[1]]))
    numbered_rows = [{"linha": 3 * i + 1, **row} for i, row in enumerate(rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, pa.schema(fields)), path)


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are written empty."""
    for source in SOURCES:
        write_rows(
            source_dir / f"{source.name}.parquet", source, tables.get(source.name, [])
        )
    return str(source_dir)


def cnpj(root: int, branch: int = 1) -> str:
    """Build a CNPJ (company ID) with valid check digits."""
    digits = f"{root:08d}{branch:04d}"
    for _ in range(2):
        remainder = (
            sum(int(digit) * (2 + i % 8) for i, digit in enumerate(reversed(digits)))
            % 11
        )
        digits += str(0 if remainder < 2 else 11 - remainder)
    return digits


def station(number: int, **changes) -> dict:
    row = {
        "codigo_isimp": str(number),
        "cnpj": cnpj(number),
        "data_publicacao": "01/02/2020",
    }
    return {
        **row,
        "uf": "SP",
        "municipio": "Vila Alta",
        "bandeira": "AURORA",
        **changes,
    }


def product(number: int, **changes) -> dict:
    row = {
        "produto": "GASOLINA",
        "tancagem_m3": "10",
        "qtde_bico": "2",
        "vinculacao_distribuidor": "AURORA",
    }
    return {**station(number), **row, **changes}


def distributor(number: int, **changes) -> dict:
    row = {
        "nome_reduzido": "Aurora",
        "situacao": "AUTORIZADA",
        "inicio_situacao": "01/01/2010",
    }
    return {**station(number), **row, **changes}


def tank(tag: str | None, day: str, capacity_m3: str | None, **changes) -> dict:
    row = {
        "cnpj": cnpj(900),
        "cod_instalacao": "7",
        "uf": "SP",
        "municipio": "Vila Alta",
        "segmento": "Terminal",
    }
    return {
        **row,
        "tag": tag,
        "data_ref": day,
        "tancagem_m3": capacity_m3,
        "arquivo": f"{day[:4]}/{day[5:7]}.csv",
        **changes,
    }


def sale(number: int, day: str, volume_m3: str | None, **changes) -> dict:
    row = {
        "codigo_isimp": str(number),
        "produto": "GASOLINA",
        "data_ref": day,
        "volume_m3": volume_m3,
    }
    return {**row, "data_declaracao": "01/02/2025", **changes}


def state(name: str, population: str) -> dict:
    return {"nome_estado": name, "populacao_estimada": population}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables from low-cardinality values to produce frequent duplicate keys and ties."""
    rng = random.Random(seed)

    def pick(
        common_values: list, *edge_cases: str | None, rate: float = 0.12
    ) -> str | None:
        return rng.choice(
            [*edge_cases, None, "N/A", ""] if rng.random() < rate else common_values
        )

    def make_company(num_companies: int) -> dict:
        number = rng.randrange(num_companies)
        valid_cnpj = cnpj(number // 3 + 1, number % 3 + 1)
        municipalities = [
            "São Bento",
            "SAO BENTO",
            "Sa\u0303o Bento\xa0",
            "Olho d’Água",
            "Straße",
            "Æsir – 1º",
        ]
        return {
            "cnpj": pick(
                [valid_cnpj],
                valid_cnpj.lstrip("0"),
                f"{valid_cnpj[:8]}/{valid_cnpj[8:]}",
                "4.35e+13",
                "7" * 14,
                "0" + valid_cnpj,
            ),
            "codigo_isimp": pick(
                [str(100 + number)], f" {100 + number}\t", "100", "101", " ", "9" * 21
            ),
            "uf": pick(["SP", "SP", "SP", "RJ", "AP", "AC"], " sp ", "XX", " "),
            "municipio": pick(municipalities, "\t", "M" * 201),
            "bairro": pick(["Centro", "CENTRO ", "Alto"]),
            "cep": pick(["01310100", "1310100"], "01310-100", "-", "123456789"),
            "endereco": pick(
                [f"RUA UM, {number}", f"Av. Dois {number}"], "RUA UM, S/N", "E" * 401
            ),
            "razao_social": pick(
                ["ALFA LTDA", "Alfa Ltda", "ÁGUIA S/A", "\U0001f6e2" * 300]
            ),
            "data_publicacao": pick_date(),
        }

    def pick_date() -> str | None:
        dates = ["01/02/2020", "1/2/2020", "15/06/2015", "29/02/2024", "31/12/2009"]
        return pick(
            dates,
            "31/02/2020",
            "2020-02-01",
            "01/02/20",
            "01/02/2020 10:00",
            "01/02/2020\n",
            "01/01/0000",
        )

    def pick_brand() -> str | None:
        brands = [
            "VELTRÔNIA",
            "VELTRÔNIA",
            "Veltronia ",
            "QUARAVEL",
            "QUARAVEL",
            "QUARAVAL",
        ]
        return pick(brands, "Não informado", " ", "AB")

    def pick_supplier() -> str | None:
        return pick(
            [pick_brand()],
            "BANDEIRA BRANCA",
            "BANDEIRA BRANCA",
            "QAURAVEL",
            "VELTRONIA X",
            "B",
            rate=0.3,
        )

    def pick_volume() -> str | None:
        volumes = ["10", "12.5", "12.51", "2.345", "1.005", "0", "30", "1250", "50000"]
        return pick(
            volumes,
            "-2.345",
            " 1e2 ",
            ".5",
            "5.",
            "1,5",
            "inf",
            "1e999",
            "1.0d",
            "-0.0",
            "5e14",
            rate=0.2,
        )

    def pick_coordinate(centre: float) -> str | None:
        coord = (
            centre + rng.randrange(6) * 0.0017 + rng.choice([0, 0, rng.random() / 50])
        )
        return pick(
            [f"{coord:.7f}", f"{coord:.7f}".replace(".", ",")],
            "0",
            "-46.6",
            "-23.5",
            "123456789",
            "95",
            "x",
        )

    def make_registry_row(num_companies: int) -> dict:
        return {
            **make_company(num_companies),
            "bandeira": pick_supplier(),
            "data_vinculacao": pick_date(),
            "autorizacao": pick(["A", "a"]),
        }

    def make_product_row() -> dict:
        row = {
            "vinculacao_distribuidor": pick_supplier(),
            "produto": pick(
                [
                    "GASOLINA",
                    "GASOLINA",
                    "GASOLINA ",
                    "Etanol",
                    "ETANOL",
                    "ÓLEO DIESEL",
                    "GÁS",
                ]
            ),
            "tancagem_m3": pick_volume(),
            "qtde_bico": pick(["1", "2", "2.5", "4"], "dois", "999999999"),
            "status_pmqc": pick(["CONFORME", "Não Conforme", "PENDENTE"]),
            "latitude": pick_coordinate(-23.5),
            "longitude": pick_coordinate(-46.6),
        }
        invalid_coords = rng.choice(
            [
                {"latitude": "-46.6", "longitude": "-23.5"},
                {"latitude": "0", "longitude": "-0"},
            ]
        )
        return {
            **make_company(130),
            **row,
            **(invalid_coords if rng.random() < 0.06 else {}),
        }

    def make_distributor_row() -> dict:
        statuses = [
            "AUTORIZADA",
            "Habilitada ",
            "Autorizada por decisão judicial",
            "CANCELADA",
            "REVOGADA",
        ]
        return {
            **make_company(24),
            "nome_reduzido": pick_brand(),
            "situacao": pick(statuses),
            "inicio_situacao": pick_date(),
        }

    def make_tank_row() -> dict:
        month = rng.choice(
            [
                "2024-01",
                "2024-02",
                "2024-03",
                "2024-05",
                "2024-06",
                "2024-12",
                "2025-01",
                "2025-02",
            ]
        )
        return {
            **make_company(9),
            "data_ref": pick(
                [f"{month}-01", f"{month}-01", f"{month}-17"],
                "2024-02-30",
                "2024-1-1",
                "01/01/2024",
            ),
            "nome_empresarial": pick(["ALFA", "Alfa", "BETA"]),
            "cod_instalacao": pick(["10", "12", "13"], "12 "),
            "tag": pick(["TQ-1", "TQ-2"], "TQ-1 ", "tq-1"),
            "segmento": pick(["TERMINAL", "Bases do Ramo de Aviação", "REFINARIA"]),
            "tipo_unidade": pick(["TANQUE", "Esfera"]),
            "grupo_produtos": pick(["ETANOL", "Petróleo", "Não informado"]),
            "tancagem_m3": pick_volume(),
            "arquivo": rng.choice(
                [f"{month[:4]}/{month[5:]}.csv"] * 8
                + ["2025/late/x.csv", "loose.csv", "NA"]
            ),
        }

    def make_update_row() -> dict:
        return {
            **make_registry_row(150),
            "recebido_em": datetime(2026, 5, rng.randint(1, 3), rng.choice([0, 23])),
        }

    def make_sale_row() -> dict:
        return {
            **make_tank_row(),
            **make_product_row(),
            **make_company(40),
            "volume_m3": pick_volume(),
            "data_declaracao": pick_date(),
        }

    def generate_rows(row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        for row in rows:
            row |= {
                name: rng.choice(values)
                for name, values in BOUNDARY_VALUES.items()
                if rng.random() < 0.03
            }
        return rows + rng.sample(rows, count // 10)

    population = [
        ("Brasil", "99"),
        (" são paulo\xa0", " 4000 "),
        ("SÃO PAULO", "5"),
        ("Rio de Janeiro", "0"),
    ]
    population += [
        ("Amapá", "307455(2)"),
        ("Acre", "9" * 20),
        ("Acre", "1.000"),
        ("ACRE", "160000"),
        (None, None),
    ]
    return {
        "station_registry": generate_rows(lambda: make_registry_row(120), 260),
        "station_updates": generate_rows(make_update_row, 120),
        "station_products": generate_rows(make_product_row, 500),
        "distributor_registry": generate_rows(make_distributor_row, 90),
        "tank_snapshots": generate_rows(make_tank_row, 900),
        "population_sheet": [state(*row) for row in population],
        "station_sales": generate_rows(make_sale_row, 900),
    }
