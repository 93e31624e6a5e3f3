"""Raw table schemas and file layouts for each source."""

from dataclasses import dataclass

CSV = ".csv"
XLSX = ".xlsx"
UTF_8 = "UTF-8"
WINDOWS_1252 = "Windows-1252"


@dataclass(frozen=True)
class FileLayout:
    """The format of a source's CSV files.

    `headers` lists the header name for each source column; if omitted, columns are mapped by position.
    `report_lines` is the number of preamble lines before the header. Every header is required unless
    `columns_optional` is set. Positional layouts may also be delivered as Excel workbooks.
    """

    folder: str
    separator: str
    headers: tuple[str, ...] | None = None
    encoding: str = UTF_8
    report_lines: int = 0
    has_header: bool = True
    columns_optional: bool = False
    suffixes: tuple[str, ...] = (CSV,)


@dataclass(frozen=True)
class Source:
    """A raw table with string `columns` and an optional lineage column, `origin`, given as (name, type)."""

    name: str
    columns: tuple[str, ...]
    layout: FileLayout | None = None
    origin: tuple[str, str] | None = None

    @property
    def ddl(self) -> str:
        fields = [f"{name} string" for name in self.columns]
        return ", ".join([*fields, " ".join(self.origin)] if self.origin else fields)


SHEET_ROW = ("linha", "bigint")
SOURCE_FILE = ("arquivo", "string")
RECEIVED_AT = ("recebido_em", "timestamp_ntz")

# Mappings from header names in the published files to raw column names.
_STATION_HEADERS = {
    "CODIGOISIMP": "codigo_isimp",
    "AUTORIZACAO": "autorizacao",
    "DATAPUBLICACAO": "data_publicacao",
    "RAZAOSOCIAL": "razao_social",
    "CNPJ": "cnpj",
    "ENDERECO": "endereco",
    "COMPLEMENTO": "complemento",
    "BAIRRO": "bairro",
    "CEP": "cep",
    "UF": "uf",
    "MUNICIPIO": "municipio",
    "BANDEIRA": "bandeira",
    "DATAVINCULACAO": "data_vinculacao",
}
_DISTRIBUTOR_HEADERS = {
    "Código Agente": "codigo_agente",
    "Código Agente i-SIMP": "codigo_isimp",
    "CNPJ": "cnpj",
    "Nome Reduzido": "nome_reduzido",
    "Razão Social": "razao_social",
    "Endereço da Matriz": "endereco",
    "Bairro": "bairro",
    "CEP": "cep",
    "UF": "uf",
    "Municipio": "municipio",
    "Situação": "situacao",
    "Início da Situação": "inicio_situacao",
    "Data Publicação": "data_publicacao",
    "Tipo de Ato": "tipo_ato",
    "Tipo de Autorização": "tipo_autorizacao",
    "Número da Autorização": "numero_autorizacao",
}
_TANK_HEADERS = {
    "Data": "data_ref",
    "Cnpj": "cnpj",
    "NomeEmpresarial": "nome_empresarial",
    "Uf": "uf",
    "Municipio": "municipio",
    "CodInstalacao": "cod_instalacao",
    "Segmento": "segmento",
    "DetalheInstalacao": "detalhe_instalacao",
    "Tag": "tag",
    "TipoDaUnidade": "tipo_unidade",
    "GrupoDeProdutos": "grupo_produtos",
    "TancagemM3": "tancagem_m3",
}

STATION_REGISTRY = Source(
    "station_registry",
    tuple(_STATION_HEADERS.values()),
    FileLayout("postos", ";", tuple(_STATION_HEADERS)),
)

STATION_UPDATES = Source(
    "station_updates", STATION_REGISTRY.columns, origin=RECEIVED_AT
)

DISTRIBUTOR_REGISTRY = Source(
    "distributor_registry",
    tuple(_DISTRIBUTOR_HEADERS.values()),
    FileLayout(
        "distribuidores",
        ";",
        tuple(_DISTRIBUTOR_HEADERS),
        encoding=WINDOWS_1252,
        report_lines=4,
    ),
)

TANK_SNAPSHOTS = Source(
    "tank_snapshots",
    tuple(_TANK_HEADERS.values()),
    FileLayout("tancagem", ",", tuple(_TANK_HEADERS), columns_optional=True),
    SOURCE_FILE,
)

STATION_PRODUCTS = Source(
    "station_products",
    (
        "num_autorizacao",
        "data_publicacao",
        "codigo_isimp",
        "razao_social",
        "cnpj",
        "endereco",
        "complemento",
        "bairro",
        "cep",
        "uf",
        "municipio",
        "vinculacao_distribuidor",
        "data_vinculacao_distribuidor",
        "produto",
        "tancagem_m3",
        "qtde_bico",
        "latitude_dms",
        "longitude_dms",
        "delivery",
        "data_delivery",
        "num_despacho_delivery",
        "status_pmqc",
        "latitude",
        "longitude",
        "sistema_coordenadas",
        "data_obtencao",
        "origem",
    ),
    FileLayout("simp", ",", suffixes=(CSV, XLSX)),
    SHEET_ROW,
)

# The title and header rows are read as data; cleaning drops them along with the other non-state rows.
POPULATION_SHEET = Source(
    "population_sheet",
    ("nome_estado", "populacao_estimada", "nota"),
    FileLayout("populacao", ",", has_header=False, suffixes=(CSV, XLSX)),
    SHEET_ROW,
)

STATION_SALES = Source(
    "station_sales",
    ("codigo_isimp", "produto", "data_ref", "volume_m3", "data_declaracao"),
)

REGISTRIES = (STATION_REGISTRY, DISTRIBUTOR_REGISTRY, TANK_SNAPSHOTS, STATION_PRODUCTS)
