"""Table schemas for the cleaned entities and the star schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum string length in the warehouse, in code points."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A reference to a parent table. Unenforced keys are audited but never cause a row to be rejected."""

    column: str
    parent: "Table"
    parent_column: str
    enforced: bool = True


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `folder` is its relative path in the data lake, as layer/entity.

    In a database, each `indexed` column gets a single-column index to support dashboard filters and joins.
    """

    name: str
    folder: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    indexed: tuple[str, ...] = ()

    @property
    def entity(self) -> str:
        """The entity name, which is the last component of `folder`."""
        return self.folder.rpartition("/")[2]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def enforced_keys(self) -> list[ForeignKey]:
        return [key for key in self.foreign_keys if key.enforced]

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the schema's columns, cast to their declared types, followed by `extra_columns`.

        Decimals are rounded half away from zero and become null on overflow.
        """
        cast_exprs = (
            (
                f.name
                if f.type == "string"
                else f"try_cast({f.name} AS {f.type}) AS {f.name}"
            )
            for f in self.fields
        )
        return df.selectExpr(*cast_exprs, *extra_columns)


def _texts(*names: str) -> tuple[Field, ...]:
    return tuple(map(Field, names))


STATIONS = Table(
    "postos",
    "interim/postos",
    (
        *_texts("codigo_isimp", "autorizacao"),
        Field("data_publicacao", "date"),
        *_texts("razao_social", "cnpj", "endereco", "complemento", "bairro", "cep"),
        *_texts("uf", "municipio", "municipio_norm", "bandeira"),
        Field("data_vinculacao", "date"),
    ),
)

DISTRIBUTORS = Table(
    "distribuidores",
    "interim/distribuidores",
    (
        *_texts(
            "codigo_agente",
            "codigo_isimp",
            "cnpj",
            "nome_reduzido",
            "nome_reduzido_norm",
            "razao_social",
        ),
        *_texts(
            "endereco", "bairro", "cep", "uf", "municipio", "municipio_norm", "situacao"
        ),
        Field("inicio_situacao", "date"),
        Field("data_publicacao", "date"),
        *_texts("tipo_ato", "tipo_autorizacao", "numero_autorizacao"),
    ),
)

TANKS = Table(
    "tancagem",
    "interim/tancagem",
    (
        Field("data", "date"),
        *_texts(
            "cnpj",
            "nome_empresarial",
            "uf",
            "municipio",
            "municipio_norm",
            "cod_instalacao",
        ),
        *_texts(
            "segmento", "detalhe_instalacao", "tag", "tipo_unidade", "grupo_produtos"
        ),
        Field("tancagem_m3", "double"),
    ),
)

PRODUCTS = Table(
    "simp_postos",
    "interim/simp_postos",
    (
        Field("linha", "bigint"),
        *_texts("codigo_isimp", "num_autorizacao"),
        Field("data_publicacao", "date"),
        *_texts("razao_social", "cnpj", "endereco", "complemento", "bairro", "cep"),
        *_texts(
            "uf",
            "municipio",
            "municipio_norm",
            "vinculacao_distribuidor",
            "vinculacao_distribuidor_norm",
        ),
        Field("data_vinculacao_distribuidor", "date"),
        *_texts("produto", "produto_norm"),
        Field("tancagem_m3", "double"),
        Field("qtde_bico", "double"),
        *_texts("delivery", "status_pmqc"),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
)

POPULATION = Table(
    "dim_populacao_uf",
    "reference/populacao_uf",
    (
        Field("uf", width=2, required=True),
        Field("nome_estado", width=60, required=True),
        Field("regiao", width=20, required=True),
        Field("populacao_estimada", "bigint", required=True),
    ),
    primary_key=("uf",),
)

DIM_DISTRIBUTORS = Table(
    "dim_distribuidores",
    "processed/dim_distribuidores",
    (
        Field("cnpj", width=14, required=True),
        Field("codigo_agente", width=20),
        Field("codigo_isimp", width=20),
        Field("nome_reduzido", width=200),
        Field("nome_reduzido_norm", width=200),
        Field("razao_social", width=400),
        Field("uf", width=2),
        Field("regiao", width=20),
        Field("municipio", width=200),
        Field("municipio_norm", width=200),
        Field("cep", width=8),
        Field("endereco", width=400),
        Field("bairro", width=200),
        Field("situacao", width=60),
        Field("is_ativa", "boolean", required=True),
        Field("inicio_situacao", "date"),
        Field("data_publicacao", "date"),
        Field("tipo_autorizacao", width=100),
        Field("numero_autorizacao", width=60),
    ),
    primary_key=("cnpj",),
    foreign_keys=(ForeignKey("uf", POPULATION, "uf"),),
    indexed=("nome_reduzido_norm", "is_ativa", "uf"),
)

DIM_STATIONS = Table(
    "dim_postos",
    "processed/dim_postos",
    (
        Field("codigo_isimp", width=20, required=True),
        Field("cnpj", width=14),
        Field("razao_social", width=400),
        Field("bandeira", width=200),
        Field("vinculacao_distribuidor", width=200),
        Field("vinculacao_distribuidor_norm", width=200),
        Field("uf", width=2),
        Field("municipio", width=200),
        Field("municipio_norm", width=200),
        Field("cep", width=8),
        Field("endereco", width=400),
        Field("complemento", width=200),
        Field("bairro", width=200),
        Field("latitude", "decimal(10,6)"),
        Field("longitude", "decimal(10,6)"),
        Field("status_pmqc", width=50),
        Field("data_publicacao", "date"),
        Field("data_vinculacao", "date"),
    ),
    primary_key=("codigo_isimp",),
    foreign_keys=(
        ForeignKey("uf", POPULATION, "uf"),
        # Not enforced: unbranded stations list a supplier that is not a distributor.
        ForeignKey(
            "vinculacao_distribuidor_norm",
            DIM_DISTRIBUTORS,
            "nome_reduzido_norm",
            enforced=False,
        ),
    ),
    indexed=(
        "cnpj",
        "uf",
        "bandeira",
        "vinculacao_distribuidor_norm",
        "municipio_norm",
    ),
)

TANK_KEY = ("cnpj", "cod_instalacao", "tag")
# TANK_KEY reordered for window sorts. Spark compares an 8-byte prefix first, and the site code is the most selective.
TANK_SORT_KEY = ("cod_instalacao", "tag", "cnpj")

TANK_FACT = Table(
    "fct_tancagem_tanques",
    "processed/fct_tancagem_tanques",
    (
        Field("cnpj", width=14, required=True),
        Field("cod_instalacao", width=20, required=True),
        Field("tag", width=100, required=True),
        Field("data", "date", required=True),
        Field("nome_empresarial", width=400),
        Field("uf", width=2),
        Field("municipio", width=200),
        Field("municipio_norm", width=200),
        Field("segmento", width=100),
        Field("detalhe_instalacao", width=60),
        Field("tipo_unidade", width=50),
        Field("grupo_produtos", width=100, required=True),
        Field("tancagem_m3", "decimal(14,2)"),
        Field("is_distribuicao", "boolean", required=True),
    ),
    primary_key=TANK_KEY,
    foreign_keys=(
        ForeignKey("uf", POPULATION, "uf"),
        # Not enforced: refineries, terminals and mills own tanks but are not distributors.
        ForeignKey("cnpj", DIM_DISTRIBUTORS, "cnpj", enforced=False),
    ),
    indexed=("cnpj", "segmento", "uf", "is_distribuicao"),
)

TANK_AGG = Table(
    "fct_tancagem_agregada",
    "processed/fct_tancagem_agregada",
    (
        Field("cnpj", width=14, required=True),
        Field("segmento", width=100, required=True),
        Field("grupo_produtos", width=100, required=True),
        Field("nome_empresarial", width=400),
        Field("uf", width=2),
        Field("municipio", width=200),
        Field("is_distribuicao", "boolean", required=True),
        Field("qtd_tanques", "int", required=True),
        Field("tancagem_total_m3", "decimal(16,2)"),
        Field("tancagem_media_m3", "decimal(14,2)"),
        Field("data_referencia", "date"),
    ),
    primary_key=("cnpj", "segmento", "grupo_produtos"),
    foreign_keys=(ForeignKey("cnpj", DIM_DISTRIBUTORS, "cnpj", enforced=False),),
    indexed=("cnpj", "uf", "is_distribuicao"),
)

PRODUCT_FACT = Table(
    "fct_simp_postos",
    "processed/fct_simp_postos",
    (
        Field("codigo_isimp", width=20, required=True),
        Field("produto", width=200, required=True),
        Field("produto_norm", width=200),
        Field("tancagem_m3", "decimal(12,2)"),
        Field("qtde_bico", "decimal(8,0)"),
    ),
    primary_key=("codigo_isimp", "produto"),
    foreign_keys=(ForeignKey("codigo_isimp", DIM_STATIONS, "codigo_isimp"),),
    indexed=("produto_norm",),
)

TANK_HISTORY = Table(
    "fct_tancagem_historico",
    "history/fct_tancagem_historico",
    (Field("snapshot_month", "date", required=True), *TANK_FACT.fields),
)

SALES_FACT = Table(
    "fct_vendas_postos",
    "processed/fct_vendas_postos",
    (
        *_texts("codigo_isimp", "produto_norm"),
        Field("sales_month", "date"),
        *_texts("cnpj", "uf", "regiao", "vinculacao_distribuidor_norm"),
        Field("volume_m3", "decimal(14,3)"),
        Field("data_declaracao", "date"),
        Field("versions", "bigint"),
    ),
    primary_key=("codigo_isimp", "produto_norm", "sales_month"),
)

EXTRACTED_TABLES = (STATIONS, DISTRIBUTORS, TANKS, PRODUCTS, POPULATION)
TRANSFORMED_TABLES = (DIM_STATIONS, DIM_DISTRIBUTORS, TANK_FACT, TANK_AGG, PRODUCT_FACT)

# The star schema in load order; each table depends only on tables in earlier stages.
LOAD_STAGES = (
    (POPULATION,),
    (DIM_DISTRIBUTORS, DIM_STATIONS),
    (TANK_FACT, TANK_AGG, PRODUCT_FACT),
)
WAREHOUSE_TABLES = tuple(table for stage in LOAD_STAGES for table in stage)

# The column summed as a control total when reconciling each table's load.
PRIMARY_MEASURES = {
    POPULATION: "populacao_estimada",
    TANK_FACT: "tancagem_m3",
    TANK_AGG: "tancagem_total_m3",
    PRODUCT_FACT: "tancagem_m3",
}
