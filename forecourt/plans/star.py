"""Build dimension and fact tables from cleaned entities.

Numeric values are not rounded here; `Table.conform` applies the declared columns and types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import exact_mean, exact_sum
from forecourt.functions.identifiers import region_of
from forecourt.functions.text import is_one_of
from forecourt.operators.best_row import top_n_per_key, latest_per_key
from forecourt.operators.lookup import lookup
from forecourt.vocabulary import ACTIVE_STATUSES, DISTRIBUTION_SEGMENTS, NOT_REPORTED

# Product sheet columns used to enrich the station registry.
SHEET_FIELDS = (
    "vinculacao_distribuidor",
    "vinculacao_distribuidor_norm",
    "latitude",
    "longitude",
    "status_pmqc",
)


def is_active(status: str) -> Column:
    """Return whether a normalized licence status allows a distributor to operate."""
    return is_one_of(status, ACTIVE_STATUSES)


def first_sheet_rows(products: DataFrame) -> DataFrame:
    """Return the first product sheet row per station code, used as the source of station-level attributes."""
    return top_n_per_key(products, ["codigo_isimp"], ["linha"])


def with_sheet_fields(stations: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Enrich stations with attributes from `first_sheet_rows`; unmatched stations get nulls."""
    return lookup(
        stations, first_rows.select("codigo_isimp", *SHEET_FIELDS), ["codigo_isimp"]
    )


def build_station_dimension(stations: DataFrame, products: DataFrame) -> DataFrame:
    """Return every station with the coordinates, supplier and quality status from its first product row."""
    return with_sheet_fields(stations, first_sheet_rows(products))


def build_distributor_dimension(distributors: DataFrame) -> DataFrame:
    """Return the latest status record per distributor branch, with its region and active flag."""
    enriched_df = distributors.withColumns(
        {"is_ativa": is_active("situacao"), "regiao": region_of("uf")}
    )
    return latest_per_key(
        enriched_df.select(*schema.DIM_DISTRIBUTORS.columns),
        ["cnpj"],
        "data_publicacao",
    )


def classify_tanks(tanks: DataFrame) -> DataFrame:
    """Fill null product groups with a default and flag tanks in a distribution segment."""
    return tanks.withColumns(
        {
            "grupo_produtos": F.coalesce("grupo_produtos", F.lit(NOT_REPORTED)),
            "is_distribuicao": is_one_of("segmento", DISTRIBUTION_SEGMENTS),
        }
    )


def aggregate_company_capacity(tanks: DataFrame) -> DataFrame:
    """Aggregate tank capacity by company, segment and product group.

    Name, state and municipality each come from the most recently listed tank with a non-null value.
    """
    sort_key = "struct(-unix_date(data), isnull(cod_instalacao), cod_instalacao, isnull(tag), tag)"
    latest_attributes = [
        F.expr(
            f"min_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in ("nome_empresarial", "uf", "municipio")
    ]
    return (
        classify_tanks(tanks)
        .groupBy("cnpj", "segmento", "grupo_produtos", "is_distribuicao")
        .agg(
            *latest_attributes,
            F.count("tag").alias("qtd_tanques"),
            exact_sum("tancagem_m3").alias("tancagem_total_m3"),
            exact_mean("tancagem_m3").alias("tancagem_media_m3"),
            F.max("data").alias("data_referencia"),
        )
    )


def aggregate_station_products(products: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum capacity and nozzles by station code and product, keeping only codes present in the registry."""
    totals = products.groupBy("codigo_isimp", "produto", "produto_norm").agg(
        exact_sum("tancagem_m3").alias("tancagem_m3"),
        exact_sum("qtde_bico").alias("qtde_bico"),
        F.count("*").alias("sheet_rows"),
    )
    return lookup(totals, station_codes(stations), ["codigo_isimp"], "semi")


def station_codes(stations: DataFrame) -> DataFrame:
    """Return the distinct station codes; multiple stations can share a code."""
    return stations.select("codigo_isimp").distinct()


def deduplicate_station_codes(stations: DataFrame) -> DataFrame:
    """Return the owner, supplier and state per station code, keeping the lowest CNPJ when a code is shared."""
    station_attributes = stations.select(
        "codigo_isimp", "cnpj", "vinculacao_distribuidor_norm", "uf"
    )
    return top_n_per_key(station_attributes, ["codigo_isimp"], ["cnpj"])


def find_orphan_products(products: DataFrame, stations: DataFrame) -> DataFrame:
    """Return product rows excluded from the fact table because their station code is null or unmatched."""
    return lookup(products, station_codes(stations), ["codigo_isimp"], "anti")
