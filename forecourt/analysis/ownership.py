"""Ownership analyses: company groups, station entity resolution across owners, and shared storage networks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import total
from forecourt.functions.identifiers import cnpj_root
from forecourt.functions.text import trimmed
from forecourt.operators.components import build_star_edges, with_component
from forecourt.operators.lookup import lookup, with_group_aggregates
from forecourt.operators.partners import count_partners
from forecourt.operators.stacking import union_all, union_with_label
from forecourt.plans.registries import Registries
from forecourt.quality.raw_values import with_cnpj_validation
from forecourt.sources import catalog
from forecourt.storage.scratch import materialize


def summarize_company_groups(
    stations: DataFrame, distributors: DataFrame, tanks: DataFrame
) -> DataFrame:
    """Aggregate each company group's assets by type and flag groups that own more than one type."""
    assets_by_type = {
        "stations": stations.select("cnpj", "uf"),
        "distributors": distributors.select("cnpj", "uf"),
        "tanks": tanks.select("cnpj", "uf", "tancagem_m3"),
    }
    return (
        union_with_label(assets_by_type, "kind")
        .groupBy(cnpj_root("cnpj").alias("cnpj_root"))
        .agg(
            F.countDistinct("cnpj").alias("branches"),
            F.countDistinct("uf").alias("states"),
            *(
                F.expr(f"count_if(kind = '{asset_type}') AS {asset_type}")
                for asset_type in assets_by_type
            ),
            total("tancagem_m3").cast("double").alias("capacity_m3"),
        )
        .withColumn(
            "integrated",
            F.expr(
                " + ".join(f"sign({asset_type})" for asset_type in assets_by_type)
                + " >= 2"
            ),
        )
    )


def resolve_physical_sites(raw_sources: Iterable[DataFrame]) -> DataFrame:
    """Map each CNPJ to a site (a connected component over shared station codes), with its CNPJ and code counts.

    Only CNPJs with valid check digits are linked, because one malformed ID would merge unrelated stations.
    """
    raw_pairs = union_all(
        raw_df.selectExpr("cnpj AS raw_cnpj", "codigo_isimp") for raw_df in raw_sources
    ).distinct()
    cleaned_pairs = with_cnpj_validation(raw_pairs).select(
        F.col("strict_cnpj").alias("cnpj"), trimmed("codigo_isimp").alias("code")
    )
    valid_pairs = materialize(cleaned_pairs.distinct()).filter(
        "cnpj IS NOT NULL AND code != ''"
    )
    components = with_component(
        valid_pairs, "cnpj", build_star_edges(valid_pairs, "cnpj", "code")
    )
    sites = components.groupBy("component").agg(
        F.min("cnpj").alias("site_id"),
        F.countDistinct("cnpj").alias("site_cnpjs"),
        F.countDistinct("code").alias("site_codes"),
    )
    return lookup(
        components.select("cnpj", "component").distinct(), sites, ["component"], "inner"
    ).drop("component")


def find_shared_storage_networks(tanks: DataFrame) -> DataFrame:
    """Return each company's count of site-sharing partners and its network (connected component)."""
    site_capacity = materialize(
        tanks.groupBy("cnpj", "cod_instalacao").agg(total("tancagem_m3").alias("m3"))
    )
    company_sites = site_capacity.select("cnpj", "cod_instalacao").dropna()
    companies = site_capacity.groupBy("cnpj").agg(F.sum("m3").alias("m3"))
    networks = with_group_aggregates(
        with_component(
            companies, "cnpj", build_star_edges(company_sites, "cnpj", "cod_instalacao")
        ),
        ["component"],
        F.min("cnpj").alias("network_id"),
        F.count("*").alias("network_companies"),
        F.sum("m3").cast("double").alias("network_m3"),
        spread_by=["cnpj"],
    )
    return networks.join(
        count_partners(company_sites, "cnpj", "cod_instalacao"), "cnpj", "left"
    ).selectExpr(
        "cnpj",
        "coalesce(partners, 0) AS partners",
        "network_id",
        "network_companies",
        "network_m3",
    )


def company_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize stations, distributors and tanks by company group to show chains and vertical integration."""
    registries = Registries(spark, folder)
    return summarize_company_groups(
        registries[schema.STATIONS],
        registries[schema.DIM_DISTRIBUTORS],
        registries[schema.TANK_FACT],
    )


def station_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve physical stations across owner and code changes, using all station sources."""
    registries = Registries(spark, folder)
    sources = (
        catalog.STATION_REGISTRY,
        catalog.STATION_UPDATES,
        catalog.STATION_PRODUCTS,
    )
    return resolve_physical_sites(registries[source] for source in sources)


def shared_base_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find networks of companies connected by shared storage sites."""
    return find_shared_storage_networks(Registries(spark, folder)[schema.TANK_FACT])
