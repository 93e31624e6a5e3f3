"""Dashboard storage page: capacity by company, facility segment and product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.labels import thousand_m3_label
from forecourt.operators.ranking import with_global_row_number, top, with_share
from forecourt.plans.registries import Registries
from forecourt.vocabulary import NOT_REPORTED


def _aggregate_capacity(companies: DataFrame, key: str) -> DataFrame:
    return companies.groupBy(key).agg(
        F.sum("tancagem_total_m3").alias("capacidade_m3"),
        F.sum("qtd_tanques").alias("qtd_tanques"),
        F.max("uf").alias("uf"),
    )


def _capacity_sort_order(key: str) -> list[Column]:
    return [F.desc_nulls_last("capacidade_m3"), F.asc_nulls_last(key)]


def _rank_with_shares(totals: DataFrame, key: str, *passthrough_cols: str) -> DataFrame:
    ranked = with_global_row_number(
        totals.select(key, "capacidade_m3", *passthrough_cols),
        _capacity_sort_order(key),
    )
    return with_share(ranked, "capacidade_m3").selectExpr(
        key,
        "double(capacidade_m3) AS capacidade_m3",
        *passthrough_cols,
        "share",
        "int(place) AS place"
    )


def rank_companies(companies: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top companies by distribution capacity, aggregating branches that share a name."""
    distribution_companies = companies.filter("is_distribuicao").withColumnRenamed(
        "nome_empresarial", "empresa"
    )
    ranked = top(
        _aggregate_capacity(distribution_companies, "empresa"),
        _capacity_sort_order("empresa"),
        limit,
    )
    return ranked.withColumns(
        {
            "capacidade_m3": F.expr("double(capacidade_m3)"),
            "cap_label": thousand_m3_label("capacidade_m3"),
        }
    )


def compute_segment_shares(companies: DataFrame) -> DataFrame:
    """Compute capacity, tank count, share and rank for each facility segment."""
    return _rank_with_shares(
        _aggregate_capacity(companies, "segmento"), "segmento", "qtd_tanques"
    )


def compute_product_group_shares(companies: DataFrame) -> DataFrame:
    """Compute capacity, share and rank for each reported product group."""
    reported = companies.filter(
        F.col("grupo_produtos") != NOT_REPORTED
    ).withColumnRenamed("grupo_produtos", "produto")
    return _rank_with_shares(_aggregate_capacity(reported, "produto"), "produto")


def rank_products(product_fact: DataFrame, limit: int = 16) -> DataFrame:
    """Return the top raw fuel names by station count. The fact table has one row per station and fuel."""
    product_totals = (
        product_fact.dropna(subset=["produto"])
        .groupBy("produto")
        .agg(
            F.count("*").alias("postos"),
            F.sum("tancagem_m3").cast("double").alias("tancagem_total_m3"),
            F.sum("qtde_bico").cast("bigint").alias("total_bicos"),
        )
    )
    return top(product_totals, [F.desc("postos"), F.asc("produto")], limit)


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 companies by distribution storage capacity."""
    return rank_companies(Registries(spark, folder)[schema.TANK_AGG])


def capacity_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return storage capacity and tank count per facility segment, with shares of the total."""
    return compute_segment_shares(Registries(spark, folder)[schema.TANK_AGG])


def capacity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return storage capacity per reported product group, with shares of the total."""
    return compute_product_group_shares(Registries(spark, folder)[schema.TANK_AGG])


def product_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 16 fuels by station count, with their capacity and nozzle totals."""
    return rank_products(Registries(spark, folder)[schema.PRODUCT_FACT])
