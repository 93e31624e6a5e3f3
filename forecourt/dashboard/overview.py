"""National overview: KPIs, station density and top brands."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions import labels
from forecourt.functions.decimals import total
from forecourt.operators.ranking import top
from forecourt.operators.stacking import union_all
from forecourt.plans.registries import Registries
from forecourt.vocabulary import NOT_REPORTED_LABEL


def compute_kpis(
    stations: DataFrame, distributors: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return one labelled KPI row: stations, stations with a latitude, active distributors, distribution capacity."""
    metrics = union_all(
        [
            stations.selectExpr("true AS station", "latitude"),
            distributors.select("is_ativa"),
            companies.filter("is_distribuicao").select("tancagem_total_m3"),
        ]
    ).agg(
        F.count("station").alias("total_postos"),
        F.count_if("is_ativa").alias("dist_ativas"),
        total("tancagem_total_m3").alias("capacidade_m3"),
        F.count("latitude").alias("postos_com_coord"),
    )
    return metrics.withColumns(
        {
            "capacidade_m3": F.expr("double(capacidade_m3)"),
            "postos_label": labels.count_label("total_postos"),
            "capacidade_label": labels.million_m3_label("capacidade_m3"),
            "coord_label": labels.format_count_with_percent(
                "postos_com_coord", "total_postos"
            ),
        }
    )


def compute_state_density(stations: DataFrame, population: DataFrame) -> DataFrame:
    """Compute each state's station count and density per 100,000 inhabitants, and rank the states by both."""
    density_sql = "double(round(try_divide(cast(total_postos AS decimal(19, 0)) * 100000, populacao_estimada), 1))"
    # There are at most 27 states, so the broadcast join and the unpartitioned windows are safe.
    states = (
        stations.groupBy("uf")
        .agg(F.count("*").alias("total_postos"))
        .join(F.broadcast(population), "uf")
        .selectExpr(
            "uf",
            "regiao",
            "nome_estado",
            "total_postos",
            "populacao_estimada",
            f"{density_sql} AS postos_por_100k",
        )
    )
    rankings = {"place_by_count": "total_postos", "place_by_density": "postos_por_100k"}
    return states.withColumns(
        {
            rank_col: F.row_number().over(
                Window.orderBy(F.desc_nulls_last(sort_col), "uf")
            )
            for rank_col, sort_col in rankings.items()
        }
    )


def rank_brands(stations: DataFrame, limit: int = 12) -> DataFrame:
    """Return the top raw brand names by station count. Null brands are labelled after ranking."""
    brand_counts = stations.groupBy("bandeira").agg(F.count("*").alias("total_postos"))
    ranked = top(
        brand_counts, [F.desc("total_postos"), F.asc_nulls_last("bandeira")], limit
    )
    return ranked.fillna({"bandeira": NOT_REPORTED_LABEL})


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard KPIs with their display labels."""
    registries = Registries(spark, folder)
    return compute_kpis(
        registries[schema.DIM_STATIONS],
        registries[schema.DIM_DISTRIBUTORS],
        registries[schema.TANK_AGG],
    )


def density_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Return station counts by state, in total and per 100,000 inhabitants."""
    registries = Registries(spark, folder)
    return compute_state_density(
        registries[schema.STATIONS], registries[schema.POPULATION]
    )


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 12 brands by station count."""
    return rank_brands(Registries(spark, folder)[schema.STATIONS])
