"""Market presence versus infrastructure: linked stations and storage capacity per distributor and region.

Stations reference their supplier by name, and many branches share that name, so a row-level join of stations,
branches and tanks would fan out. Each side is therefore aggregated to one row per join key first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import ratio, total
from forecourt.operators.lookup import lookup
from forecourt.operators.ranking import top, with_share
from forecourt.plans.registries import Registries
from forecourt.storage.scratch import materialize

# A distributor is shown only if its linked station count exceeds this threshold.
MIN_LINKED_STATIONS = 10

# Column headers for the dashboard table.
COLUMN_LABELS = {
    "distribuidora": "Distribuidora",
    "regiao": "Região",
    "postos_vinculados": "Postos",
    "capacidade_m3": "Capacidade (m³)",
}

_DISPLAY_COLUMNS = ("distribuidora", "regiao", "postos_vinculados")


def _presence_sort_order() -> list[Column]:
    return [
        F.desc("postos_vinculados"),
        F.asc_nulls_last("distribuidora"),
        F.asc_nulls_last("regiao"),
    ]


def _get_active_branches(distributors: DataFrame) -> DataFrame:
    return distributors.filter("is_ativa").selectExpr(
        "cnpj",
        "nome_reduzido AS distribuidora",
        "regiao",
        "nome_reduzido_norm AS brand",
    )


def _with_linked_stations(
    distributor_regions: DataFrame, stations: DataFrame
) -> DataFrame:
    station_counts = stations.groupBy(
        F.col("vinculacao_distribuidor_norm").alias("brand")
    ).agg(
        F.countDistinct("codigo_isimp").alias("postos_vinculados"),
        F.count("*").alias("station_rows"),
    )
    return lookup(
        distributor_regions,
        station_counts.filter(f"postos_vinculados > {MIN_LINKED_STATIONS}"),
        ["brand"],
        "inner",
    )


def _with_capacity(
    distributors: DataFrame, stations: DataFrame, companies: DataFrame
) -> DataFrame:
    capacity_by_cnpj = (
        companies.filter("is_distribuicao")
        .groupBy("cnpj")
        .agg(total("tancagem_total_m3").alias("m3"))
    )
    branches = lookup(_get_active_branches(distributors), capacity_by_cnpj, ["cnpj"])
    distributor_regions = branches.groupBy("distribuidora", "regiao", "brand").agg(
        total("m3").alias("own_m3")
    )
    return _with_linked_stations(distributor_regions, stations)


def compute_market_presence(distributors: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the brand's distinct station codes nationwide for each active distributor name and region."""
    distributor_regions = _get_active_branches(distributors).drop("cnpj").distinct()
    return _with_linked_stations(distributor_regions, stations).select(
        *_DISPLAY_COLUMNS
    )


def inflated_presence(
    distributors: DataFrame, stations: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return market presence with capacity inflated by join fan-out: actual capacity times linked station rows."""
    presence = _with_capacity(distributors, stations, companies)
    return presence.selectExpr(
        *_DISPLAY_COLUMNS, "double(own_m3 * station_rows) AS capacidade_m3"
    )


def presence_and_capacity(
    distributors: DataFrame, stations: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return market presence with the actual distribution capacity, in total and per linked station."""
    return _with_capacity(distributors, stations, companies).select(
        *_DISPLAY_COLUMNS,
        F.expr("double(own_m3) AS capacidade_m3"),
        ratio("own_m3", "postos_vinculados").alias("m3_por_posto"),
    )


def rank_presence(presence: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top distributor-region pairs by linked station count."""
    return top(presence, _presence_sort_order(), limit)


def aggregate_presence_by_region(presence: DataFrame) -> DataFrame:
    """Sum linked stations by distributor region and add each region's share of the total."""
    region_totals = presence.groupBy("regiao").agg(
        F.sum("postos_vinculados").alias("postos_vinculados")
    )
    return with_share(
        materialize(region_totals.dropna(subset=["regiao"])), "postos_vinculados"
    )


def infra_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return linked stations and storage capacity per distributor and region, using the legacy calculation.

    Capacity is counted once per linked station, which greatly overstates it. This is kept for comparison with
    published figures; use `infra_market_corrected` for new work.
    """
    registries = Registries(spark, folder)
    return inflated_presence(
        registries[schema.DIM_DISTRIBUTORS],
        registries[schema.DIM_STATIONS],
        registries[schema.TANK_AGG],
    )


def infra_market_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return linked stations and storage capacity per distributor and region, counting each tank once."""
    registries = Registries(spark, folder)
    return presence_and_capacity(
        registries[schema.DIM_DISTRIBUTORS],
        registries[schema.DIM_STATIONS],
        registries[schema.TANK_AGG],
    )


def distributor_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return active distributors and their actual capacity with display headers, by station count descending."""
    sorted_presence = infra_market_corrected(spark, folder).orderBy(
        *_presence_sort_order()
    )
    return sorted_presence.select(*COLUMN_LABELS).withColumnsRenamed(COLUMN_LABELS)


def top_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 distributor-region pairs by linked station count."""
    registries = Registries(spark, folder)
    return rank_presence(
        compute_market_presence(
            registries[schema.DIM_DISTRIBUTORS], registries[schema.DIM_STATIONS]
        )
    )


def stations_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count linked stations by their distributor's region.

    A station is counted once for each region and name variant under which its supplier is active, so the
    total can exceed the number of stations.
    """
    registries = Registries(spark, folder)
    return aggregate_presence_by_region(
        compute_market_presence(
            registries[schema.DIM_DISTRIBUTORS], registries[schema.DIM_STATIONS]
        )
    )
