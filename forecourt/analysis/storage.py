"""Current storage capacity: geographic rollups and stale tank detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import ratio, total
from forecourt.functions.identifiers import region_of
from forecourt.operators.lookup import with_group_aggregates
from forecourt.plans.history import month_index
from forecourt.plans.registries import Registries
from forecourt.schema import TANK_KEY
from forecourt.storage.scratch import materialize


def rollup_capacity_by_area(tanks: DataFrame, population: DataFrame) -> DataFrame:
    """Roll up tanks, companies and capacity at four grains. `grain` distinguishes rollup nulls from data nulls."""
    # Safe to broadcast: there are at most 27 states.
    state_population = F.broadcast(
        population.selectExpr("'state' AS grain", "uf", "populacao_estimada")
    )
    return (
        tanks.withColumn("regiao", region_of("uf"))
        .rollup("regiao", "uf", "municipio_norm")
        .agg(
            F.expr(
                "array('town', 'state', 'region', 'country')[bit_count(grouping_id())] AS grain"
            ),
            F.count("*").alias("tanks"),
            F.countDistinct("cnpj").alias("companies"),
            total("tancagem_m3").cast("double").alias("capacity_m3"),
            total("tancagem_m3", where="is_distribuicao")
            .cast("double")
            .alias("distribution_m3"),
        )
        .join(state_population, ["grain", "uf"], "left")
        .select(
            *(
                "grain",
                "regiao",
                "uf",
                "municipio_norm",
                "tanks",
                "companies",
                "capacity_m3",
                "distribution_m3",
            ),
            ratio("1000 * capacity_m3", "populacao_estimada").alias("m3_per_1000"),
        )
    )


def find_delisted_tanks(tanks: DataFrame) -> DataFrame:
    """Return tanks last listed before the latest month, flagging whether their site still reports other tanks."""
    tanks_with_month = materialize(
        tanks.select(
            *TANK_KEY, "data", "tancagem_m3", month_index("data").alias("month")
        )
    )
    latest_month = tanks_with_month.agg(F.max("month")).scalar()
    return (
        with_group_aggregates(
            tanks_with_month,
            ["cnpj", "cod_instalacao"],
            F.max("month").alias("site_month"),
        )
        .withColumn("newest", latest_month)
        .filter("month < newest")
        .selectExpr(
            *TANK_KEY,
            "data AS last_seen",
            "newest - month AS months_behind",
            "tancagem_m3",
            "site_month = newest AS site_reports",
        )
    )


def capacity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up storage capacity by municipality, state, region and country into one drill-down table."""
    registries = Registries(spark, folder)
    return rollup_capacity_by_area(
        registries[schema.TANK_FACT], registries[schema.POPULATION]
    )


def stale_tanks(spark: SparkSession, folder: str) -> DataFrame:
    """Find tanks that still count towards capacity but are missing from the latest snapshot."""
    return find_delisted_tanks(Registries(spark, folder)[schema.TANK_FACT])
