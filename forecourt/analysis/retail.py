"""Retail market analyses: supplier capacity, market concentration and brand switching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import ratio, total
from forecourt.functions.text import folded, is_one_of
from forecourt.operators.best_row import most_frequent
from forecourt.operators.lookup import lookup, with_group_aggregates
from forecourt.plans import updates
from forecourt.plans.registries import Registries
from forecourt.plans.star import deduplicate_station_codes
from forecourt.sources.catalog import STATION_UPDATES
from forecourt.storage.scratch import materialize
from forecourt.vocabulary import NOT_REPORTED, UNBRANDED


def aggregate_supplier_capacity(
    product_fact: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate stations, capacity and nozzles by supplier, state and fuel, with the share of that market's capacity."""
    market_keys = ("uf", "produto_norm")
    supplier_totals = (
        lookup(
            product_fact, deduplicate_station_codes(stations), ["codigo_isimp"], "inner"
        )
        .groupBy("vinculacao_distribuidor_norm", *market_keys)
        .agg(
            F.countDistinct("codigo_isimp").alias("postos"),
            total("tancagem_m3").alias("tancagem_m3"),
            total("qtde_bico").cast("bigint").alias("qtde_bico"),
        )
    )
    return (
        with_group_aggregates(
            materialize(supplier_totals),
            market_keys,
            F.sum("tancagem_m3").alias("market_m3"),
        )
        .withColumns(
            {
                "tancagem_m3": F.expr("double(tancagem_m3)"),
                "state_share": ratio("tancagem_m3", "market_m3"),
            }
        )
        .drop("market_m3")
    )


def compute_market_concentration(stations: DataFrame) -> DataFrame:
    """Compute each municipality's brand count, leading brand and Herfindahl-Hirschman index (0 to 10,000).

    Each brand counts as one competitor, as does each unbranded station.
    """
    municipality_keys = ["uf", "municipio_norm"]
    return (
        stations.withColumn("brand", folded("bandeira"))
        .withColumn("brand", F.when(~is_one_of("brand", UNBRANDED), F.col("brand")))
        .groupBy(*municipality_keys, "brand")
        .count()
        .dropna(subset=municipality_keys)
        .groupBy(*municipality_keys)
        .agg(
            total("count").alias("stations"),
            total("count", where="brand IS NULL").alias("unbranded"),
            F.count("brand").alias("brands"),
            most_frequent("brand", "count").alias("leader"),
            F.expr(
                "max(count) FILTER (WHERE brand IS NOT NULL) / sum(count) AS leader_share"
            ),
            F.expr(
                "10000 * sum(IF(brand IS NULL, count, pow(count, 2))) / pow(sum(count), 2) AS hhi"
            ),
        )
    )


def compute_brand_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count station switches per brand pair between two registry snapshots, with loss share and net flow."""

    def select_brands(stations: DataFrame, alias: str) -> DataFrame:
        return stations.select(
            "cnpj", F.coalesce(folded("bandeira"), F.lit(NOT_REPORTED)).alias(alias)
        )

    brand_cols = ("from_brand", "to_brand")
    transitions = select_brands(before, "from_brand").join(
        select_brands(after, "to_brand"), "cnpj"
    )
    transition_counts = materialize(
        transitions.groupBy(*brand_cols).agg(F.count("*").alias("stations"))
    )
    gross_flow = F.sum("stations").over(
        Window.partitionBy(F.least(*brand_cols), F.greatest(*brand_cols))
    )
    return (
        with_group_aggregates(
            transition_counts, ["from_brand"], F.sum("stations").alias("held")
        )
        .filter("from_brand != to_brand")
        .withColumns(
            {
                "loss_share": ratio("stations", "held"),
                "net_flow": F.expr("2 * stations") - gross_flow,
            }
        )
        .drop("held")
    )


def brand_state_product_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate station capacity by supplier, state and fuel."""
    registries = Registries(spark, folder)
    return aggregate_supplier_capacity(
        registries[schema.PRODUCT_FACT], registries[schema.DIM_STATIONS]
    )


def town_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fuel retail market concentration for each municipality."""
    return compute_market_concentration(Registries(spark, folder)[schema.STATIONS])


def brand_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stations each brand lost to each other brand after applying the incremental updates."""
    registries = Registries(spark, folder).pin(schema.STATIONS)
    stations = registries[schema.STATIONS]
    return compute_brand_transitions(
        stations,
        updates.latest_station_records(
            updates.to_baseline_table(stations), registries[STATION_UPDATES]
        ),
    )
