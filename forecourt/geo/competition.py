"""Proximity-based analysis of competition between stations."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.identifiers import cnpj_root
from forecourt.functions.text import folded
from forecourt.geo.positions import materialize_positions, with_position
from forecourt.operators.lookup import lookup, with_group_aggregates
from forecourt.operators.proximity import (
    count_within,
    nearest,
    with_proximity_component,
)
from forecourt.plans.registries import Registries
from forecourt.session import run_concurrently
from forecourt.storage.scratch import materialize

NEIGHBOUR_KM = 1.0
ADJACENT_KM = 0.3


def count_nearby_competitors(
    stations: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Count each located station's neighbours and competitors within `radius_km`, and find the nearest competitor."""
    located = materialize_positions(
        stations.withColumn("owner", cnpj_root("cnpj")), "cnpj", "owner"
    ).filter("located")
    # Competitors are all neighbours minus those in the same company group. Only chains need the same-group count.
    chains = with_group_aggregates(
        located,
        ["owner"],
        F.count("*").alias("size"),
        spread_by=["cnpj"],
        having="size > 1",
    )
    owner_scoped = materialize(chains.drop("size")).withColumn("scope", F.col("owner"))
    scoped = located.withColumn("scope", F.lit("all")).unionByName(owner_scoped)
    count_exprs = (
        "max(within) - 1 AS neighbours",
        "max(within) - IF(count(*) > 1, min(within), 1) AS rivals",
    )
    searches = (
        partial(count_within, scoped, radius_km),
        partial(
            nearest,
            located.withColumnRenamed("cnpj", "id"),
            located.withColumnRenamed("cnpj", "target"),
            radius_km,
        ),
    )
    counts, nearest_competitors = run_concurrently(
        stations.sparkSession, call, searches
    )
    return (
        lookup(scoped, counts, ["scope", "lat", "lon"], "inner")
        .groupBy("cnpj")
        .agg(*map(F.expr, count_exprs))
        .join(
            nearest_competitors.toDF("cnpj", "nearest_rival", "nearest_km"),
            "cnpj",
            "left",
        )
    )


def cluster_local_markets(
    stations: DataFrame, radius_km: float = ADJACENT_KM
) -> DataFrame:
    """Assign each located station to a cluster and add the cluster's size and distinct brand count.

    Clusters are the connected components formed by linking stations at most `radius_km` apart.
    """
    located = (
        with_position(stations)
        .filter("located")
        .select("cnpj", "lat", "lon", folded("bandeira").alias("brand"))
    )
    return with_group_aggregates(
        with_proximity_component(located, radius_km),
        ["component"],
        F.min("cnpj").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.countDistinct("brand").alias("cluster_brands"),
        spread_by=["cnpj"],
    ).select("cnpj", "cluster_id", "cluster_size", "cluster_brands")


def station_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's neighbour counts and nearest competitor within 1 km."""
    return count_nearby_competitors(Registries(spark, folder)[schema.DIM_STATIONS])


def station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find local markets and roadside strips by single-linkage clustering with a 300 m threshold."""
    return cluster_local_markets(Registries(spark, folder)[schema.DIM_STATIONS])
