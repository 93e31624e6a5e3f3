"""Assign stations to supply points: existing storage or proposed depots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import total
from forecourt.geo.positions import (
    TOWN_KEYS,
    compute_median_centres,
    materialize_positions,
)
from forecourt.operators.kmeans import nearest_centroid, fit_centroids
from forecourt.operators.proximity import nearest
from forecourt.plans.registries import Registries

NUM_DEPOTS = 12


def find_nearest_storage(stations: DataFrame, tanks: DataFrame) -> DataFrame:
    """Find each geolocated station's nearest town with distribution tanks, including its distance and capacity.

    Tanks have no coordinates, so a town's position is the median centre of its geolocated stations.
    """
    geolocated = materialize_positions(stations, "cnpj", *TOWN_KEYS).filter("located")
    capacity = (
        tanks.filter("is_distribuicao")
        .groupBy(*TOWN_KEYS)
        .agg(total("tancagem_m3").cast("double").alias("m3"))
    )
    supply_towns = (
        compute_median_centres(geolocated, TOWN_KEYS)
        .join(capacity, list(TOWN_KEYS))
        .selectExpr(
            "centre_lat AS lat",
            "centre_lon AS lon",
            "struct(uf, municipio_norm, m3) AS target",
        )
    )
    nearest_towns = nearest(
        geolocated.selectExpr("cnpj AS id", "lat", "lon"), supply_towns
    )
    return geolocated.join(nearest_towns, F.expr("cnpj = id"), "left").selectExpr(
        "cnpj",
        "target.uf AS supply_uf",
        "target.municipio_norm AS supply_town",
        "distance_km",
        "target.m3 AS supply_m3",
    )


def assign_depots(
    stations: DataFrame, num_depots: int = NUM_DEPOTS, seed: int = 0
) -> DataFrame:
    """Place depots by k-means on coordinates in degrees and assign each geolocated station to the nearest one."""
    geolocated = materialize_positions(
        stations, "cnpj", "latitude", "longitude"
    ).filter("located")
    # Empty input yields no centroids; a placeholder gives the empty result the right schema.
    centroids = fit_centroids(geolocated, num_depots, seed) or [(0.0, 0.0)]
    return geolocated.withColumn("site", nearest_centroid(centroids)).selectExpr(
        "cnpj",
        "double(latitude) AS latitude",
        "double(longitude) AS longitude",
        "site.number AS depot",
        "site.latitude AS depot_latitude",
        "site.longitude AS depot_longitude",
    )


def nearest_supply_town(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each station to the nearest town with distribution storage."""
    registries = Registries(spark, folder)
    return find_nearest_storage(
        registries[schema.DIM_STATIONS], registries[schema.TANK_FACT]
    )


def depot_siting(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Propose twelve depot locations and assign each station to one."""
    return assign_depots(Registries(spark, folder)[schema.DIM_STATIONS], seed=seed)
