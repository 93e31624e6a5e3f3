"""Downsample stations for map display by grid aggregation or stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import ratio
from forecourt.functions.text import folded
from forecourt.geo.positions import materialize_positions, with_position
from forecourt.operators.best_row import most_frequent
from forecourt.operators.sampling import stratified_sample
from forecourt.plans.registries import Registries

CELLS_PER_DEGREE = (1, 10, 100)


def aggregate_grid_cells(
    stations: DataFrame, zoom_levels: Sequence[int] = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the geolocated station count, mean position and most frequent brand per zoom level and non-empty cell."""
    cell_keys = ("cells_per_degree", "cell_y", "cell_x")
    return (
        with_position(stations)
        .filter("located")
        .withColumn("brand", folded("bandeira"))
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .withColumn("cell_y", F.expr("int(floor(latitude * cells_per_degree))"))
        .withColumn("cell_x", F.expr("int(floor(longitude * cells_per_degree))"))
        .groupBy(*cell_keys, "brand")
        .agg(
            F.count("*").alias("size"),
            F.sum("latitude").alias("lat"),
            F.sum("longitude").alias("lon"),
        )
        .groupBy(*cell_keys)
        .agg(
            F.sum("size").alias("stations"),
            ratio("sum(lat)", "sum(size)").alias("latitude"),
            ratio("sum(lon)", "sum(size)").alias("longitude"),
            most_frequent("brand", "size").alias("top_brand"),
        )
    )


def sample_stations_by_state(
    stations: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in `one_in` geolocated stations per state, with weights that sum to the state's total."""
    geolocated = materialize_positions(
        stations, "cnpj", "uf", "bandeira", "latitude", "longitude"
    ).filter("located")
    return stratified_sample(geolocated, ["uf"], "cnpj", one_in, seed).selectExpr(
        "cnpj",
        "uf",
        "bandeira",
        "double(latitude) AS latitude",
        "double(longitude) AS longitude",
        "weight",
    )


def map_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stations into grid cells of 1, 0.1 and 0.01 degrees."""
    return aggregate_grid_cells(Registries(spark, folder)[schema.DIM_STATIONS])


def map_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a weighted 10% sample of each state's stations, deterministic for a given seed."""
    return sample_stations_by_state(
        Registries(spark, folder)[schema.DIM_STATIONS], seed=seed
    )
