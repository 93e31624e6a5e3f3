"""Station map: points, filter options and coordinate coverage of the registry."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import ratio, total
from forecourt.operators.ranking import with_global_row_number
from forecourt.plans.registries import Registries
from forecourt.storage.scratch import materialize
from forecourt.vocabulary import NO_BRAND_LABEL, NOT_REPORTED_LABEL

COUNTRY = "Brasil"
# Initial map centre (latitude, longitude) for the country, and the fallback for a state with no points.
COUNTRY_CENTRE = (-14.5, -51.0)
FALLBACK_CENTRE = (-15.0, -51.0)

_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def build_map_points(
    stations: DataFrame, state: str | None = None, suppliers: Collection[str] = ()
) -> DataFrame:
    """Return stations with both coordinates, filling null text fields with default labels.

    `state` and `suppliers` are optional filters; suppliers are matched exactly, after nulls are filled.
    """
    default_labels = dict.fromkeys(
        ["razao_social", "status_pmqc", "distribuidor"], NOT_REPORTED_LABEL
    )
    points = stations.filter(_HAS_COORDINATES).selectExpr(
        "codigo_isimp",
        "uf",
        "razao_social",
        "bandeira",
        "municipio",
        "double(latitude) AS latitude",
        "double(longitude) AS longitude",
        "status_pmqc",
        "vinculacao_distribuidor AS distribuidor",
    )
    points = points.fillna({**default_labels, "bandeira": NO_BRAND_LABEL})
    if state:
        points = points.filter(F.col("uf") == state)
    return (
        points.filter(F.col("distribuidor").isin(list(suppliers)))
        if suppliers
        else points
    )


def compute_coverage_by_area(stations: DataFrame, population: DataFrame) -> DataFrame:
    """Compute coordinate coverage and the map centre for the country and each state in `population`."""
    # Materialize this small aggregate (27 states plus null) because it is read twice below.
    by_state = materialize(
        stations.groupBy("uf").agg(
            F.count("*").alias("total_postos"),
            F.expr(f"count_if({_HAS_COORDINATES}) AS com_coordenadas"),
            F.expr(f"sum(latitude) FILTER (WHERE {_HAS_COORDINATES}) AS latitudes"),
            F.expr(f"sum(longitude) FILTER (WHERE {_HAS_COORDINATES}) AS longitudes"),
        )
    )
    states = by_state.join(F.broadcast(population), "uf", "semi").select(
        "uf",
        "total_postos",
        "com_coordenadas",
        F.coalesce(
            ratio("latitudes", "com_coordenadas"), F.lit(FALLBACK_CENTRE[0])
        ).alias("centro_lat"),
        F.coalesce(
            ratio("longitudes", "com_coordenadas"), F.lit(FALLBACK_CENTRE[1])
        ).alias("centro_lon"),
    )
    country = by_state.agg(
        F.lit(COUNTRY),
        total("total_postos"),
        total("com_coordenadas"),
        *map(F.lit, COUNTRY_CENTRE),
    )
    return states.union(country).selectExpr(
        "uf AS area",
        "total_postos",
        "com_coordenadas",
        "try_divide(100 * com_coordenadas, total_postos) AS coverage_pct",
        "centro_lat",
        "centro_lon",
    )


def list_supplier_names(stations: DataFrame) -> DataFrame:
    """Return the distinct raw supplier names, numbered in code point order."""
    names = stations.select("vinculacao_distribuidor").distinct()
    return with_global_row_number(
        names.filter(F.col("vinculacao_distribuidor") != NOT_REPORTED_LABEL),
        ["vinculacao_distribuidor"],
    )


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stations with coordinates, labelled for the national map."""
    return build_map_points(Registries(spark, folder)[schema.DIM_STATIONS])


def map_points_filtered(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    suppliers: Collection[str] = (),
) -> DataFrame:
    """Return map points filtered by state and suppliers. An omitted or empty filter matches everything."""
    return build_map_points(
        Registries(spark, folder)[schema.DIM_STATIONS], state, suppliers
    )


def map_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of stations with coordinates and the initial map centre, per state and nationwide."""
    registries = Registries(spark, folder)
    return compute_coverage_by_area(
        registries[schema.DIM_STATIONS], registries[schema.POPULATION]
    )


def distributor_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for the map's supplier filter."""
    return list_supplier_names(Registries(spark, folder)[schema.DIM_STATIONS])
