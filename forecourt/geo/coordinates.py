"""Detect invalid coordinates and impute or recover missing ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.parsing import coordinate, dms_coordinate
from forecourt.functions.sphere import (
    distance_km,
    coordinates_in_range,
    has_valid_coordinates,
    to_degrees,
)
from forecourt.functions.text import folded, trimmed
from forecourt.geo.positions import (
    TOWN_KEYS,
    compute_median_centres,
    materialize_positions,
)
from forecourt.operators.best_row import top_n_per_key
from forecourt.operators.lookup import lookup
from forecourt.plans.registries import Registries
from forecourt.sources.catalog import STATION_PRODUCTS

OUTLIER_DISTANCE_KM = 100
# With fewer located stations, a town's centre may itself be the outlier.
MIN_TOWN_STATIONS = 3
# Grouping keys of the areas whose centres are used for imputation, from finest to coarsest.
AREA_KEYS = {"district": (*TOWN_KEYS, "district"), "town": TOWN_KEYS, "state": ("uf",)}


def find_implausible_positions(
    stations: DataFrame, max_distance_km: float = OUTLIER_DISTANCE_KM
) -> DataFrame:
    """Return stations whose coordinates are out of 'range', 'zero', 'swapped' or too 'far' from their town centre."""
    positions = materialize_positions(
        stations.dropna(subset=["latitude", "longitude"]),
        "cnpj",
        *TOWN_KEYS,
        "latitude",
        "longitude",
    )
    town_centres = compute_median_centres(positions, TOWN_KEYS).filter(
        f"members >= {MIN_TOWN_STATIONS}"
    )
    valid_if_swapped = coordinates_in_range("longitude", "latitude") & (
        distance_km("lon", "lat", "centre_lat", "centre_lon") <= max_distance_km
    )
    reason = (
        F.when(~coordinates_in_range("latitude", "longitude"), "range")
        .when(F.expr("NOT located"), "zero")
        .when(
            F.col("distance_km") > max_distance_km,
            F.when(valid_if_swapped, "swapped").otherwise("far"),
        )
    )
    return (
        lookup(positions, town_centres, TOWN_KEYS)
        .withColumn(
            "distance_km",
            F.when(
                F.col("located"), distance_km("lat", "lon", "centre_lat", "centre_lon")
            ),
        )
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
        .selectExpr(
            "cnpj",
            "reason",
            "double(latitude) AS latitude",
            "double(longitude) AS longitude",
            "distance_km",
        )
    )


def impute_missing_positions(stations: DataFrame) -> DataFrame:
    """Impute each unlocated station's position as the median centre of its smallest area with located stations."""
    positions = materialize_positions(
        stations.withColumn("district", folded("bairro")),
        "cnpj",
        *AREA_KEYS["district"],
    )
    unlocated = positions.filter("NOT located")
    for level, keys in AREA_KEYS.items():
        candidate_sql = f"struct(centre_lat, centre_lon, '{level}' AS basis, members) AS from_{level}"
        unlocated = lookup(
            unlocated,
            compute_median_centres(positions, keys).selectExpr(*keys, candidate_sql),
            keys,
        )
    return unlocated.withColumn(
        "best", F.coalesce(*(f"from_{level}" for level in AREA_KEYS))
    ).select(
        "cnpj",
        to_degrees("best.centre_lat").alias("latitude"),
        to_degrees("best.centre_lon").alias("longitude"),
        F.expr("coalesce(best.basis, 'none') AS basis"),
        F.expr("coalesce(best.members, 0) AS donors"),
    )


def recover_positions_from_raw(
    stations: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Return the first valid position found in each unlocated station's raw spreadsheet rows."""
    parsed_cols = {"codigo_isimp": trimmed("codigo_isimp")}
    for axis in ("latitude", "longitude"):
        parsed_cols |= {
            axis: coordinate(axis),
            f"{axis}_dms": dms_coordinate(f"{axis}_dms"),
        }
    unpivot_sql = (
        "stack(2, 'decimal', latitude, longitude, 'dms', latitude_dms, longitude_dms)"
    )
    candidates = raw_products.withColumns(parsed_cols).selectExpr(
        "codigo_isimp", "linha", f"{unpivot_sql} AS (notation, latitude, longitude)"
    )
    first_valid = top_n_per_key(
        candidates.filter(has_valid_coordinates("latitude", "longitude")),
        ["codigo_isimp"],
        ["linha", "notation"],
    )
    unlocated = stations.filter(~has_valid_coordinates("latitude", "longitude")).select(
        "cnpj", "codigo_isimp"
    )
    return lookup(unlocated, first_valid, ["codigo_isimp"], "inner")


def coordinate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations whose coordinates are invalid or more than 100 km from their town centre."""
    return find_implausible_positions(Registries(spark, folder)[schema.DIM_STATIONS])


def fill_missing_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a position from the district, town or state centre for each station without valid coordinates."""
    return impute_missing_positions(Registries(spark, folder)[schema.DIM_STATIONS])


def recovered_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Recover positions that the station dimension misses because it reads only the first row's decimal columns."""
    registries = Registries(spark, folder)
    return recover_positions_from_raw(
        registries[schema.DIM_STATIONS], registries[STATION_PRODUCTS]
    )
