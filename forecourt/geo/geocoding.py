"""Street-level geocoding of addresses, using the located stations as reference data.

Coordinates reported in any of a station's spreadsheet rows take precedence. No external service is called, so
address matching is limited to streets and postcodes that already have a located station.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.identifiers import clean_cep
from forecourt.functions.sql_text import quote, quote_map
from forecourt.functions.sphere import MICRODEGREES, distance_km, to_degrees
from forecourt.functions.text import folded
from forecourt.geo.coordinates import recover_positions_from_raw
from forecourt.geo.positions import (
    TOWN_KEYS,
    compute_median_centres,
    materialize_positions,
)
from forecourt.operators.lookup import lookup
from forecourt.operators.stacking import union_all
from forecourt.plans.registries import Registries
from forecourt.sources.catalog import STATION_PRODUCTS
from forecourt.storage.scratch import materialize

STREET_KEYS = (*TOWN_KEYS, "street")
HOUSE_KEYS = (*STREET_KEYS, "number")
POSTCODE_KEYS = (*TOWN_KEYS, "cep")

# Common street type abbreviations.
STREET_TYPES = {
    "AL": "ALAMEDA",
    "AV": "AVENIDA",
    "EST": "ESTRADA",
    "PCA": "PRACA",
    "R": "RUA",
    "ROD": "RODOVIA",
    "TV": "TRAVESSA",
}

# A normalized address is a street followed by either a comma or a trailing house number or "S/N" (no number).
_NUMBER_PREFIX_PATTERN = r"(?:N[O°]?\.? *)?"
_NUMBER_AFTER_COMMA_PATTERN = rf"[,;] *{_NUMBER_PREFIX_PATTERN}(\d+\b)?"
_TRAILING_NUMBER_PATTERN = rf" {_NUMBER_PREFIX_PATTERN}(?:(\d+)|S/N)(?:;| - |\z)"
_ADDRESS_PATTERN = quote(
    rf"\A([^,;]*?) *(?:{_NUMBER_AFTER_COMMA_PATTERN}|{_TRAILING_NUMBER_PATTERN}|\z)"
)


def with_address_parts(stations: DataFrame) -> DataFrame:
    """Add the normalized `street`, with its street type expanded, and the house `number`; clean the postcode."""
    street, number_after_comma, trailing_number = (
        f"regexp_extract(address, {_ADDRESS_PATTERN}, {group})" for group in (1, 2, 3)
    )
    street_type = f"try_element_at({quote_map(STREET_TYPES)}, regexp_extract(street, '^([A-Z]+)[. ]', 1))"
    expanded_street = f"coalesce(concat({street_type}, regexp_replace(street, '^[A-Z]+[. ]+', ' ')), nullif(street, ''))"
    return (
        stations.withColumns({"address": folded("endereco"), "cep": clean_cep("cep")})
        .withColumns(
            {
                "street": F.expr(street),
                "number": F.expr(
                    f"try_cast({number_after_comma} || {trailing_number} AS bigint)"
                ),
            }
        )
        .withColumn("street", F.expr(expanded_street))
    )


def _interpolate_house_positions(addresses: DataFrame) -> DataFrame:
    """Geocode unlocated house numbers by exact match or linear interpolation between two known numbers."""
    known_houses = compute_median_centres(addresses, HOUSE_KEYS).selectExpr(
        *HOUSE_KEYS, "struct(number, centre_lat, centre_lon, members) AS known"
    )
    unlocated_houses = (
        addresses.filter("NOT located").select(*HOUSE_KEYS).dropna().distinct()
    )
    # At most two rows per house number, so window partitions stay bounded regardless of the station count.
    street_window = Window.partitionBy(*STREET_KEYS)
    neighbours = {
        "below": F.last("known", ignorenulls=True).over(
            street_window.orderBy("number")
        ),
        "above": F.last("known", ignorenulls=True).over(
            street_window.orderBy(F.desc("number"))
        ),
    }
    fraction = (
        "coalesce(try_divide(number - below.number, above.number - below.number), 0)"
    )
    position_exprs = (
        f"below.{c} + {fraction} * (above.{c} - below.{c}) AS {c}"
        for c in ("centre_lat", "centre_lon")
    )
    candidate_sql = f"""struct({", ".join(position_exprs)},
                       IF(below.number = number, 'address', 'interpolated') AS matched_on,
                       below.members + IF(below.number = number, 0, above.members) AS members,
                       error_km)"""
    matched_houses = (
        union_all([known_houses, unlocated_houses])
        .withColumns(neighbours)
        .filter("known IS NULL")
        .dropna(subset=list(neighbours))
    )
    gap_km = distance_km(
        "below.centre_lat", "below.centre_lon", "above.centre_lat", "above.centre_lon"
    )
    return matched_houses.withColumn("error_km", gap_km / 2).selectExpr(
        *HOUSE_KEYS, f"{candidate_sql} AS from_house"
    )


def _estimate_area_positions(
    addresses: DataFrame, level: str, keys: tuple[str, ...]
) -> DataFrame:
    """Compute each area's median centre and the geometric mean distance from it, which is robust to outliers."""
    centres = materialize(compute_median_centres(addresses, keys))
    distance_m = 1000 * distance_km("lat", "lon", "centre_lat", "centre_lon")
    geometric_mean_km = F.exp(F.avg(F.ln(distance_m))) / 1000
    by_area = lookup(addresses.filter("located"), centres, keys, "inner").groupBy(
        centres.columns
    )
    candidate_sql = f"struct(centre_lat, centre_lon, '{level}' AS matched_on, members, error_km) AS from_{level}"
    return by_area.agg(geometric_mean_km.alias("error_km")).selectExpr(
        *keys, candidate_sql
    )


def geocode_stations(
    stations: DataFrame, reported_positions: DataFrame | None = None
) -> DataFrame:
    """Geocode each unlocated station from `reported_positions`, falling back to its best address match.

    `matched_on` is 'stated' (reported), 'address' (exact match), 'interpolated' (between two house numbers),
    'street', 'postcode' or 'town' (area centre), or 'none'. `donors` counts the located stations used.
    `error_km` is the estimated error: half the distance between the two houses, or the donors' typical distance
    from their centre. If all donors share one position, it falls back to the town's estimate, which may be null.
    """
    addresses = materialize_positions(
        with_address_parts(stations), "cnpj", *HOUSE_KEYS, "cep"
    )
    unlocated = lookup(
        addresses.filter("NOT located"),
        _interpolate_house_positions(addresses),
        HOUSE_KEYS,
    )
    candidate_cols = ["from_house"]
    for level, keys in {
        "street": STREET_KEYS,
        "postcode": POSTCODE_KEYS,
        "town": TOWN_KEYS,
    }.items():
        unlocated = lookup(
            unlocated, _estimate_area_positions(addresses, level, keys), keys
        )
        candidate_cols.append(f"from_{level}")
    if reported_positions is not None:
        candidate_sql = f"""struct(latitude * {MICRODEGREES} AS centre_lat, longitude * {MICRODEGREES} AS centre_lon,
                           'stated' AS matched_on, 0L AS members, 0D AS error_km) AS from_sheet"""
        unlocated = lookup(
            unlocated, reported_positions.selectExpr("cnpj", candidate_sql), ["cnpj"]
        )
        candidate_cols.insert(0, "from_sheet")
    return unlocated.withColumn("best", F.coalesce(*candidate_cols)).select(
        "cnpj",
        "street",
        "number",
        to_degrees("best.centre_lat").alias("latitude"),
        to_degrees("best.centre_lon").alias("longitude"),
        F.expr("coalesce(best.matched_on, 'none') AS matched_on"),
        F.expr("coalesce(best.members, 0) AS donors"),
        F.expr("round(coalesce(best.error_km, from_town.error_km), 3) AS error_km"),
    )


def geocode_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return coordinates and error estimates for unlocated stations, from the raw spreadsheet or by address.

    A data lake has no raw spreadsheet, so only addresses are used when reading from one.
    """
    registries = Registries(spark, folder).pin(schema.DIM_STATIONS)
    stations = registries[schema.DIM_STATIONS]
    return geocode_stations(
        stations,
        (
            None
            if registries.is_lake
            else recover_positions_from_raw(stations, registries[STATION_PRODUCTS])
        ),
    )
