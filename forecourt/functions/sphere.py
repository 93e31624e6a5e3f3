"""Spherical geometry. Positions are in integer microdegrees, so their differences are exact."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
MICRODEGREES = 1_000_000


def _to_radians(microdegrees: str) -> str:
    return f"radians(double({microdegrees}) / {MICRODEGREES})"


def to_microdegrees(degrees: str) -> Column:
    """Convert a coordinate with six decimal places to integer microdegrees."""
    return F.expr(f"bigint({degrees} * {MICRODEGREES})")


def to_degrees(microdegrees: str) -> Column:
    """Convert microdegrees to decimal degrees."""
    return F.expr(f"double({microdegrees}) / {MICRODEGREES}")


def coordinates_in_range(latitude: str, longitude: str) -> Column:
    """Return whether a latitude and longitude in degrees are within valid bounds; false if either is null."""
    return F.expr(f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)")


def has_valid_coordinates(latitude: str, longitude: str) -> Column:
    """Return whether coordinates in degrees are in range and not the (0, 0) placeholder for unknown."""
    return coordinates_in_range(latitude, longitude) & F.expr(
        f"{latitude} != 0 OR {longitude} != 0"
    )


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Compute the great-circle (haversine) distance between two positions; null if any coordinate is null."""
    haversine = f"""
        pow(sin({_to_radians(f"{other_lat} - {lat}")} / 2), 2)
        + cos({_to_radians(lat)}) * cos({_to_radians(other_lat)}) * pow(sin({_to_radians(f"{other_lon} - {lon}")} / 2), 2)"""
    # For antipodal points, floating-point error can push the haversine above 1.
    return F.expr(f"2 * {EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Return Earth-centred x, y and z columns in kilometres, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": F.expr(
            f"{EARTH_RADIUS_KM} * cos({_to_radians(lat)}) * cos({_to_radians(lon)})"
        ),
        "y": F.expr(
            f"{EARTH_RADIUS_KM} * cos({_to_radians(lat)}) * sin({_to_radians(lon)})"
        ),
        "z": F.expr(f"{EARTH_RADIUS_KM} * sin({_to_radians(lat)})"),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
