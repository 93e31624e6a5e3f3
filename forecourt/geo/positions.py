"""Validate station coordinates and compute the centres of station groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.sphere import has_valid_coordinates, to_microdegrees
from forecourt.operators.medians import exact_medians
from forecourt.storage.scratch import materialize

TOWN_KEYS = ("uf", "municipio_norm")


def with_position(stations: DataFrame) -> DataFrame:
    """Add `lat` and `lon` in microdegrees, and a `located` flag marking valid coordinates."""
    return stations.withColumns(
        {
            "lat": to_microdegrees("latitude"),
            "lon": to_microdegrees("longitude"),
            "located": has_valid_coordinates("latitude", "longitude"),
        }
    )


def materialize_positions(stations: DataFrame, *columns: str) -> DataFrame:
    """Materialize `columns`, `lat`, `lon` and `located` for all stations so they can be reused."""
    return materialize(
        with_position(stations).select(*columns, "lat", "lon", "located")
    )


def compute_median_centres(stations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's geolocated station count (`members`) and median position (`centre_lat`, `centre_lon`).

    Unlike the mean, the median is robust to outliers caused by a wrong sign or swapped coordinates.
    """
    medians = exact_medians(stations.filter("located"), keys, ["lat", "lon"])
    return medians.withColumnsRenamed({"lat": "centre_lat", "lon": "centre_lon"})
