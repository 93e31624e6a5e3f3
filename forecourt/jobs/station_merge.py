"""Upsert registry updates into a stored station table without a full reload."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schema
from forecourt.plans import updates
from forecourt.plans.registries import Registries
from forecourt.sources.catalog import STATION_UPDATES
from forecourt.storage.versioned import VersionedStore

STATIONS_TABLE = "stations"
CHANGE_LOG_TABLE = "change_log"


def init_station_table(store: VersionedStore, stations: DataFrame) -> None:
    """Create the merge target table from the extracted stations if it does not exist."""
    if STATIONS_TABLE not in store.current.tables:
        store.replace(STATIONS_TABLE, updates.to_baseline_table(stations))


def merge_station_updates(store: VersionedStore, raw_updates: DataFrame) -> DataFrame:
    """Atomically upsert a batch of updates into the station table and return the updated table."""
    return store.replace(
        STATIONS_TABLE,
        updates.upsert_stations(store.current.read(STATIONS_TABLE), raw_updates),
    )


def station_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialize the station table if needed, upsert the updates by company ID, and return the stored table."""
    registries = Registries(spark, folder)
    store = VersionedStore.at(spark, output)
    init_station_table(store, registries[schema.STATIONS])
    return merge_station_updates(store, registries[STATION_UPDATES])


def station_change_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the updates and store the net field-level changes relative to the station registry."""
    root = VersionedStore.at(spark, output).root
    changes = updates.diff_station_fields(
        Registries(spark, folder)[schema.STATIONS], station_upsert(spark, folder, root)
    )
    return VersionedStore(spark, root).replace(CHANGE_LOG_TABLE, changes)
