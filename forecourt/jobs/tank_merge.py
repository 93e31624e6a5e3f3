"""Incrementally merge snapshot batches into the stored tank facts without rereading earlier batches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.jobs.tally import log
from forecourt.operators.best_row import upsert_by_key
from forecourt.operators.lookup import broadcast_if_small, lookup
from forecourt.plans import cleaning, star
from forecourt.plans.cleaning import Extraction
from forecourt.plans.intake import SourceReader
from forecourt.session import run_concurrently
from forecourt.sources.catalog import TANK_SNAPSHOTS
from forecourt.storage.scratch import materialize
from forecourt.storage.versioned import VersionedStore

# Deduplicated records before defaults and rounding are applied; later batches are upserted into this table.
RECORDS_TABLE = "records"
MERGED_FILES_TABLE = "merged_files"


def merge_snapshots(
    store: VersionedStore, raw: DataFrame, tanks: Extraction = cleaning.TANKS
) -> bool:
    """Merge the rows of all unprocessed files. Return False if the store is already up to date.

    The tank facts, their aggregate and the list of merged files are updated in a single commit.
    """
    draft = store.draft()
    merged_files = draft.read(MERGED_FILES_TABLE, like=raw.select("arquivo"))
    new_files = materialize(
        lookup(raw.select("arquivo").distinct(), merged_files, ["arquivo"], "anti")
    )
    file_count = new_files.count()
    if not file_count and RECORDS_TABLE in draft.tables:
        return False

    unprocessed_df = lookup(
        raw, broadcast_if_small(new_files, file_count), ["arquivo"], "semi"
    )
    updates_df = tanks.valid(tanks.screen(unprocessed_df), "arquivo")
    merged_df = upsert_by_key(
        draft.read(RECORDS_TABLE, like=updates_df),
        updates_df,
        tanks.key,
        tanks.deduplicate,
    )
    records = draft.replace(RECORDS_TABLE, merged_df)
    derived_tables = {
        schema.TANK_FACT.name: schema.TANK_FACT.conform(
            star.classify_tanks(records), "arquivo"
        ),
        schema.TANK_AGG.name: schema.TANK_AGG.conform(
            star.aggregate_company_capacity(records)
        ),
        MERGED_FILES_TABLE: merged_files.unionByName(new_files),
    }
    run_concurrently(
        store.spark,
        lambda name: draft.replace(name, derived_tables[name]),
        derived_tables,
    )
    store.commit(draft)
    return True


def split_snapshots_by_year(raw: DataFrame) -> dict[str, DataFrame]:
    """Split snapshots by their file's top-level (year) folder, in ascending order. Root-level files use the key ''."""
    file_col = F.col("arquivo")
    year_col = F.expr(
        "IF(contains(arquivo, '/'), substring_index(arquivo, '/', 1), '')"
    )
    years = sorted(year for (year,) in raw.select(year_col).distinct().collect())
    # A prefix filter can be pushed down to skip other years using Parquet statistics; the folder expression cannot.
    return {
        year: raw.filter(file_col.startswith(f"{year}/") if year else year_col == "")
        for year in years
    }


def merge_batches(
    store: VersionedStore, batches: Iterable[tuple[str, DataFrame]], tanks: Extraction
) -> None:
    """Merge named batches sequentially."""
    for name, batch_df in batches:
        status = (
            "merged"
            if merge_snapshots(store, batch_df, tanks)
            else "merged before, skipped"
        )
        log.info("Delivery %r: %s.", name, status)


def tank_incremental_merge(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Merge the snapshots year by year and return the stored tank facts with each record's source file.

    Simulates a restart: the first run stops after the first year, then a second reopens the store and replays all years.
    """
    reader = SourceReader(spark, folder, **options)
    raw = reader.raw(TANK_SNAPSHOTS)
    tanks = reader.extractions[schema.TANKS]
    batches = list(split_snapshots_by_year(raw).items()) or [("", raw)]
    initial_store = VersionedStore.at(spark, output)
    merge_batches(initial_store, batches[:1], tanks)

    reopened_store = VersionedStore(spark, initial_store.root)
    merge_batches(reopened_store, batches, tanks)
    return reopened_store.current.read(schema.TANK_FACT.name)
