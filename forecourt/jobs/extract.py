"""Extract layer: clean each source and write it to the lake as an entity.

`options` are passed to SourceReader: the source `mode`, the snapshot `date_formats`, and `verify_ids`.
"""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from forecourt import schema
from forecourt.jobs.history import store_history
from forecourt.jobs.tally import ObservedMetrics, log, report
from forecourt.operators.best_row import DuplicateCandidates, find_duplicate_keys
from forecourt.operators.spreading import ensure_parallelism
from forecourt.plans import cleaning, history
from forecourt.plans.cleaning import Extraction
from forecourt.plans.intake import SourceReader
from forecourt.schema import Table
from forecourt.session import run_concurrently
from forecourt.sources.catalog import POPULATION_SHEET, TANK_SNAPSHOTS
from forecourt.storage.files import ManagedFolders
from forecourt.storage.lake import Lake, row_counts
from forecourt.storage.scratch import shared_folder
from forecourt.vocabulary import STATE_CODES

# Per-entity metrics logged in addition to row counts.
_ENTITY_METRICS = {
    schema.DISTRIBUTORS: {"authorized": "count_if(situacao = 'AUTORIZADA')"},
    schema.TANKS: {"capacity_m3": "round(sum(tancagem_m3), 2)"},
    schema.PRODUCTS: {
        "with_coordinates_pct": "round(100 * avg(int(isnotnull(latitude + longitude))), 1)"
    },
    schema.POPULATION: {
        "states": "count(*)",
        "population": "try_sum(populacao_estimada)",
    },
}


def store_entity(
    lake: Lake, extraction: Extraction, raw: DataFrame, bulk: bool = False
) -> DataFrame:
    """Overwrite an entity with the cleaned `raw` rows and log dropped row counts in a single pass.

    Set `bulk` for large, mostly outdated input: a narrow pre-scan limits the shuffle to the latest rows per key.
    """
    if bulk:
        extraction = extraction.uncondensed()
    if not extraction.key:
        # Entities without a key are never shuffled, so a single file would be cleaned and written by a single task.
        raw = ensure_parallelism(raw)
    validated = _validate_with_metrics(extraction, raw)
    valid_df = (
        extraction.newest_valid(validated.rows, raw)
        if bulk
        else extraction.valid(validated.rows)
    )
    return _write_valid_rows(lake, extraction, validated, valid_df)


def _validate_with_metrics(extraction: Extraction, raw: DataFrame) -> ObservedMetrics:
    valid_ids_expr = f"coalesce(sum(IF({extraction.faults['cnpj']}, 0, copies)), 0)"
    return ObservedMetrics(
        extraction.screen(raw), extraction.drop_counts() | {"valid_ids": valid_ids_expr}
    )


def _write_valid_rows(
    lake: Lake, extraction: Extraction, validated: ObservedMetrics, valid_df: DataFrame
) -> DataFrame:
    deduplicated_df = extraction.deduplicate(valid_df)
    observed = ObservedMetrics(
        deduplicated_df,
        {"final_rows": "count(*)", **_ENTITY_METRICS.get(extraction.table, {})},
    )
    stored_df = lake.write(extraction.table, observed.rows)

    input_metrics = validated.figures()
    output_metrics = observed.figures()
    valid_count = input_metrics["raw_rows"] - sum(
        input_metrics[f"bad_{check}"] for check in extraction.checks
    )
    lake.write_figures(extraction.table, input_metrics)
    report(
        extraction.table.entity,
        {
            **input_metrics,
            "repeats": valid_count - output_metrics["final_rows"],
            **output_metrics,
        },
    )
    return stored_df


def _write_tanks_and_history(lake: Lake, intake: SourceReader, raw: DataFrame) -> None:
    """Overwrite the tank and history tables from bulk snapshots, reading the candidate rows for both in one pass."""
    extraction = intake.extractions[schema.TANKS].uncondensed()
    temp_folders = ManagedFolders(lake.spark)
    scratch = Lake(lake.spark, temp_folders.new(shared_folder(lake.spark), "snapshots"))
    duplicate_keys = find_duplicate_keys(
        history.valid_snapshots(raw, extraction), history.RECORD_KEY
    )
    validated = _validate_with_metrics(extraction, raw)
    candidates = scratch.write_folder(
        "competing",
        history.candidate_snapshots(validated.rows, raw, extraction, duplicate_keys),
    )
    store_history(lake, intake, repeats=DuplicateCandidates(duplicate_keys, candidates))
    _write_valid_rows(lake, extraction, validated, candidates.drop(history.MONTH))
    temp_folders.remove_all_but(set())


def store_population(lake: Lake, sheet: DataFrame) -> DataFrame:
    """Overwrite the state population table, warning if the sheet does not cover all 27 states."""
    observed = ObservedMetrics(
        cleaning.extract_state_population(sheet), _ENTITY_METRICS[schema.POPULATION]
    )
    stored_df = lake.write(schema.POPULATION, observed.rows)
    metrics = observed.figures()
    report(schema.POPULATION.entity, metrics)
    if metrics["states"] != len(STATE_CODES):
        log.warning(
            "The population sheet gives %d states instead of %d.",
            metrics["states"],
            len(STATE_CODES),
        )
    return stored_df


def extract_into(
    lake: Lake,
    intake: SourceReader,
    tables: Sequence[Table],
    with_history: bool = False,
) -> Lake:
    """Overwrite the given entities. All sources are opened first, so a missing one fails before any write.

    Extracting tanks also rebuilds their history if it is requested or already exists, so it never goes stale.
    """
    jobs = []
    with_history = schema.TANKS in tables and (
        with_history or lake.has(schema.TANK_HISTORY)
    )
    if with_history and intake.is_bulk(TANK_SNAPSHOTS):
        jobs.append(
            partial(_write_tanks_and_history, lake, intake, intake.raw(TANK_SNAPSHOTS))
        )
        tables = [table for table in tables if table is not schema.TANKS]
    elif with_history:
        jobs.append(partial(store_history, lake, intake))
    # Schedule the tank table first because it is by far the largest.
    for table in sorted(tables, key=lambda table: table is not schema.TANKS):
        if extraction := intake.extractions.get(table):
            bulk = table is schema.TANKS and intake.is_bulk(extraction.source)
            jobs.append(
                partial(
                    store_entity, lake, extraction, intake.raw(extraction.source), bulk
                )
            )
        else:
            jobs.append(partial(store_population, lake, intake.raw(POPULATION_SHEET)))
    run_concurrently(lake.spark, call, jobs)
    return lake


def prepare_lake(
    spark: SparkSession, folder: str, output: str | None, *tables: Table, **options
) -> Lake:
    """Extract `tables` from `folder` into the lake at `output`, or a new lake, and return it."""
    return extract_into(
        Lake.at(spark, output), SourceReader(spark, folder, **options), tables
    )


def extract_stations(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Store the latest valid record for each company ID in the station registry."""
    return prepare_lake(spark, folder, output, schema.STATIONS, **options).read(
        schema.STATIONS
    )


def extract_distributors(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Store the distinct valid status records from the distributor registry."""
    return prepare_lake(spark, folder, output, schema.DISTRIBUTORS, **options).read(
        schema.DISTRIBUTORS
    )


def extract_tanks(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Store the latest record for each physical tank."""
    return prepare_lake(spark, folder, output, schema.TANKS, **options).read(
        schema.TANKS
    )


def extract_station_products(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Store the product sheet with typed capacities, nozzles and coordinates."""
    return prepare_lake(spark, folder, output, schema.PRODUCTS, **options).read(
        schema.PRODUCTS
    )


def extract_population(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Store the population of each state found in the population sheet."""
    return prepare_lake(spark, folder, output, schema.POPULATION, **options).read(
        schema.POPULATION
    )


def run_extract(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Store all five entities and return their row counts."""
    return count_extracted_rows(
        prepare_lake(spark, folder, output, *schema.EXTRACTED_TABLES, **options)
    )


def count_extracted_rows(lake: Lake) -> DataFrame:
    """Return `entity` and `row_count` for each table in the extract layer."""
    return row_counts(
        {table.entity: lake.read(table) for table in schema.EXTRACTED_TABLES}, "entity"
    )
