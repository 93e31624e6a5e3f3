"""A single entry point for reports to access all tables in the data model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.plans import cleaning, history, sales, star
from forecourt.plans.intake import SourceReader
from forecourt.schema import Table
from forecourt.session import run_concurrently
from forecourt.sources import catalog
from forecourt.sources.catalog import Source
from forecourt.storage import files
from forecourt.storage.lake import Lake
from forecourt.storage.scratch import materialize
from forecourt.storage.splits import estimate_shuffle_partitions

# Maps each table to the function that builds it from sources or upstream tables.
LINEAGE: dict[Table, Callable[["Registries"], DataFrame]] = {
    schema.STATIONS: lambda data: data.intake.entity(schema.STATIONS),
    schema.DISTRIBUTORS: lambda data: data.intake.entity(schema.DISTRIBUTORS),
    schema.TANKS: lambda data: data.intake.entity(schema.TANKS),
    schema.PRODUCTS: lambda data: data.intake.entity(schema.PRODUCTS),
    schema.POPULATION: lambda data: cleaning.extract_state_population(
        data[catalog.POPULATION_SHEET]
    ),
    schema.DIM_STATIONS: lambda data: star.with_sheet_fields(
        data[schema.STATIONS], data.first_sheet_rows()
    ),
    schema.DIM_DISTRIBUTORS: lambda data: star.build_distributor_dimension(
        data[schema.DISTRIBUTORS]
    ),
    schema.TANK_FACT: lambda data: star.classify_tanks(data[schema.TANKS]),
    schema.TANK_AGG: lambda data: star.aggregate_company_capacity(data[schema.TANKS]),
    schema.PRODUCT_FACT: lambda data: star.aggregate_station_products(
        data[schema.PRODUCTS], data[schema.STATIONS]
    ),
    schema.TANK_HISTORY: lambda data: history.tank_history(
        data[catalog.TANK_SNAPSHOTS],
        data.intake.extractions[schema.TANKS],
        data.intake.is_bulk(catalog.TANK_SNAPSHOTS),
    ),
    schema.SALES_FACT: lambda data: sales.monthly_sales(
        data[catalog.STATION_SALES], data[schema.DIM_STATIONS]
    ),
}


class Registries:
    """A folder's DataFrames, indexed by source or table: `Registries(spark, folder)[DIM_STATIONS]`.

    If the folder is a lake populated by a refresh, tables are read from storage. If it holds raw tables
    or landing files, tables are lazy plans over them, and Spark computes only what a report needs. Sources
    are read with the given SourceReader `options`, which default to the session config.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        self.intake = SourceReader(spark, folder, **options)
        self._spark = spark
        self._folder = folder
        self.is_lake = files.exists(spark, f"{folder}/interim")
        self._frames: dict[Source | Table, DataFrame] = {}
        self._pinned: set[Table] = set()

    def __getitem__(self, dataset: Source | Table) -> DataFrame:
        if dataset not in self._frames:
            self._frames[dataset] = self._open(dataset)
        return self._frames[dataset]

    def pin(self, *tables: Table) -> "Registries":
        """Materialize tables for reuse. This is a no-op for a lake, whose tables are already bound to their files."""
        if not self.is_lake:
            materialized = run_concurrently(
                self._spark, materialize, [self[table] for table in tables]
            )
            self._frames.update(zip(tables, materialized))
            self._pinned.update(tables)
        return self

    def unrounded(self, table: Table) -> DataFrame:
        """Return a table as built from its inputs, before numeric columns are cast to their declared types."""
        return (
            LINEAGE[table](self) if table in schema.TRANSFORMED_TABLES else self[table]
        )

    def first_sheet_rows(self) -> DataFrame:
        """Return the first product row, in sheet order, for each station code."""
        if self.is_lake or schema.PRODUCTS in self._pinned:
            return star.first_sheet_rows(self[schema.PRODUCTS])
        # Selection depends only on the station code and row position, so clean just the selected rows.
        extraction = self.intake.extractions[schema.PRODUCTS]
        valid_df = extraction.screen(self[catalog.STATION_PRODUCTS]).filter(
            "reason IS NULL"
        )
        with_clean_code = valid_df.withColumn(
            "codigo_isimp", F.expr(extraction.rules["codigo_isimp"])
        )
        return extraction.clean(star.first_sheet_rows(with_clean_code))

    def history_by_tank(self) -> DataFrame:
        """Return the tank history for per-tank windows, scaling the partition count to bound partition size."""
        history_df = self[schema.TANK_HISTORY]
        num_partitions = estimate_shuffle_partitions(
            history_df if self.is_lake else self[catalog.TANK_SNAPSHOTS]
        )
        if num_partitions <= self._spark.sparkContext.defaultParallelism:
            return history_df
        return history_df.repartition(num_partitions, *schema.TANK_SORT_KEY)

    def warehouse(self) -> dict[Table, DataFrame]:
        """Return the six star schema tables, before any rows are rejected at load time."""
        return {table: self[table] for table in schema.WAREHOUSE_TABLES}

    def _open(self, dataset: Source | Table) -> DataFrame:
        if isinstance(dataset, Source):
            return self.intake.raw(dataset)
        if self.is_lake:
            return Lake(self._spark, self._folder).read(dataset)
        df = LINEAGE[dataset](self)
        return dataset.conform(df) if dataset in schema.TRANSFORMED_TABLES else df
