"""Store the monthly sales volume fact table and quarantine invalid declarations."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from forecourt import schema
from forecourt.plans import sales
from forecourt.plans.registries import Registries
from forecourt.session import run_concurrently
from forecourt.sources.catalog import STATION_SALES
from forecourt.storage.lake import Lake

QUARANTINE_PATH = "quarantine/vendas"


def write_sales(lake: Lake, raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Overwrite the sales fact and quarantine tables, and return the stored fact table."""
    writes = (
        partial(lake.write, schema.SALES_FACT, sales.monthly_sales(raw, stations)),
        partial(
            lake.write_folder,
            QUARANTINE_PATH,
            sales.find_invalid_declarations(raw, stations),
        ),
    )
    return run_concurrently(lake.spark, call, writes)[0]


def station_sales_fact(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Store monthly sales by station and fuel with corrections applied, and quarantine invalid rows."""
    registries = Registries(spark, folder, **options).pin(schema.DIM_STATIONS)
    return write_sales(
        Lake.at(spark, output),
        registries[STATION_SALES],
        registries[schema.DIM_STATIONS],
    )
