"""Compute and store the dashboard's result sets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt import schema
from forecourt.dashboard import capacity, market, overview, station_map
from forecourt.plans.registries import Registries
from forecourt.schema import Table
from forecourt.session import run_concurrently
from forecourt.storage.lake import row_counts
from forecourt.storage.versioned import VersionedStore


def build_dashboard_results(tables: Mapping[Table, DataFrame]) -> dict[str, DataFrame]:
    """Build the dashboard's ten result sets from the six star schema tables."""
    stations = tables[schema.DIM_STATIONS]
    distributors = tables[schema.DIM_DISTRIBUTORS]
    companies = tables[schema.TANK_AGG]
    return {
        "kpis": overview.compute_kpis(stations, distributors, companies),
        "density_per_capita": overview.compute_state_density(
            stations, tables[schema.POPULATION]
        ),
        "top_brands": overview.rank_brands(stations),
        "map_points": station_map.build_map_points(stations),
        "top_companies": capacity.rank_companies(companies),
        "capacity_by_segment": capacity.compute_segment_shares(companies),
        "capacity_by_product": capacity.compute_product_group_shares(companies),
        "infra_market": market.inflated_presence(distributors, stations, companies),
        "distributor_list": station_map.list_supplier_names(stations),
        "product_coverage": capacity.rank_products(tables[schema.PRODUCT_FACT]),
    }


def dashboard_refresh(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Overwrite the ten result sets in a single commit and return their row counts.

    The star schema is materialized first, so all results come from a consistent snapshot. Its six tables
    remain available as temp views in the session.
    """
    registries = Registries(spark, folder, **options)
    registries.pin(
        schema.TANKS, schema.STATIONS, schema.POPULATION, schema.DIM_DISTRIBUTORS
    )
    snapshot = registries.pin(
        schema.DIM_STATIONS, schema.TANK_AGG, schema.PRODUCT_FACT
    ).warehouse()
    for table, df in snapshot.items():
        df.createOrReplaceTempView(table.name)

    store = VersionedStore.at(spark, output)
    draft = store.draft()
    results = build_dashboard_results(snapshot)
    stored_dfs = run_concurrently(
        spark, lambda name: draft.replace(name, results[name]), results
    )
    store.commit(draft)
    return row_counts(dict(zip(results, stored_dfs)), "result_name")
