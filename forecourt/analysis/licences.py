"""Distributor licence history and point-in-time authorization checks for station brands."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import total
from forecourt.functions.text import folded
from forecourt.operators.best_row import latest_per_key
from forecourt.operators.lookup import lookup
from forecourt.operators.stacking import union_all
from forecourt.plans import star
from forecourt.plans.registries import Registries
from forecourt.storage.scratch import materialize


def build_status_periods(distributors: DataFrame) -> DataFrame:
    """Return one row per company and status period. `valid_to` is exclusive, and null for the latest period."""
    records = distributors.selectExpr(
        "cnpj", "inicio_situacao AS valid_from", "data_publicacao", "situacao"
    )
    # Deduplicate to one row per company and day, so the date range bounds each window partition.
    daily_status = latest_per_key(
        records.dropna(subset=["valid_from"]), ["cnpj", "valid_from"], "data_publicacao"
    )
    company_window = Window.partitionBy("cnpj").orderBy("valid_from")
    status = F.struct("situacao")
    return (
        daily_status.withColumn(
            "starts", ~status.eqNullSafe(F.lag(status).over(company_window))
        )
        .filter("starts")
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(company_window),
                "is_ativa": star.is_active("situacao"),
            }
        )
        .select("cnpj", "valid_from", "valid_to", "situacao", "is_ativa")
    )


def check_brand_authorization(
    stations: DataFrame, distributors: DataFrame, periods: DataFrame
) -> DataFrame:
    """For each distributor-branded station, count the brand's branches and those active on its affiliation date.

    To avoid joining stations to individual branches, compute a running total of activations and deactivations
    per brand and look it up on each station's affiliation date.
    """
    join_keys = ["brand", "data_vinculacao"]
    affiliations = materialize(
        stations.select("cnpj", folded("bandeira").alias("brand"), "data_vinculacao")
    ).dropna()
    branches = distributors.selectExpr("cnpj", "nome_reduzido_norm AS brand")
    status_changes = (
        periods.filter("is_ativa")
        .join(branches, "cnpj")
        .selectExpr(
            "brand",
            "stack(2, valid_from, 1, valid_to, -1) AS (data_vinculacao, change)",
        )
        .dropna()
    )
    # Branch rows have a null date, so they sort first within their brand.
    brand_window = Window.partitionBy("brand").orderBy("data_vinculacao")
    running_totals = (
        union_all(
            [
                affiliations.select(*join_keys),
                status_changes,
                branches.selectExpr("brand", "1 AS branch"),
            ]
        )
        .groupBy(*join_keys)
        .agg(total("branch").alias("branch"), total("change").alias("change"))
        .withColumns(
            {
                "branches": F.sum("branch").over(brand_window),
                "active_branches": F.sum("change").over(brand_window),
            }
        )
        .filter("branches > 0")
    )
    return lookup(affiliations, running_totals, join_keys, "inner").selectExpr(
        "cnpj",
        *join_keys,
        "branches",
        "active_branches",
        "active_branches > 0 AS authorized"
    )


def distributor_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Convert distributor status records into validity periods without gaps or overlaps."""
    return build_status_periods(Registries(spark, folder)[schema.DISTRIBUTORS])


def station_link_authorization(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each station's brand had an authorized distributor on the affiliation date."""
    registries = Registries(spark, folder).pin(schema.DISTRIBUTORS)
    periods = build_status_periods(registries[schema.DISTRIBUTORS])
    return check_brand_authorization(
        registries[schema.STATIONS], registries[schema.DIM_DISTRIBUTORS], periods
    )
