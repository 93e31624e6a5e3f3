"""Market share, seasonality and days of stock cover, based on station-reported sales volumes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import ratio
from forecourt.operators.lookup import lookup, salted_lookup
from forecourt.operators.medians import exact_medians
from forecourt.plans.registries import Registries
from forecourt.plans.sales import SERIES_KEY
from forecourt.storage.scratch import materialize
from forecourt.vocabulary import NO_BRAND, NOT_REPORTED

MARKET_KEYS = ("regiao", "produto_norm", "sales_month")
# Bucket width, in days, used to compute the exact median days of cover.
COVER_BUCKET_DAYS = 1 / 1024


def compute_market_shares(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Aggregate volume by region, fuel, month and distributor, with market share and a monthly seasonal index.

    `supplier_kind` is 'distributor' if the supplier's normalized name matches the distributor registry.
    All other volume counts towards the market with a null `distribuidora`, as 'unbranded', 'unreported', or
    'unmatched' (named but not registered). `seasonal_index` is the mean volume per reporting station for the
    region and fuel in that month of the year, divided by the same figure for an average month.
    """
    brands = distributors.groupBy(F.col("nome_reduzido_norm").alias("brand")).agg(
        F.max("is_ativa").alias("is_ativa")
    )
    supplier_sales = sales.groupBy(
        *MARKET_KEYS, F.col("vinculacao_distribuidor_norm").alias("brand")
    ).agg(F.count("*").alias("stations"), F.sum("volume_m3").alias("m3"))
    supplier_kind_sql = f"""
        CASE WHEN brand = '{NO_BRAND}' THEN 'unbranded'
             WHEN coalesce(brand, '') IN ('', '{NOT_REPORTED}') THEN 'unreported'
             WHEN is_ativa IS NULL THEN 'unmatched'
             ELSE 'distributor'
        END"""
    source_by_alias = {"distribuidora": "brand", "is_ativa": "is_ativa"}
    supplier_cols = (
        F.expr(f"IF(supplier_kind = 'distributor', {source}, NULL) AS {alias}")
        for alias, source in source_by_alias.items()
    )
    volumes = materialize(
        lookup(supplier_sales, brands, ["brand"])
        .withColumn("supplier_kind", F.expr(supplier_kind_sql))
        .groupBy(*MARKET_KEYS, "supplier_kind", *supplier_cols)
        .agg(F.sum("stations").alias("stations"), F.sum("m3").alias("m3"))
    )
    # Each series has one row per month, so the date range bounds these window partitions.
    series_window = Window.partitionBy(*MARKET_KEYS[:2])
    season_window = Window.partitionBy(*MARKET_KEYS[:2], F.month("sales_month"))
    demand = volumes.groupBy(*MARKET_KEYS).agg(
        F.sum("m3").alias("demand"), ratio("sum(m3)", "sum(stations)").alias("mean")
    )
    demand = demand.withColumn("weight", 1 / F.count("*").over(season_window))
    baseline = F.sum(F.col("mean") * F.col("weight")).over(series_window) / F.sum(
        "weight"
    ).over(series_window)
    demand = demand.withColumn(
        "seasonal_index", F.try_divide(F.avg("mean").over(season_window), baseline)
    )
    return lookup(volumes, demand, MARKET_KEYS, nulls_match=True).select(
        *volumes.drop("m3").columns,
        F.expr("double(m3) AS volume_m3"),
        ratio("m3", "demand").alias("market_share"),
        "seasonal_index",
    )


def compute_days_of_cover(sales: DataFrame, product_fact: DataFrame) -> DataFrame:
    """Compute full-tank days of cover per station and fuel at average and peak demand, with the state median."""
    days_in_month = F.day(F.last_day("sales_month"))
    demand = sales.groupBy(*SERIES_KEY, "uf").agg(
        F.count("*").alias("months"),
        (F.sum("volume_m3").cast("double") / F.sum(days_in_month)).alias("daily_m3"),
        F.max(F.col("volume_m3").cast("double") / days_in_month).alias("peak_daily_m3"),
    )
    capacity = product_fact.groupBy(*SERIES_KEY).agg(
        F.sum("tancagem_m3").cast("double").alias("capacity_m3")
    )
    cover_exprs = (
        f"IF(capacity_m3 > 0, try_divide(capacity_m3, {prefix}daily_m3), NULL) AS {prefix}cover_days"
        for prefix in ("", "peak_")
    )
    station_cover = materialize(
        lookup(demand, capacity, SERIES_KEY).selectExpr("*", *cover_exprs)
    )
    market_keys = ["uf", "produto_norm"]
    medians = exact_medians(
        station_cover, market_keys, ["cover_days"], COVER_BUCKET_DAYS, nulls_match=True
    )
    medians = medians.selectExpr(*market_keys, "cover_days AS state_cover_days")
    return salted_lookup(
        station_cover, medians, market_keys, ["codigo_isimp"], nulls_match=True
    )


def sold_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each distributor's share of fuel sales by region and month, with demand seasonality."""
    registries = Registries(spark, folder)
    return compute_market_shares(
        registries[schema.SALES_FACT], registries[schema.DIM_DISTRIBUTORS]
    )


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full-tank days of cover per station and fuel, alongside the state median."""
    registries = Registries(spark, folder)
    return compute_days_of_cover(
        registries[schema.SALES_FACT], registries[schema.PRODUCT_FACT]
    )
