"""Check name consistency across registries: supplier-to-distributor matches and municipality spellings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.text import is_one_of
from forecourt.operators.best_row import most_frequent
from forecourt.operators.edit_distance import edit_distance_join
from forecourt.operators.lookup import lookup
from forecourt.operators.spreading import ensure_parallelism
from forecourt.operators.stacking import union_all
from forecourt.plans.cleaning import EXTRACTIONS
from forecourt.plans.registries import Registries
from forecourt.storage.scratch import materialize
from forecourt.vocabulary import UNBRANDED


def brand_counts(stations: DataFrame, distributors: DataFrame) -> DataFrame:
    """Count stations, distributors and active distributors per normalized brand name in either input."""
    station_brands = stations.selectExpr("vinculacao_distribuidor_norm AS brand")
    distributor_brands = distributors.selectExpr(
        "nome_reduzido_norm AS brand", "is_ativa"
    )
    return (
        union_all([station_brands, distributor_brands])
        .groupBy("brand")
        .agg(
            F.expr("count_if(is_ativa IS NULL) AS stations"),
            F.count("is_ativa").alias("distributors"),
            F.count_if("is_ativa").alias("active_distributors"),
        )
        .dropna(subset=["brand"])
    )


def suggest_spellings(brands: DataFrame) -> DataFrame:
    """Suggest the closest distributor name within edit distance 2 for each unmatched supplier in `brand_counts`."""
    brands = ensure_parallelism(materialize(brands))
    unmatched_df = (
        brands.filter("distributors = 0")
        .filter(~is_one_of("brand", UNBRANDED))
        .select("brand", "stations")
    )
    distributor_brands = brands.filter("distributors > 0").selectExpr("brand AS target")
    suggestions = (
        edit_distance_join(
            unmatched_df.selectExpr("brand AS probe"), distributor_brands
        )
        .groupBy(F.col("probe").alias("brand"))
        .agg(
            F.expr("min_by(target, struct(edits, target)) AS suggestion"),
            F.min("edits").alias("edits"),
            F.count("*").alias("candidates"),
        )
    )
    return lookup(unmatched_df, suggestions, ["brand"]).fillna({"candidates": 0})


def distinct_towns(entities: Sequence[DataFrame]) -> DataFrame:
    """Return one row per municipality across the entities, with its most frequent spelling."""
    municipality_key = ("uf", "municipio_norm")
    combined_df = union_all(
        df.selectExpr(*municipality_key, "municipio", f"{1 << index} AS source")
        for index, df in enumerate(entities)
    )
    return (
        combined_df.groupBy(*municipality_key, "municipio")
        .agg(F.count("*").alias("mentions"), F.bit_or("source").alias("source_bits"))
        .dropna(subset=list(municipality_key))
        .groupBy(*municipality_key)
        .agg(
            most_frequent("municipio", "mentions").alias("municipio"),
            F.count("*").alias("spellings"),
            F.expr("bit_count(bit_or(source_bits)) AS sources"),
            F.sum("mentions").alias("row_count"),
        )
    )


def _load_brand_counts(spark: SparkSession, folder: str) -> DataFrame:
    registries = Registries(spark, folder)
    return brand_counts(
        registries[schema.DIM_STATIONS], registries[schema.DIM_DISTRIBUTORS]
    )


def brand_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each station supplier matches a distributor by normalized name."""
    return (
        _load_brand_counts(spark, folder)
        .filter("stations > 0")
        .selectExpr("*", "distributors > 0 AS matched")
    )


def brand_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match misspelt supplier names to the most likely distributor."""
    return suggest_spellings(_load_brand_counts(spark, folder))


def town_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate municipalities across all registries, ignoring case, accents and surrounding whitespace."""
    registries = Registries(spark, folder)
    return distinct_towns([registries[extraction.table] for extraction in EXTRACTIONS])
