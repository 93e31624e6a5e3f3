"""Check the product sheet for internal conflicts and mismatches with the station registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.text import folded
from forecourt.operators.lookup import lookup
from forecourt.plans import star
from forecourt.plans.registries import Registries

# Station-level fields repeated on every product row; the dimension uses the first row's values.
REPEATED_FIELDS = (
    "latitude",
    "longitude",
    "vinculacao_distribuidor_norm",
    "status_pmqc",
)
# Fields present in both the registry and the product sheet.
SHARED_FIELDS = ("cnpj", "uf", "municipio_norm", "brand")


def find_unknown_codes(products: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per product sheet station code missing from the registry, including the null code."""
    return (
        star.find_orphan_products(products, stations)
        .groupBy("codigo_isimp")
        .agg(
            F.count("*").alias("sheet_rows"),
            F.countDistinct("produto_norm").alias("products"),
            F.min("linha").alias("first_linha"),
            F.min_by("cnpj", "linha").alias("cnpj"),
            F.min_by("uf", "linha").alias("uf"),
        )
    )


def find_registry_mismatches(stations: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Return one row per station and field that differs from its first sheet row, or 'no_sheet_row' if it has none."""
    sheet_df = first_rows.withColumnRenamed("vinculacao_distribuidor_norm", "brand")
    sheet_df = sheet_df.select("codigo_isimp", F.struct(*SHARED_FIELDS).alias("sheet"))
    stack_args = [
        f"'{name}', {name}, sheet.{name}, {name} != sheet.{name}"
        for name in SHARED_FIELDS
    ]
    stack_args.append("'no_sheet_row', NULL, NULL, sheet IS NULL")
    return (
        lookup(
            stations.withColumn("brand", folded("bandeira")), sheet_df, ["codigo_isimp"]
        )
        .selectExpr(
            "cnpj",
            "codigo_isimp",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field_name, registry_value, sheet_value, found)",
        )
        .filter("found")
        .select("cnpj", "field_name", "codigo_isimp", "registry_value", "sheet_value")
    )


def find_conflicting_values(products: DataFrame) -> DataFrame:
    """Return one row per station code and repeated field with multiple distinct values; null counts as a value."""
    # Most stations repeat the same values, so aggregate duplicates before unpivoting each row into four.
    variant_counts = (
        products.dropna(subset=["codigo_isimp"])
        .groupBy("codigo_isimp", *REPEATED_FIELDS)
        .agg(F.count("*").alias("copies"), F.min("linha").alias("linha"))
    )
    stack_args = ", ".join(f"'{name}', string({name})" for name in REPEATED_FIELDS)
    return (
        variant_counts.selectExpr(
            "*", f"stack({len(REPEATED_FIELDS)}, {stack_args}) AS (field_name, value)"
        )
        .groupBy("codigo_isimp", "field_name", "value")
        .agg(F.sum("copies").alias("copies"), F.min("linha").alias("linha"))
        .groupBy("codigo_isimp", "field_name")
        .agg(
            F.count("*").alias("variants"),
            F.sum("copies").alias("sheet_rows"),
            F.expr("sum(copies) - min_by(copies, linha) AS differing_rows"),
            F.expr("min_by(isnull(value), linha) AS first_is_null"),
        )
        .filter("variants > 1")
    )


def product_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Report station codes that are in the product sheet but not in the registry."""
    registries = Registries(spark, folder)
    return find_unknown_codes(registries[schema.PRODUCTS], registries[schema.STATIONS])


def registry_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-station mismatches between the station registry and the product sheet."""
    registries = Registries(spark, folder)
    return find_registry_mismatches(
        registries[schema.STATIONS], registries.first_sheet_rows()
    )


def product_sheet_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report stations with conflicting product rows, where keeping only the first row loses information."""
    return find_conflicting_values(Registries(spark, folder)[schema.PRODUCTS])
