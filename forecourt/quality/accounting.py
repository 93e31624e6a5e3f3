"""Row count reconciliation and completeness metrics for the data model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.operators.lookup import lookup
from forecourt.operators.stacking import union_all, union_with_label
from forecourt.plans import star
from forecourt.plans.cleaning import Extraction
from forecourt.plans.registries import Registries

# Model metrics: plain aggregates, and conditional row counts that are also reported as percentages.
AMOUNT_METRICS = {
    schema.DIM_STATIONS: {"stations": "count(*)"},
    schema.DIM_DISTRIBUTORS: {"distributors": "count(*)"},
    schema.TANK_FACT: {"tanks": "count(*)"},
    schema.TANK_AGG: {"capacity_m3": "sum(tancagem_total_m3)"},
    schema.PRODUCT_FACT: {
        "fact_stations": "count(DISTINCT codigo_isimp)",
        "fact_products": "count(DISTINCT produto_norm)",
    },
    schema.POPULATION: {
        "states": "count(*)",
        "population": "sum(cast(populacao_estimada AS decimal(19, 0)))",
    },
}
SHARE_METRICS = {
    schema.DIM_STATIONS: {
        "no_latitude": "latitude IS NULL",
        "no_supplier": "vinculacao_distribuidor IS NULL",
    },
    schema.DIM_DISTRIBUTORS: {"active": "is_ativa"},
    schema.DISTRIBUTORS: {"autorizada": "situacao = 'AUTORIZADA'"},
    schema.TANK_FACT: {"distribution_tanks": "is_distribuicao"},
}


def reconcile_row_counts(extraction: Extraction, raw_df: DataFrame) -> DataFrame:
    """Return a single row counting invalid rows by reason, duplicates and retained rows.

    The retained count equals the number of distinct valid keys, so no ranking is needed and only the key is cleaned.
    """
    df = extraction.clean(
        extraction.with_reason(extraction.prepare(raw_df)), "reason", "1 AS copies"
    )
    if extraction.key:
        df = df.groupBy(*extraction.key, "reason").agg(F.count("*").alias("copies"))
    return df.selectExpr(
        *(
            f"{count_expr} AS {name}"
            for name, count_expr in extraction.drop_counts().items()
        ),
        "coalesce(sum(copies - 1) FILTER (WHERE reason IS NULL), 0) AS repeats",
        "count_if(reason IS NULL) AS final_rows",
    )


def _compute_metrics(
    df: DataFrame,
    amounts: Mapping[str, str],
    shares: Mapping[str, str],
    weight: str = "1",
) -> DataFrame:
    """Return one row per aggregate in `amounts`, and one with a count and percentage per condition in `shares`.

    For `shares`, each input row is weighted by the SQL expression `weight`.
    """
    aggregates = {
        **amounts,
        **{
            name: f"sum(IF({condition}, {weight}, 0))"
            for name, condition in shares.items()
        },
    }
    metrics_df = df.selectExpr(
        f"sum({weight}) AS all_rows",
        *(f"double(coalesce({sql}, 0)) AS {name}" for name, sql in aggregates.items()),
    )
    stack_args = [f"'{name}', {name}, double(NULL)" for name in amounts]
    stack_args += [
        f"'{name}', {name}, try_divide(100 * {name}, all_rows)" for name in shares
    ]
    return metrics_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (metric, amount, pct)"
    )


def _sheet_metrics(products: DataFrame, stations: DataFrame) -> DataFrame:
    counts_df = products.groupBy(
        "codigo_isimp", F.isnotnull("latitude").alias("has_latitude")
    ).count()
    known_codes = star.station_codes(stations).withColumn("registered", F.lit(True))
    shares = {
        "sheet_with_latitude": "has_latitude",
        "sheet_orphans": "registered IS NULL",
    }
    return _compute_metrics(
        lookup(counts_df, known_codes, ["codigo_isimp"]), {}, shares, weight="count"
    )


def model_metrics(registries: Registries) -> DataFrame:
    """Return each metric's name and amount, plus the percentage of table rows for conditional counts."""
    table_metrics = (
        _compute_metrics(
            registries[table],
            AMOUNT_METRICS.get(table, {}),
            SHARE_METRICS.get(table, {}),
        )
        for table in AMOUNT_METRICS | SHARE_METRICS
    )
    return union_all(
        [
            *table_metrics,
            _sheet_metrics(registries[schema.PRODUCTS], registries[schema.STATIONS]),
        ]
    )


def extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the raw row counts of the four registries into invalid, duplicate and retained rows."""
    registries = Registries(spark, folder)
    row_counts = {
        table.entity: reconcile_row_counts(extraction, registries[extraction.source])
        for table, extraction in registries.intake.extractions.items()
    }
    return union_with_label(row_counts, "entity")


def model_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage, counts and totals for the cleaned data and the star schema."""
    return model_metrics(Registries(spark, folder).pin(*schema.EXTRACTED_TABLES))
