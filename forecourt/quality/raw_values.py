"""Audit the parsing and validation of raw CNPJs (company IDs), dates, numbers and coordinates."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import total
from forecourt.functions.identifiers import (
    clean_cnpj,
    formatted_cnpj,
    has_valid_check_digits,
    is_scientific,
)
from forecourt.functions.sql_text import quote_all
from forecourt.functions.parsing import (
    coordinate,
    date_in_formats,
    day_first_date,
    number,
)
from forecourt.operators.best_row import most_frequent
from forecourt.operators.stacking import union_with_label
from forecourt.plans.registries import Registries
from forecourt.sources import catalog

Parser = Callable[[str], Column]

# The snapshot date is also parsed, but is added separately because its formats are configurable.
TYPED_COLUMNS = {
    catalog.STATION_REGISTRY: {
        "data_publicacao": day_first_date,
        "data_vinculacao": day_first_date,
    },
    catalog.DISTRIBUTOR_REGISTRY: {
        "inicio_situacao": day_first_date,
        "data_publicacao": day_first_date,
    },
    catalog.TANK_SNAPSHOTS: {"tancagem_m3": number},
    catalog.STATION_PRODUCTS: {
        "data_publicacao": day_first_date,
        "data_vinculacao_distribuidor": day_first_date,
        "tancagem_m3": number,
        "qtde_bico": number,
        "latitude": coordinate,
        "longitude": coordinate,
    },
}


def with_cnpj_validation(df: DataFrame) -> DataFrame:
    """Add the normalized form of `raw_cnpj`, validation flags and `strict_cnpj`, which is null if validation fails."""
    return (
        df.withColumns(
            {"cnpj": clean_cnpj("raw_cnpj"), "scientific": is_scientific("raw_cnpj")}
        )
        .withColumn("check_ok", has_valid_check_digits("cnpj"))
        .withColumn(
            "strict_cnpj", F.expr("IF(check_ok AND NOT scientific, cnpj, NULL)")
        )
    )


def count_parse_failures(raw_df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Count missing, parsed and unparseable values per column, and report the most frequent unparseable value."""
    stack_args = ", ".join(
        f"'{name}', isnull({name}), IF(isnull(typed_{name}), {name}, NULL)"
        for name in parsers
    )
    counts_df = (
        raw_df.withColumns(
            {f"typed_{name}": parse(name) for name, parse in parsers.items()}
        )
        .selectExpr(
            f"stack({len(parsers)}, {stack_args}) AS (column_name, is_missing, lost)"
        )
        .groupBy("column_name", "is_missing", "lost")
        .count()
    )
    # Add zero-count rows so every column is reported even when the source is empty.
    zero_counts = raw_df.sparkSession.sql(
        f"SELECT explode(array({quote_all(parsers)})), true, string(NULL), 0L"
    )
    return (
        counts_df.union(zero_counts)
        .groupBy("column_name")
        .agg(
            total("count", where="is_missing").alias("missing"),
            total("count", where="NOT is_missing AND lost IS NULL").alias("parsed"),
            total("count", where="lost IS NOT NULL").alias("unreadable"),
            most_frequent("lost", "count").alias("commonest_unreadable"),
        )
    )


def cnpj_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize, validate and format every distinct raw CNPJ in each registry.

    Flags CNPJs with invalid check digits or corrupted by scientific notation, both of which cleaning accepts.
    """
    registries = Registries(spark, folder)
    raw_cnpjs = {
        source.name: registries[source].selectExpr("cnpj AS raw_cnpj").dropna()
        for source in catalog.REGISTRIES
    }
    grouped = union_with_label(raw_cnpjs, "source_table").groupBy(
        "source_table", "raw_cnpj"
    )
    return with_cnpj_validation(
        grouped.agg(F.count("*").alias("row_count"))
    ).withColumn("formatted", formatted_cnpj("cnpj"))


def field_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many raw dates, numbers and coordinates silently become null when parsed."""
    registries = Registries(spark, folder)
    snapshot_date_parsers = {
        "data_ref": partial(
            date_in_formats,
            formats=registries.intake.extractions[schema.TANKS].date_formats,
        )
    }
    parsers_by_source = {
        **TYPED_COLUMNS,
        catalog.TANK_SNAPSHOTS: snapshot_date_parsers
        | TYPED_COLUMNS[catalog.TANK_SNAPSHOTS],
    }
    parse_failures = {
        source.name: count_parse_failures(registries[source], parsers)
        for source, parsers in parsers_by_source.items()
    }
    return union_with_label(parse_failures, "source_table")
