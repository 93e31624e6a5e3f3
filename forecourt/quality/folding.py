"""Profile non-ASCII characters in registry names and check how ASCII folding handles them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import folded
from forecourt.operators.stacking import union_with_label
from forecourt.plans.registries import Registries
from forecourt.sources import catalog

# Raw columns that are ASCII-folded during extraction.
FOLDED_COLUMNS = {
    catalog.STATION_REGISTRY: ("municipio",),
    catalog.DISTRIBUTOR_REGISTRY: ("municipio", "nome_reduzido", "situacao"),
    catalog.TANK_SNAPSHOTS: (
        "municipio",
        "segmento",
        "detalhe_instalacao",
        "tipo_unidade",
        "grupo_produtos",
    ),
    catalog.STATION_PRODUCTS: ("municipio", "vinculacao_distribuidor", "produto"),
}


def _non_ascii_spellings(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = raw_df.unpivot([], list(columns), "column_name", "spelling")
    return unpivoted_df.filter("octet_length(spelling) > length(spelling)")


def profile_non_ascii_characters(
    spellings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows and distinct spellings per key and non-ASCII character, and report the folded replacement."""
    explode_expr = r"explode(array_distinct(regexp_extract_all(spelling, r'[^\x00-\x7F]', 0))) AS character"
    grouped = (
        spellings.groupBy(*keys, "spelling")
        .count()
        .selectExpr("*", explode_expr)
        .groupBy(*keys, "character")
    )
    character_stats = grouped.agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("spellings"),
        F.min("spelling").alias("example"),
    )
    # Wrap the character in letters so it is not trimmed as whitespace.
    return character_stats.withColumn(
        "between", folded("concat('A', character, 'A')")
    ).selectExpr(
        *keys,
        "ascii(character) AS code_point",
        "row_count",
        "spellings",
        "example",
        "substr(between, 2, length(between) - 2) AS replacement",
        "octet_length(between) > length(between) AS unfolded",
    )


def folding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report every non-ASCII character in the names used for matching, and whether folding converts it to ASCII."""
    registries = Registries(spark, folder)
    spellings = {
        source.name: _non_ascii_spellings(registries[source], columns)
        for source, columns in FOLDED_COLUMNS.items()
    }
    return profile_non_ascii_characters(
        union_with_label(spellings, "source_table"), ["source_table", "column_name"]
    )
