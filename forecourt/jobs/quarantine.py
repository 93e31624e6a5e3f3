"""Quarantine the raw rows that extraction rejects, so they can be reported to their publisher."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schema
from forecourt.operators.stacking import union_with_label
from forecourt.plans.cleaning import Extraction
from forecourt.plans.intake import SourceReader
from forecourt.session import run_concurrently
from forecourt.storage.lake import Lake


def find_invalid_rows(extraction: Extraction, raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with all raw columns and the first failed check as `reason`."""
    return (
        extraction.with_reason(extraction.prepare(raw))
        .filter("reason IS NOT NULL")
        .select(*raw.columns, "reason")
    )


def rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Write one quarantine table per registry and return each row's entity, reason and identifying fields."""
    lake = Lake.at(spark, output)
    reader = SourceReader(spark, folder, **options)
    raw_dfs = {
        extraction: reader.raw(extraction.source)
        for extraction in reader.extractions.values()
    }

    def write_quarantine_table(extraction: Extraction) -> tuple[str, DataFrame]:
        entity = extraction.table.entity
        stored_df = lake.write_folder(
            f"quarantine/{entity}", find_invalid_rows(extraction, raw_dfs[extraction])
        )
        is_tanks = extraction.table is schema.TANKS
        code_col, date_col = (
            ("cod_instalacao", "data_ref")
            if is_tanks
            else ("codigo_isimp", "data_publicacao")
        )
        columns = (
            "reason",
            f"{code_col} AS raw_code",
            f"{date_col} AS raw_date",
            "cnpj AS raw_cnpj",
            "uf AS raw_uf",
        )
        return entity, stored_df.selectExpr(*columns)

    return union_with_label(
        dict(run_concurrently(spark, write_quarantine_table, raw_dfs)), "entity"
    )
