"""Read a raw source as string columns, from either a Parquet table or landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.errors import MissingInputError, SettingsError
from forecourt.functions.text import missing_as_null
from forecourt.operators.lookup import broadcast_if_small, lookup
from forecourt.operators.ranking import with_global_row_number
from forecourt.operators.stacking import union_all
from forecourt.sources.catalog import POPULATION_SHEET, SHEET_ROW, SOURCE_FILE, Source
from forecourt.sources.landing import ARCHIVE, LandingZone
from forecourt.storage import files
from forecourt.storage.splits import is_large, read_parquet

TABLES = "tables"
FILES = "files"
MODES = (TABLES, FILES)


def read_source(
    spark: SparkSession,
    folder: str,
    source: Source,
    mode: str | None = None,
    where: str = "true",
) -> DataFrame:
    """Read the raw source rows that match `where`, replacing missing-value tokens with null.

    Mode 'tables' reads <folder>/<source>.parquet; mode 'files' reads the files landed in `folder`. If no mode
    is given, the order of precedence is the source's subfolder, its table, then the archive of landed files.
    """
    if _resolve_mode(spark, folder, source, mode) == FILES:
        return _read_files(LandingZone(spark, folder), source).filter(where)
    df = read_parquet(spark, source.ddl, table_path(spark, folder, source))
    return nullify_missing_tokens(df.filter(where), source)


def is_large_table(
    spark: SparkSession, folder: str, source: Source, mode: str | None = None
) -> bool:
    """Return whether the source is a Parquet table with multiple splits, which is cheaper to rescan than to shuffle."""
    return _resolve_mode(spark, folder, source, mode) == TABLES and is_large(
        spark, table_path(spark, folder, source)
    )


def source_path(
    spark: SparkSession, folder: str, source: Source, mode: str | None = None
) -> str:
    """Return the path of the file or folder that `read_source` reads."""
    if _resolve_mode(spark, folder, source, mode) == TABLES:
        return f"{folder}/{source.name}.parquet"
    landing_path = f"{folder}/{source.layout.folder}"
    return landing_path if files.exists(spark, landing_path) else f"{folder}/{ARCHIVE}"


def table_path(spark: SparkSession, folder: str, source: Source) -> str:
    """Return the source's Parquet path, raising MissingInputError if it does not exist."""
    path = f"{folder}/{source.name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(
            f"The source {source.name} is missing: there is no {path}."
        )
    return path


def nullify_missing_tokens(df: DataFrame, source: Source) -> DataFrame:
    """Replace missing-value tokens with null in the source's string columns."""
    nullify_exprs = [
        f"{missing_as_null.sql(name)} AS {name}" for name in source.columns
    ]
    return df.selectExpr(*nullify_exprs, *([source.origin[0]] if source.origin else []))


def _resolve_mode(
    spark: SparkSession, folder: str, source: Source, mode: str | None
) -> str:
    """Determine whether to read a source from a table or from landed files.

    Sources with no file layout always use a table. The population sheet can fall back to one even in 'files' mode.
    """
    if mode not in (None, *MODES):
        raise SettingsError(
            f"Source mode {mode!r} is not supported; use one of {', '.join(MODES)}."
        )
    if mode == TABLES or source.layout is None:
        return TABLES
    if (
        mode == FILES
        and source is not POPULATION_SHEET
        or files.exists(spark, f"{folder}/{source.layout.folder}")
    ):
        return FILES
    if files.exists(spark, f"{folder}/{source.name}.parquet"):
        return TABLES
    return FILES if mode or files.exists(spark, f"{folder}/{ARCHIVE}") else TABLES


def _read_files(landing: LandingZone, source: Source) -> DataFrame:
    layout = source.layout
    df = landing.records(source, layout.suffixes)
    if source.origin == SOURCE_FILE:
        df = df.withColumn(
            "arquivo", F.expr(f"substr(caminho, {len(layout.folder) + 2})")
        )
    elif source.origin == SHEET_ROW:
        # Rows of a sheet split across files are numbered in path order; the numbers may have gaps.
        paths_df = union_all(
            landing.delivered(layout, suffix).select("caminho")
            for suffix in layout.suffixes
        )
        df = lookup(
            df,
            broadcast_if_small(with_global_row_number(paths_df, ["caminho"])),
            ["caminho"],
        )
        df = df.withColumn(
            "linha", F.expr("shiftleft(place - 1, 32) + position + 1")
        ).drop("place")
    return df.drop("caminho", "position")
