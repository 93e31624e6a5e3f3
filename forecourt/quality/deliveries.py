"""Header drift checks and file-level lineage for source files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.decimals import total
from forecourt.functions.sql_text import quote_all
from forecourt.operators.stacking import union_all
from forecourt.plans.cleaning import Extraction
from forecourt.plans.registries import Registries
from forecourt.schema import TANK_SORT_KEY, TANKS
from forecourt.sources import catalog
from forecourt.sources.catalog import Source
from forecourt.sources.landing import LandingZone


def compare_headers(headers: DataFrame, source: Source) -> DataFrame:
    """Compare each file's `header` with the expected columns. Positional layouts only check the column count."""
    layout = source.layout
    if layout.headers:
        expected = f"array({quote_all(layout.headers)})"
        missing = f"array_except({expected}, header)"
        extra = f"array_except(header, {expected})"
        check_exprs = (
            f"array_join(sort_array({missing}), '|') AS missing_columns",
            f"array_join(sort_array({extra}), '|') AS extra_columns",
            f"array_intersect(header, {expected}) != array_intersect({expected}, header) AS reordered",
            f"size({missing}) = 0 AS conforms",
        )
    else:
        check_exprs = (
            "'' AS missing_columns",
            "'' AS extra_columns",
            "false AS reordered",
            f"size(header) = {len(source.columns)} AS conforms",
        )
    return headers.selectExpr(
        "caminho",
        f"'{layout.folder}' AS folder",
        "size(header) AS column_count",
        *check_exprs,
    )


def _count_snapshot_rows(raw_df: DataFrame, tanks: Extraction) -> DataFrame:
    """Count raw rows per tank, date and file, and flag late arrivals. Invalid rows get a null date."""
    cleaned_df = tanks.clean(
        tanks.with_reason(tanks.prepare(raw_df)), "arquivo", "reason"
    )
    counts_df = cleaned_df.groupBy(
        *TANK_SORT_KEY, F.expr("IF(reason IS NULL, data, NULL) AS data"), "arquivo"
    ).count()
    # Pre-aggregating by date and file keeps window partitions small, even if one tank has a third of all rows.
    date_desc_window = Window.partitionBy(*TANK_SORT_KEY).orderBy(
        F.unix_date("data").desc()
    )
    first_file_with_later_date = F.min("arquivo").over(
        date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return counts_df.withColumn(
        "is_late", F.isnotnull("data") & (first_file_with_later_date < F.col("arquivo"))
    )


def file_contributions(raw_df: DataFrame, tanks: Extraction) -> DataFrame:
    """Return each snapshot file's raw, valid and late row counts, date range and number of current tank records."""
    current_df = tanks.deduplicate(tanks.valid(tanks.screen(raw_df), "arquivo"))
    return (
        union_all(
            [
                _count_snapshot_rows(raw_df, tanks),
                current_df.selectExpr("arquivo", "true AS is_current"),
            ]
        )
        .groupBy("arquivo")
        .agg(
            total("count").alias("raw_rows"),
            total("count", where="data IS NOT NULL").alias("valid_rows"),
            F.min("data").alias("first_date"),
            F.max("data").alias("last_date"),
            total("count", where="is_late").alias("late_rows"),
            F.count("is_current").alias("current_tanks"),
        )
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the header of every landed file with the columns that its reader expects."""
    landing = LandingZone(spark, folder)
    landing.require_any([source.layout for source in catalog.REGISTRIES])
    return union_all(
        compare_headers(landing.headers(source.layout, with_empty=True), source)
        for source in catalog.REGISTRIES
    )


def snapshot_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows each snapshot file delivered, how many arrived late and how many are still current.

    A row is late if an earlier file already contained the same tank with a later date.
    """
    registries = Registries(spark, folder)
    return file_contributions(
        registries[catalog.TANK_SNAPSHOTS], registries.intake.extractions[TANKS]
    )
