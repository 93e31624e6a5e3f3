"""Store the history of every tank, partitioned by month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.parsing import ISO_FORMAT
from forecourt.operators.best_row import DuplicateCandidates
from forecourt.plans import history
from forecourt.plans.history import MONTH
from forecourt.plans.intake import SourceReader
from forecourt.sources.catalog import TANK_SNAPSHOTS
from forecourt.storage import files
from forecourt.storage.lake import Lake
from forecourt.storage.scratch import materialize


def _write(df: DataFrame, path: str, overwrite_mode: str, bulk: bool) -> None:
    # Rebalance by month to avoid small files. In bulk mode, each task already has enough rows to fill its own files.
    writer = (df if bulk else df.hint("rebalance", MONTH)).write.partitionBy(MONTH)
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )


def read_history_for_months(
    intake: SourceReader, months: Collection[date]
) -> DataFrame:
    """Return the history rows for `months`, each given as the first day of the month.

    If ISO is the only date format, a prefix filter on the date string lets the scan skip other months.
    File names cannot be used for pruning because rows can arrive late.
    """
    extraction = intake.extractions[schema.TANKS]
    month_filter = " OR ".join(
        [
            "false",
            *(f"startswith(data_ref, '{month.isoformat()[:8]}')" for month in months),
        ]
    )
    raw = intake.raw(
        TANK_SNAPSHOTS,
        month_filter if extraction.date_formats == (ISO_FORMAT,) else "true",
    )
    return history.tank_history(raw, extraction, intake.is_bulk(TANK_SNAPSHOTS)).filter(
        F.col(MONTH).isin(list(months))
    )


def store_history(
    lake: Lake,
    intake: SourceReader,
    months: Collection[date] | None = None,
    repeats: DuplicateCandidates | None = None,
) -> DataFrame:
    """Overwrite the full history, or only the partitions for `months`, each given as any date in the month.

    For a full rebuild from a large source, pass known duplicate candidates as `repeats` to avoid recomputing them.
    """
    path = lake.path(schema.TANK_HISTORY.folder)
    bulk = intake.is_bulk(TANK_SNAPSHOTS)
    if months is None:
        history_df = history.tank_history(
            intake.raw(TANK_SNAPSHOTS), intake.extractions[schema.TANKS], bulk, repeats
        )
        _write(history_df, path, "static", bulk)
    else:
        target_months = {day.replace(day=1) for day in months}
        history_df = materialize(read_history_for_months(intake, target_months))
        _write(
            history_df,
            path,
            "dynamic" if files.exists(lake.spark, path) else "static",
            bulk,
        )
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        for month in target_months - {
            month for (month,) in history_df.select(MONTH).distinct().collect()
        }:
            history_df.drop(MONTH).limit(0).write.mode("overwrite").parquet(
                f"{path}/{MONTH}={month}"
            )
    return lake.read(schema.TANK_HISTORY)


def tank_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    months: Collection[date] | None = None,
    **options,
) -> DataFrame:
    """Store one fact row per tank and month in which it was listed. Pass `months` to rebuild only those partitions."""
    return store_history(
        Lake.at(spark, output), SourceReader(spark, folder, **options), months
    )
