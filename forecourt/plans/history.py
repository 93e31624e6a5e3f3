"""Monthly snapshot history for each tank."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.operators.best_row import (
    DUPLICATE_FLAG,
    DuplicateCandidates,
    Materializer,
    flag_duplicates,
    latest_per_key,
    resolve_duplicates,
)
from forecourt.operators.key_set import KeySet
from forecourt.operators.spreading import ensure_parallelism
from forecourt.plans import star
from forecourt.plans.cleaning import Extraction
from forecourt.schema import TANK_SORT_KEY

MONTH = "snapshot_month"
RECORD_KEY = (*TANK_SORT_KEY, MONTH)

_MONTH_EXPR = "trunc(data, 'month')"


def month_index(date_col: str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.expr(f"12 * year({date_col}) + month({date_col})")


def tank_history_window() -> WindowSpec:
    """Return a per-tank window ordered by month. Partition size is bounded, with at most one row per month."""
    return Window.partitionBy(*TANK_SORT_KEY).orderBy(MONTH)


def valid_snapshots(raw: DataFrame, tanks: Extraction) -> DataFrame:
    """Clean all valid snapshot rows and add the snapshot month."""
    return tanks.valid(
        tanks.with_reason(tanks.prepare(raw)), f"{_MONTH_EXPR} AS {MONTH}"
    )


def candidate_snapshots(
    checked: DataFrame, raw: DataFrame, tanks: Extraction, duplicate_keys: KeySet
) -> DataFrame:
    """Return the `valid_snapshots` that may be their tank's latest, or whose RECORD_KEY is in `duplicate_keys`."""
    key_exprs = [*(tanks.rules.get(name, name) for name in TANK_SORT_KEY), _MONTH_EXPR]
    candidates = tanks.newest_valid(
        flag_duplicates(checked, key_exprs, duplicate_keys), raw, spared=DUPLICATE_FLAG
    )
    return candidates.withColumn(MONTH, F.expr(_MONTH_EXPR))


def monthly_records(
    snapshots: DataFrame,
    bulk: bool = False,
    set_aside: Materializer | None = None,
    repeats: DuplicateCandidates | None = None,
) -> DataFrame:
    """Deduplicate to the latest record per tank and month, breaking ties by the smallest column values.

    Most tanks appear once a month, so `bulk` mode shuffles only rows with duplicate keys. In that mode, records
    already stored by `set_aside` are not returned.
    """
    if bulk:
        return resolve_duplicates(
            snapshots, RECORD_KEY, monthly_records, set_aside, repeats
        )
    return latest_per_key(snapshots, RECORD_KEY, "data")


def to_monthly_facts(records: DataFrame) -> DataFrame:
    """Conform monthly records to the tank fact schema, with the month as the first column."""
    facts = schema.TANK_FACT.conform(star.classify_tanks(records), MONTH)
    return facts.select(MONTH, *schema.TANK_FACT.columns)


def tank_history(
    raw: DataFrame,
    tanks: Extraction,
    bulk: bool = False,
    repeats: DuplicateCandidates | None = None,
) -> DataFrame:
    """Build one fact row per tank and month in which it appears. Missing months are not filled."""
    return to_monthly_facts(
        monthly_records(
            valid_snapshots(raw if bulk else ensure_parallelism(raw), tanks),
            bulk,
            repeats=repeats,
        )
    )
