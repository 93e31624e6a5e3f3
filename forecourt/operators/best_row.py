"""Deduplication operators that keep one complete row per key.

Spark plans a row_number filter as a group limit on both sides of the shuffle: each map task sends
at most one row per key, so hot keys and heavily duplicated rows never overload a single task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.key_set import KeySet
from forecourt.operators.lookup import broadcast_if_small, lookup
from forecourt.storage.scratch import materialize
from forecourt.storage.splits import (
    estimate_shuffle_partitions,
    with_min_shuffle_partitions,
)

DUPLICATE_FLAG = "_repeated"

# Takes a DataFrame and a flag column name, writes the unflagged rows and returns the flagged ones.
Materializer = Callable[[DataFrame, str], DataFrame]


class DuplicateCandidates(NamedTuple):
    """A table's `find_duplicate_keys` result, and a smaller table with at least the rows `flag_duplicates` flags."""

    keys: KeySet
    rows: DataFrame


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top `count` rows per key, ordered by terms like "size DESC". Null keys are equal; nulls sort last."""
    ordering = ", ".join(f"{term} NULLS LAST" for term in order_by)
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering})"
    )
    return (
        df.withColumn("_position", row_number)
        .filter(f"_position <= {count}")
        .drop("_position")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], *date_cols: str) -> DataFrame:
    """Return the latest row per key, ordered by `date_cols`.

    Ties are broken by the remaining columns, ascending from left to right, so the result does not
    depend on input order. Nulls always sort last.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *date_cols)]
    return top_n_per_key(
        df, keys, [*(f"{date} DESC" for date in date_cols), *tiebreakers]
    )


def _with_digest(df: DataFrame, digest: Column) -> DataFrame:
    # The generator stops Spark from inlining the hashed columns' cleaning logic into every predicate on the digest.
    return df.withColumn("_digest", F.explode(F.array(digest)))


def prune_stale_rows(
    df: DataFrame,
    key_dates: DataFrame,
    keys: Sequence[str],
    date: str,
    spared: str | None = None,
) -> DataFrame:
    """Keep the rows with the latest `date` per key without shuffling `df`. A few older rows may remain.

    The keys and the non-null date are SQL expressions. `key_dates` holds the same rows for a narrow first pass,
    which shuffles only the date and a 128-bit key digest. Rows matching the `spared` predicate are always kept.
    """
    # The hash skips nulls, so include a null indicator for each key column.
    hash_inputs = [*map(F.expr, keys), *(F.expr(key).isNull() for key in keys)]
    digest_cols = {
        "_high": F.xxhash64(F.lit(1), *hash_inputs),
        "_low": F.xxhash64(F.lit(2), *hash_inputs),
    }
    max_dates = (
        key_dates.withColumns(digest_cols)
        .groupBy(*digest_cols)
        .agg(F.max(F.expr(date)).alias("_last"))
    )
    latest_keys = KeySet(
        max_dates.select(F.xxhash64(*digest_cols, "_last").alias("_digest"))
    )
    hashed = _with_digest(df, F.xxhash64(*digest_cols.values(), F.expr(date)))
    if spared:
        return (
            latest_keys.marked(hashed, "_latest")
            .filter(f"_latest OR {spared}")
            .drop("_digest", "_latest")
        )
    return latest_keys.candidates(hashed).drop("_digest")


def _with_key_digest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _with_digest(df, F.xxhash64(*map(F.expr, keys)))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> KeySet:
    """Return the digests of keys that occur more than once. Only the digests are shuffled."""
    digests = with_min_shuffle_partitions(
        _with_key_digest(df, keys).select("_digest"), estimate_shuffle_partitions(df)
    )
    return KeySet(
        digests.groupBy("_digest").count().filter("count > 1").select("_digest")
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], duplicate_keys: KeySet
) -> DataFrame:
    """Add DUPLICATE_FLAG, true for `duplicate_keys` and a few false positives. `keys` are SQL expressions."""
    return duplicate_keys.marked(_with_key_digest(df, keys), DUPLICATE_FLAG).drop(
        "_digest"
    )


def resolve_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    materializer: Materializer | None = None,
    repeats: DuplicateCandidates | None = None,
) -> DataFrame:
    """Apply `deduplicate` to rows with duplicate keys, and pass the other rows through without a shuffle.

    Intended for wide rows with mostly unique keys: the input is scanned three times, but only key digests are
    shuffled to find duplicates. Hash collisions also go to `deduplicate`, which compares the actual keys.

    Callers that write the result can save one scan with `materializer`. It receives all rows with duplicates flagged
    and writes the unflagged ones immediately, so only the output of `deduplicate` is returned. Passing precomputed
    duplicate candidates as `repeats` leaves only one scan.
    """
    duplicate_keys, candidate_rows = repeats or (find_duplicate_keys(df, keys), df)
    if materializer:
        return deduplicate(
            materializer(flag_duplicates(df, keys, duplicate_keys), DUPLICATE_FLAG)
        )
    duplicate_rows = duplicate_keys.candidates(
        _with_key_digest(candidate_rows, keys)
    ).drop("_digest")
    unique_rows = duplicate_keys.ruled_out(_with_key_digest(df, keys)).drop("_digest")
    return unique_rows.unionByName(deduplicate(duplicate_rows))


def upsert_by_key(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert `updates` into `existing`, applying `deduplicate` to the rows of both for every key in `updates`.

    Other existing rows are kept, without a shuffle if `updates` is small. Key matching is null-safe.
    """
    updates = materialize(updates)
    update_keys = broadcast_if_small(materialize(updates.select(*keys).distinct()))
    matched, unmatched = (
        lookup(existing, update_keys, keys, how, nulls_match=True)
        for how in ("semi", "anti")
    )
    return unmatched.unionByName(deduplicate(matched.unionByName(updates)))


def latest_row_agg(columns: Sequence[str], date: str) -> Column:
    """Build an aggregate returning the row `latest_per_key` keeps as a struct, for use alongside other aggregates."""
    sort_keys = [f"-unix_date({date})", *(name for name in columns if name != date)]
    ordering = ", ".join(f"isnull({key}), {key}" for key in sort_keys)
    return F.expr(f"min_by(struct({', '.join(columns)}), struct({ordering}))")


def most_frequent(value: str, count: str) -> Column:
    """Aggregate pre-counted rows to the most frequent non-null value, breaking ties by the smallest value."""
    return F.expr(
        f"min_by({value}, struct(-{count}, {value})) FILTER (WHERE {value} IS NOT NULL)"
    )
