"""Lookup joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast threshold for narrow tables with a known row count: a few tens of megabytes.
BROADCAST_ROWS = 200_000
# Broadcast threshold for estimated table sizes, including ROW_BYTES of hash table overhead per row.
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 32

SALT_BUCKETS = 64


def estimate_broadcast_bytes(table: DataFrame) -> int:
    """Estimate the memory needed to broadcast a table of string and numeric columns."""
    byte_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        table.agg(
            F.sum(sum(byte_lengths, F.lit(ROW_BYTES + 8 * len(table.columns))))
        ).first()[0]
        or 0
    )


def broadcast_if_small(table: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, since Spark does not know its size.

    For a narrow table, pass `most_rows`, an upper bound on its row count, to skip estimating its size in bytes.
    Larger tables are left to be shuffled.
    """
    if most_rows is not None:
        return F.broadcast(table) if most_rows <= BROADCAST_ROWS else table
    return (
        F.broadcast(table)
        if estimate_broadcast_bytes(table) <= BROADCAST_BYTES
        else table
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to a lookup `table` that has a bounded number of rows per join key.

    Adaptive query execution splits a skewed key across tasks, but only if the join shares neither of its
    shuffles with another operator. A plain join to an aggregate reuses the aggregate's shuffle and so is never
    split. Null-safe equality partitions on different expressions, which gives the join its own shuffles.
    No broadcast hint is added: Spark broadcasts the table if its measured size is small enough.
    """
    if not nulls_match:
        table = table.dropna(subset=list(on))
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALT_BUCKETS)).cast("int")
    )


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run `lookup` on a low-cardinality key, salted into SALT_BUCKETS buckets by a hash of the `spread_by` columns."""
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return lookup(
        _with_salt(df, spread_by), replicated, [*on, "_salt"], how, nulls_match
    ).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str] = (),
    having: str | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    With `spread_by`, groups are salted by those columns, and their aggregates are replicated once per non-empty
    salt bucket. With `having`, only groups whose aggregates satisfy that condition are kept.
    """
    how = "inner" if having else "left"
    if not spread_by:
        aggregated = df.groupBy(*keys).agg(*aggregates).filter(having or "true")
        return lookup(df, aggregated, keys, how, nulls_match=True)
    df = _with_salt(df, spread_by)
    aggregated = df.groupBy(*keys).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, _salt)) AS _salt")
    )
    used_salts = F.expr(
        f"explode(filter(sequence(0, {SALT_BUCKETS - 1}), bit -> getbit(_salt, bit) = 1))"
    )
    replicated = aggregated.filter(having or "true").withColumn("_salt", used_salts)
    return lookup(df, replicated, [*keys, "_salt"], how, nulls_match=True).drop("_salt")
