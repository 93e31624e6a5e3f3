"""Exact medians per group with a bounded aggregation state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import with_group_aggregates

# Close to the square root of the 360 million values that a coordinate can take.
BUCKET_WIDTH = 1 << 14


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    bucket_width: float = BUCKET_WIDTH,
    nulls_match: bool = False,
) -> DataFrame:
    """Return each group's row count (`members`) and medians of `columns`. Null keys are dropped unless `nulls_match`.

    Spark's built-in median holds every distinct value of a group in one task. Here a first pass over coarse
    buckets finds the two that contain the middle values. Clamping all values to those buckets preserves the
    median and limits the second pass to at most two buckets of distinct values. `bucket_width`
    must be a power of two so that the bucket boundaries are exact.
    """
    bounds, medians = [], []
    for name in columns:
        median_bucket_sql = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY floor({name} / {bucket_width!r}D) {{}})"
        bounds.append(
            F.expr(
                f"bigint({median_bucket_sql.format('ASC')}) * {bucket_width!r}D AS _{name}_from"
            )
        )
        bounds.append(
            F.expr(
                f"bigint({median_bucket_sql.format('DESC')} + 1) * {bucket_width!r}D AS _{name}_to"
            )
        )
        clamped = f"least(greatest({name}, _{name}_from), _{name}_to)"
        medians.append(
            F.expr(f"median({clamped}) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        )
    filtered = df if nulls_match else df.dropna(subset=list(keys))
    with_bounds = with_group_aggregates(filtered, keys, *bounds, spread_by=columns)
    return with_bounds.groupBy(*keys).agg(F.count("*").alias("members"), *medians)
