"""Global rankings and shares of a total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.storage.scratch import materialize


def top(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with their rank (`place`) first. Each task keeps only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, a 1-based bigint row number over all rows sorted by `order_by`.

    Rows are range-partitioned and numbered within each partition. Only one summary row per partition is
    collected, to compute the partition offsets.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    offsets, preceding_rows = [], 0
    for partition_id, first_id, row_count in sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets += [0] * (partition_id - len(offsets)) + [preceding_rows + 1 - first_id]
        preceding_rows += row_count
    offset_sql = (
        f"get(array({', '.join(f'{offset}L' for offset in offsets or [0])}), _range)"
    )
    return sorted_df.withColumn("place", F.expr(f"_id + {offset_sql}")).drop(
        *id_columns
    )


def with_share(df: DataFrame, value_col: str) -> DataFrame:
    """Add `share`, each row's fraction of the total of `value_col`, or null if the total is 0."""
    total = df.agg(F.sum(value_col).cast("double")).scalar()
    return df.withColumn("share", F.try_divide(F.col(value_col).cast("double"), total))
