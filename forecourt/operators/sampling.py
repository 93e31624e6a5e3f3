"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.errors import SettingsError
from forecourt.operators.lookup import lookup

BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / one_in) of each stratum's n rows and add `weight`, n divided by the sample size.

    The rows with the smallest seeded hash of the unique `key` are selected. To avoid sorting a whole
    stratum, row counts per hash bucket determine each bucket's quota, and buckets are ranked independently.
    """
    if one_in < 1:
        raise SettingsError(
            f"A sample takes one row in at least 1, not one in {one_in}."
        )
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), key))
    hashed = hashed.withColumn("_bucket", F.shiftright("_ticket", 64 - BUCKET_BITS))
    bucket_keys = [*strata, "_bucket"]

    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.ceil(stratum_size / one_in)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    bucket_quotas = (
        hashed.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (sample_size - preceding_rows).alias("_places"),
            (stratum_size / sample_size).alias("weight"),
        )
        .filter("_places > 0")
    )
    return (
        lookup(hashed, bucket_quotas, bucket_keys, "inner", nulls_match=True)
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(*bucket_keys).orderBy("_ticket", key)
            ),
        )
        .filter("_place <= _places")
        .select(*df.columns, "weight")
    )
