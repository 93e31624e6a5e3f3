"""Tests that texts reach Python UDFs intact, in Arrow batches of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

from forecourt.llm.batches import (
    MAX_BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)

TEXT_BYTES = 100_000


def test_batch_ends_at_first_row_exceeding_byte_limit(spark):
    @F.arrow_udf("int")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int32())

    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    limit_arrow_batch_size(spark)
    texts = spark.range(100, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    )
    batch_sizes = [size for (size,) in texts.select(count_batch_rows("text")).collect()]
    assert len(batch_sizes) == 100
    assert max(batch_sizes) == MAX_BATCH_BYTES // TEXT_BYTES + 1


def test_preserves_configured_batch_size_limit(spark, settings):
    settings({BATCH_BYTES_CONFIG_KEY: "123456"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "123456"
