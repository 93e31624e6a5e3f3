"""Limit the size of Arrow batches sent to Python workers, regardless of document length."""

from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to MAX_BATCH_BYTES unless the session already sets a limit. Rows are never split.

    With Spark's default, a batch of documents can reach tens of megabytes, and each task holds several copies
    off-heap. The setting is read at execution time, so it is left in place. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES))
