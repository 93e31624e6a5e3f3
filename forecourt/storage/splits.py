"""Read Parquet in input splits that stay small after decompression.

By default Spark assigns up to 128 MB of input to a task. Registry text expands about 30x in memory, so sorting or
aggregating a split that large takes gigabytes. With a smaller split size, more input means more tasks, not larger ones.
The same holds after a shuffle, provided its partition count scales with the number of splits.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.storage import files

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 << 20
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
PARTITIONS_PER_SPLIT = 2
# Adaptive query execution coalesces small partitions up to this size, measured in compressed bytes.
ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ADVISORY_PARTITION_BYTES = 8 << 20


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * ("", *"kmgtp").index(unit)


def _clone_session(spark: SparkSession, changes: dict[str, str]) -> SparkSession:
    cloned_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | changes
    ).items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    # A scan uses the split size of the session that created it, while a union runs in the session of its left side.
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


def is_large(spark: SparkSession, *paths: str) -> bool:
    """Return whether the total size of the files at or under `paths` exceeds SPLIT_BYTES."""
    return sum(files.size(spark, path) for path in paths) > SPLIT_BYTES


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a session like `spark` with the split size capped at SPLIT_BYTES, without modifying `spark`."""
    if _parse_bytes(spark.conf.get(SPLIT_SETTING)) <= SPLIT_BYTES:
        return spark
    return _clone_session(spark, {SPLIT_SETTING: str(SPLIT_BYTES)})


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, **options
) -> DataFrame:
    """Read Parquet into a DataFrame bound to `spark`, with at most SPLIT_BYTES or one row group per task."""
    if not is_large(spark, *paths):
        return spark.read.schema(schema).parquet(*paths, **options)
    return _rebind_to_session(
        spark, with_small_splits(spark).read.schema(schema).parquet(*paths, **options)
    )


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Estimate how many shuffle partitions keep each smaller than a split, for a scanned or materialized DataFrame."""
    return PARTITIONS_PER_SPLIT * df.rdd.getNumPartitions()


def with_min_shuffle_partitions(rows: DataFrame, width: int) -> DataFrame:
    """Bind `rows` to a session with at least `width` shuffle partitions, for an eagerly evaluated step.

    Unlike `repartition`, this preserves map-side aggregation, so a hot key does not overload a single task.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    if width <= min(num_partitions, spark.sparkContext.defaultParallelism):
        return rows
    advisory_bytes = min(
        _parse_bytes(
            spark.conf.get(ADVISORY_SIZE_SETTING, str(ADVISORY_PARTITION_BYTES))
        ),
        ADVISORY_PARTITION_BYTES,
    )
    overrides = {
        PARTITIONS_SETTING: str(max(num_partitions, width)),
        ADVISORY_SIZE_SETTING: str(advisory_bytes),
    }
    return _rebind_to_session(_clone_session(spark, overrides), rows)
