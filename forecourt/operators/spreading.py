"""Repartitioning to use all cores on small inputs that are expensive to process per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scanned or materialized DataFrame if it would leave at least half of the cores idle.

    Spark sizes partitions by bytes alone. A large DataFrame already has enough of them and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if cores / 2 < num_partitions <= cores:
        # Count only non-empty partitions: Parquet row groups are indivisible, so a small file can have empty splits.
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(cores, *keys) if num_partitions <= cores / 2 else df
