"""Scratch and checkpoint storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import SettingsError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="forecourt-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder
    that goes away with the process.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise SettingsError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(configured_dir or _local_temp_folder().name)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs that have no output path."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def drop_size_estimate(rows: DataFrame) -> DataFrame:
    """Drop the size estimate of a materialized DataFrame, for use in iterative self-joins.

    A checkpoint retains its plan's size estimate, and a join multiplies the estimates of both sides.
    In a loop the estimate soon grows to millions of digits, and query planning takes far longer than execution.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )
