"""Read a source as a stream and apply each micro-batch to a store exactly once."""

import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources.catalog import Source
from forecourt.sources.raw import table_path, nullify_missing_tokens
from forecourt.storage import files
from forecourt.storage.splits import is_large, read_parquet, with_small_splits
from forecourt.storage.versioned import Draft, Journal, VersionedStore

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession,
    input_path: str,
    source: Source,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw rows from the Parquet files arriving in `input_path`, converting missing-value tokens to null."""
    # By default Spark ignores files over a week older than the newest one, which could skip late-arriving copies.
    reader = spark.readStream.schema(source.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nullify_missing_tokens(reader.parquet(input_path), source)


def _split_delivery(
    spark: SparkSession, paths: list[str], source: Source, num_files: int, target: str
) -> None:
    """Rewrite the input as roughly `num_files` or more files. Only small deliveries are shuffled."""
    df = read_parquet(spark, source.ddl, *map(files.as_pattern, paths))
    if is_large(spark, *map(files.as_pattern, paths)):
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files))
    else:
        # Include the row index in the range key so that even duplicate rows are spread across files.
        partitioned_df = df.select("*", "_metadata.row_index").repartitionByRange(
            num_files, source.origin[0], "row_index"
        )
        writer = partitioned_df.drop("row_index").write
    writer.mode("overwrite").parquet(target, compression="zstd")


def replay_as_stream(
    store: VersionedStore,
    folder: str,
    source: Source,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a source table as a stream, with about `num_batches` micro-batches for data added since the last run.

    New or modified files are recorded in the journal as a delivery, then split into files in the store's inbox.
    An interrupted split is redone before the stream reads any of its output.
    """
    spark = store.spark
    journal = Journal(store.spark, f"{store.root}/_deliveries")
    deliveries = journal.latest.get("deliveries", [])
    known_files = {tuple(file) for delivery in deliveries for file in delivery}
    root = files.qualify_path(spark, table_path(spark, folder, source))
    # Skip hidden paths, which hold marker files and in-progress writes.
    data_files = (
        file
        for file in files.list_file_statuses(spark, root)
        if not re.search("/[_.]", file[0].removeprefix(root))
    )
    if new_files := [file for file in data_files if file not in known_files]:
        journal.append({"deliveries": (deliveries := [*deliveries, new_files])})
    num_files = num_batches * spark.sparkContext.defaultParallelism
    for delivery_id, delivery in enumerate(deliveries):
        if not files.exists(spark, f"{store.root}/inbox/{delivery_id}/_SUCCESS"):
            _split_delivery(
                spark,
                [path for path, _, _ in delivery],
                source,
                num_files,
                f"{store.root}/inbox/{delivery_id}",
            )
    latest_files = files.list_names(spark, f"{store.root}/inbox/{len(deliveries) - 1}")
    inbox_glob = f"{store.root}/inbox/*"
    read_session = with_small_splits(spark) if is_large(spark, inbox_glob) else spark
    return read_stream(
        read_session,
        inbox_glob,
        source,
        math.ceil((len(latest_files) - 1) / num_batches),
    )


def start_stream(
    stream: DataFrame,
    store: VersionedStore,
    apply_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stateless stream, staging each micro-batch with `apply_batch` and committing it with its batch ID.

    Spark replays an unfinished batch after a restart; checking the batch ID keeps the commit idempotent.
    The query polls for new files at `trigger_interval`, such as '1 hour'. Without an interval, it processes
    the available files and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):
            return
        draft = store.draft()
        apply_batch(draft, batch_df)
        store.commit(draft, batch=batch_id)

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
