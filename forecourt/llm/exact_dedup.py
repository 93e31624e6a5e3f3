"""Incremental exact deduplication with stateful streaming that can be stopped and resumed as new files arrive.

Two streaming queries run in sequence and store all their data under one `ledger` directory:

1. `fingerprints`: records each new row's id, digest and locator (file and row index). Texts are hashed once,
   during the scan, without being shuffled.
2. `verdicts`: a RocksDB state store with no expiry holds the id and locator of each digest's anchor, the first
   row seen with it. Later rows with that digest are duplicate candidates. The candidate and anchor texts are
   fetched by locator and compared byte for byte, so a hash collision cannot merge different texts.

Only built-in functions run on the executors.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.key_set import KeySet
from forecourt.operators.lookup import SALT_BUCKETS, lookup, with_group_aggregates
from forecourt.session import session_settings
from forecourt.storage import files
from forecourt.storage.scratch import materialize, scratch_folder

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

ROW_LOCATOR_COLUMNS = ["file", "row"]
BATCH_BYTES = 256 << 30

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates 4 MB of disk, however little data it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Batches are large and infrequent, so unload the state stores between them to free memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

HashFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def _normalize_text() -> Column:
    text = F.coalesce("text", F.lit(""))
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def _select_with_row_locator(df: DataFrame, *columns: Column | str) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
        *columns,
    )


class CopyLedger:
    """Persistent deduplication state for the documents in `source`, a Parquet file or directory.

    The source is append-only: the state references its files, so they must not be modified or moved. `digest`
    must stay the same for the lifetime of a ledger. Each micro-batch reads about `batch_bytes` of files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        ledger: str,
        digest: HashFunction = sha256,
        batch_bytes: int = BATCH_BYTES,
    ):
        self._spark = spark
        self._source = files.qualify_path(spark, source)
        self._ledger = ledger
        self._digest = digest
        self._batch_bytes = batch_bytes
        self._schema = spark.read.parquet(source).select("doc_id", "text").schema

    def catch_up(self) -> "CopyLedger":
        """Ingest all unprocessed files. An interrupted batch is reprocessed on the next run."""
        # The file source treats a plain path as a directory; a glob pattern can also match a single file.
        documents = self._stream(
            re.sub(r"([^/]+)$", r"{\1}", self._source), self._schema
        )
        length = F.zeroifnull(F.length("text")).alias("length")
        fingerprints = _select_with_row_locator(
            documents, "doc_id", length, self._digest(_normalize_text()).alias("digest")
        )
        self._writer(fingerprints, "fingerprints").start(
            f"{self._ledger}/fingerprints", "parquet"
        ).awaitTermination()

        new_fingerprints = self._stream(
            f"{self._ledger}/fingerprints", fingerprints.schema
        )
        # Order by batch timestamp first, so a later row never replaces an existing anchor.
        first_seen = F.min(F.struct("seen", "doc_id", *ROW_LOCATOR_COLUMNS)).alias(
            "anchor"
        )
        anchors = (
            new_fingerprints.withColumn("seen", F.current_timestamp())
            .groupBy("digest")
            .agg(first_seen)
        )
        writer = self._writer(
            new_fingerprints.unionByName(anchors, allowMissingColumns=True), "verdicts"
        )
        # A streaming query copies the session configuration when it starts.
        with session_settings(self._spark, STATE_STORE_SETTINGS):
            query = writer.outputMode("update").foreachBatch(self._verify).start()
        query.awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and the locator (`file`, `row`) per ingested row.

        Texts are duplicates if they match after removing WHITESPACE; null is treated as empty. The longest text
        is kept, with ties broken by smallest id (nulls last), then by locator, so only one of several identical
        rows is kept.
        """
        id_type = self._schema["doc_id"].dataType.simpleString()
        schema = f"file string, row long, doc_id {id_type}, length int, digest string, variant binary"
        if files.exists(self._spark, verdicts_dir := f"{self._ledger}/verdicts"):
            verdicts = (
                self._spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(verdicts_dir)
            )
        else:
            verdicts = self._spark.createDataFrame([], schema)
        sort_key = F.expr(
            "struct(-length AS shortness, doc_id IS NULL AS unnamed, doc_id, file, row)"
        )
        aggregates = F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        grouped = with_group_aggregates(
            verdicts, ["digest", "variant"], *aggregates, spread_by=ROW_LOCATOR_COLUMNS
        )
        kept_expr = "file = best.file AND row = best.row AS kept"
        return grouped.selectExpr(
            "doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            kept_expr,
            "digest",
            *ROW_LOCATOR_COLUMNS,
        )

    def survivors(self) -> DataFrame:
        """Return the source with all its columns, excluding the duplicates that `decisions` drops."""
        duplicate_keys = KeySet(
            self.decisions().filter("NOT kept").select(*ROW_LOCATOR_COLUMNS)
        )
        rows = _select_with_row_locator(
            self._spark.read.parquet(self._source), F.struct("*").alias("whole")
        )
        return duplicate_keys.others(rows).select("whole.*")

    def _stream(self, path: str, schema: StructType) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest one.
        reader = self._spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=self._batch_bytes
        )
        return reader.schema(schema).parquet(path)

    def _writer(self, df: DataFrame, checkpoint_name: str):
        writer = df.writeStream.option(
            "checkpointLocation", f"{self._ledger}/progress/{checkpoint_name}"
        )
        return writer.trigger(availableNow=True)

    def _contents(self, locators: DataFrame) -> DataFrame:
        """Fetch the texts at the given locators, with whitespace removed. Only the referenced files are read."""
        locator_keys = KeySet(locators)
        paths = [
            row.file for row in locator_keys.keys.select("file").distinct().collect()
        ]
        rows = _select_with_row_locator(
            self._spark.read.schema(self._schema).parquet(self._source), "text"
        )
        matched_rows = locator_keys.matching(rows.filter(F.col("file").isin(paths)))
        return materialize(
            matched_rows.select(
                *ROW_LOCATOR_COLUMNS, _normalize_text().alias("content")
            )
        ).hint("merge")

    def _verify(self, batch: DataFrame, batch_id: int) -> None:
        """Verify and write a micro-batch. A candidate whose bytes differ from its anchor's stores them in `variant`."""
        staging_dirs = files.ManagedFolders(self._spark)
        batch.write.parquet(staging_path := staging_dirs.new(self._ledger, "batch"))
        batch = self._spark.read.schema(batch.schema).parquet(staging_path)
        # Propagate the anchor from each digest's state row to the new rows with that digest.
        anchor = F.max("state").alias("anchor")
        rows = with_group_aggregates(
            batch.withColumnRenamed("anchor", "state"),
            ["digest"],
            anchor,
            spread_by=ROW_LOCATOR_COLUMNS,
        )
        rows = materialize(rows.filter("state IS NULL").drop("state"))
        is_anchor = F.expr("file = anchor.file AND row = anchor.row")
        candidates = rows.filter(~is_anchor).withColumn(
            "salt", F.pmod(F.xxhash64(*ROW_LOCATOR_COLUMNS), F.lit(SALT_BUCKETS))
        )

        # Replicate each anchor's text to its candidates' salt buckets to spread skewed groups across tasks.
        salted_anchors = candidates.select(
            "digest", "salt", "anchor.file", "anchor.row"
        ).distinct()
        texts = self._contents(
            candidates.select(*ROW_LOCATOR_COLUMNS).union(
                salted_anchors.select(*ROW_LOCATOR_COLUMNS)
            )
        )
        anchor_texts = lookup(salted_anchors, texts, ROW_LOCATOR_COLUMNS).selectExpr(
            "digest", "salt", "content AS expected"
        )
        pairs = lookup(
            lookup(candidates, texts, ROW_LOCATOR_COLUMNS),
            anchor_texts.hint("merge"),
            ["digest", "salt"],
        )
        missing_file_error = F.raise_error(
            F.lit(f"A file that was taken in is no longer in {self._source}.")
        )
        variant = F.when(
            F.expr("content IS NULL OR expected IS NULL"), missing_file_error
        ).otherwise(F.nullif("content", "expected"))

        columns = [*ROW_LOCATOR_COLUMNS, "doc_id", "length", "digest"]
        verdicts = pairs.select(*columns, variant.alias("variant"))
        verdicts = verdicts.unionByName(
            rows.filter(is_anchor).select(*columns), allowMissingColumns=True
        )
        verdicts.write.mode("overwrite").parquet(f"{self._ledger}/verdicts/{batch_id}")
        staging_dirs.remove_all_but(set())


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the row that `CopyLedger.decisions` selects, with all its columns.

    The rows are first written to the shared scratch directory so that each has a locator. Columns other than
    `doc_id` and `text` pass through regardless of their names. Empty input returns an empty result.
    """
    spark = documents.sparkSession
    scratch_dir = scratch_folder(spark, "copies")
    documents.write.parquet(f"{scratch_dir}/documents")
    return (
        CopyLedger(spark, f"{scratch_dir}/documents", f"{scratch_dir}/ledger")
        .catch_up()
        .survivors()
    )
