"""Queries that run each operator with its production settings on the full corpus tables in a folder.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding, label), each stored as NAME.parquet.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.batches import limit_arrow_batch_size
from forecourt.llm.embedding_dedup import cluster_embeddings
from forecourt.llm.exact_dedup import CopyLedger
from forecourt.llm.html_extraction import BlockModel
from forecourt.llm.licences import LicenceModel
from forecourt.llm.mixing import MixtureConfig, mix_sources
from forecourt.llm.near_dedup import cluster_near_duplicates
from forecourt.llm.pseudonyms import pseudonymise
from forecourt.llm.quality import QualityModel
from forecourt.llm.sentence_pieces import SentencePieceCodec
from forecourt.llm.supervision import held_out
from forecourt.llm.toxicity import ToxicityModel
from forecourt.storage.scratch import scratch_folder

log = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

KEY_ENV_VAR = "FORECOURT_PSEUDONYM_KEY"
INSECURE_DEMO_KEY = "a public key for trials, which hides nothing from whoever knows it"

# The token budget is 80% of the corpus, half of it from the web. Each document appears at most twice.
TRAINING_MIX = MixtureConfig(
    weights={
        ("web",): 5,
        ("books",): 3,
        ("articles",): 2,
        ("*", "en"): 6,
        ("*", "de"): 2,
        ("*", "es"): 2,
        ("*", "fr"): 2,
    },
    domains={f"src{i}": "books" if i < 16 else "articles" for i in range(10, 20)},
    default_domain="web",
    corpus_share=0.8,
    max_epochs=2,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, first limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` (aliased to `label`), excluding held-out documents."""
    return (
        table(spark, folder, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component, linking on same label and cosine similarity >= 0.93."""
    return cluster_embeddings(table(spark, folder, "embeddings"), threshold=0.93)


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN links ON reached = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page, removing boilerplate."""
    pages = table(spark, folder, "pages")
    texts = pages.select(
        "page_id",
        "url",
        F.array_join(BlockModel.fit(pages).blocks(), " ").alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on the training split and predict the probability that each document is high quality."""
    documents = table(spark, folder, "documents")
    model = QualityModel.fit(documents, load_training_labels(spark, folder, "quality"))
    return _predict(documents, model.score(), QUALITY_THRESHOLD)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families mentioned in each document, with the matching paragraphs."""
    documents = table(spark, folder, "documents")
    return LicenceModel.fit(documents).scan(documents)


def piece_tokens(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that they decode to the original text."""
    codec = SentencePieceCodec(model_file)
    encoded = table(spark, folder, "documents").select(
        "doc_id", "text", codec.encode("text").alias("token_ids")
    )
    round_trip = codec.decode("token_ids") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by weighted Jaccard similarity >= 0.8 over five-word shingles."""
    return cluster_near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on the training split and predict the probability that each document is toxic."""
    documents = table(spark, folder, "documents")
    model = ToxicityModel.fit(documents, load_training_labels(spark, folder, "toxic"))
    return _predict(documents, model.score(), TOXICITY_THRESHOLD)


def exact_duplicates(
    spark: SparkSession, folder: str, ledger_path: str | None = None
) -> DataFrame:
    """Group documents with identical text, ignoring whitespace. Reuse `ledger_path` to resume a previous run."""
    ledger = CopyLedger(
        spark,
        f"{folder}/documents.parquet",
        ledger_path or scratch_folder(spark, "copies"),
    ).catch_up()
    return ledger.decisions().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY length DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM contents
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents according to TRAINING_MIX, returning one row for each epoch a document appears in."""
    mixed = mix_sources(table(spark, folder, "documents"), TRAINING_MIX)
    return mixed.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def pseudonymised_texts(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Pseudonymise the PII in each document using `key`, falling back to $FORECOURT_PSEUDONYM_KEY."""
    key = key or os.environ.get(KEY_ENV_VAR)
    if not key:
        log.warning(
            "%s is not set, so these pseudonyms use a public key and anyone can undo them.",
            KEY_ENV_VAR,
        )
    pseudonymised = pseudonymise(
        table(spark, folder, "documents").select("doc_id", "text"),
        key or INSECURE_DEMO_KEY,
    )
    return pseudonymised.withColumn("n_replaced", F.size("findings"))
