"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All but the last
return the `documents` schema. Extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.batches import limit_arrow_batch_size
from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_dedup import drop_near_duplicates
from forecourt.llm.quality import QualityModel
from forecourt.llm.queries import (
    QUALITY_THRESHOLD,
    TRAINING_MIX,
    table,
    load_training_labels,
)
from forecourt.llm.sentence_pieces import SentencePieceCodec
from forecourt.storage.files import ManagedFolders
from forecourt.storage.scratch import shared_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including null and blank texts. Duplicate rows score the same."""
    model = QualityModel.fit(
        table(spark, sf_dir, "documents"),
        load_training_labels(spark, sf_dir, "quality"),
    )
    return docs.select(COLUMNS).filter(model.score() >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest ID. Null counts as empty."""
    return drop_exact_duplicates(docs.select(COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per near-duplicate cluster. Null and blank texts form one cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Emit each document once per epoch that samples it. A null language or source is its own node in the mix."""
    return mix_sources(docs.select(COLUMNS), TRAINING_MIX).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing its text with `token_ids` and `n_tokens`. A null text has no tokens."""
    limit_arrow_batch_size(spark)
    encoded = docs.select(
        "doc_id",
        "lang",
        "source",
        SentencePieceCodec().encode("text").alias("token_ids"),
    )
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_target_weights),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    output_folders = ManagedFolders(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            output_path := output_folders.new(shared_folder(spark), name)
        )
        output_folders.remove_all_but({output_path})
        docs = spark.read.parquet(output_path)
    return docs
