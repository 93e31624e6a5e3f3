"""Shared helpers for supervised operators: holdout split, bounded training sample and logistic regression."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.words import chunks, sanitize_utf8
from forecourt.operators.lookup import lookup

NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% test split. Documents with a null ID are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


@dataclass(frozen=True)
class LabelledSample:
    """Full texts with 0/1 labels and sample weights (the number of labelled documents each text represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, most_documents: int, most_bytes: int
) -> LabelledSample:
    """Take a stratified sample by ID hash, with at most `most_documents` texts and `most_bytes` bytes per class.

    `labels` has columns `doc_id` and `label`. Labels other than 0 or 1 are ignored, as are documents with
    conflicting labels. Texts that share an ID are deduplicated by keeping the lexicographically smallest.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label"), F.max("label"))
    )
    valid_labels = (
        valid_labels.toDF("doc_id", "label", "other")
        .filter("label = other")
        .drop("other")
    )
    valid_labels = lookup(
        valid_labels, documents.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    id_hash = F.xxhash64("doc_id")
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(id_hash)
        .limit(most_documents)
        for label in (0, 1)
    )
    sampled = documents.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    sampled = sampled.groupBy("doc_id", "label").agg(
        F.min(sanitize_utf8("text")).alias("text")
    )
    text_bytes = F.octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy(id_hash)
    )
    within_budget = (
        sampled.filter(text_bytes <= most_bytes)
        .withColumn("used", cumulative_bytes)
        .filter(F.col("used") <= most_bytes)
    )
    table = (
        within_budget.select("text", "label", id_hash.alias("draw"))
        .toArrow()
        .sort_by("draw")
    )
    classes = table["label"].to_numpy().astype(np.int64)
    weights = (
        np.array([class_counts.get(label, 0) for label in (0, 1)])[classes]
        / np.bincount(classes, minlength=2)[classes]
    )
    return LabelledSample(table["text"].combine_chunks(), classes, weights)


def build_score_column(
    score_fn: Callable[[Sequence[str]], np.ndarray], text: str | Column
) -> Column:
    """Build a score column by applying `score_fn` to size-bounded chunks of texts in an Arrow UDF."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(score_fn, chunks(texts))]))

    # Stop the optimizer from inlining the UDF into a downstream filter, which would score every text twice.
    return score.asNondeterministic()(sanitize_utf8(text))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_loss(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted sum of the labels' negative log-likelihoods."""
    return float(weights @ (np.logaddexp(0, logits) - labels * logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    strength: float,
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with L2 regularisation of `strength` towards `prior`."""

    def compute_loss(candidate: np.ndarray) -> float:
        return log_loss(features @ candidate, labels, weights) + strength / 2 * np.sum(
            (candidate - prior) ** 2
        )

    coefficients = prior.astype(np.float64)
    while True:
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + strength * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefficients)
        while (
            np.abs(step).max() > 1e-6
            and compute_loss(coefficients - step) >= current_loss
        ):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            return coefficients
        coefficients -= step
