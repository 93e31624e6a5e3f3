"""Document quality classifier using attention-based multiple instance learning (MIL).

Labels are per document, but often only part of a document is low quality. Each document is therefore treated as a
bag of passages, and an attention network is trained on the bags. Features are structural rather than lexical, so
one model works across languages and does not confuse topic with quality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from forecourt.llm.attention import Parameters, forward, train
from forecourt.llm.supervision import (
    sample_labelled_documents,
    build_score_column,
    sigmoid,
)
from forecourt.llm.words import (
    GOLDEN_RATIO_64,
    CHAR_CLASS_COUNT,
    chunks,
    mix64,
    segment_ids,
    places,
    split_words,
)

PASSAGE_WORDS = 48
# Upper bounds of the word length bins. Lengths include trailing whitespace.
WORD_LENGTH_BINS = (2, 4, 8, 16)
REPEAT_NGRAM_SIZES = (1, 3)
FEATURE_COUNT = (
    CHAR_CLASS_COUNT + len(WORD_LENGTH_BINS) + 1 + len(REPEAT_NGRAM_SIZES) + 2
)


def _count_repeats(
    hashes: np.ndarray, passage_ids: np.ndarray, n_passages: int
) -> np.ndarray:
    """Count the hashes in each passage that duplicate an earlier hash in that passage."""
    keys = np.sort(passage_ids << 32 | (mix64(hashes) >> 32).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_passages)


def _compute_category_distribution(
    categories: np.ndarray, n_categories: int, passage_ids: np.ndarray, n_passages: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * n_categories + categories, minlength=n_passages * n_categories
    ).reshape(n_passages, n_categories)
    return counts / counts.sum(axis=1, keepdims=True)


def passage_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most PASSAGE_WORDS words, without truncation. The features are
    the character class and word length distributions, the fractions of duplicate words, duplicate n-grams and
    consecutive duplicate words, and the passage length.
    """
    words = split_words(texts)
    bag_sizes = -(-words.counts // PASSAGE_WORDS)
    n_passages = bag_sizes.sum()
    text_ids = segment_ids(words.counts)
    positions = places(words.counts)
    passage_ids = (np.cumsum(bag_sizes) - bag_sizes)[text_ids] + positions * bag_sizes[
        text_ids
    ] // words.counts[text_ids]
    lengths = np.bincount(passage_ids, minlength=n_passages)

    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    spans = np.minimum(
        np.diff(words.starts, append=len(words.kinds)),
        text_ends[text_ids] - words.starts,
    )
    char_classes = words.kinds[np.repeat(words.starts, spans) + places(spans)]
    lagged_hashes = [
        np.where(positions >= lag, np.roll(words.codes, lag), 0)
        for lag in range(max(REPEAT_NGRAM_SIZES))
    ]
    ngram_hashes = [
        sum(
            mix64(hashes + GOLDEN_RATIO_64) << lag
            for lag, hashes in enumerate(lagged_hashes[:n])
        )
        for n in REPEAT_NGRAM_SIZES
    ]
    features = [
        _compute_category_distribution(
            char_classes, CHAR_CLASS_COUNT, np.repeat(passage_ids, spans), n_passages
        ),
        _compute_category_distribution(
            np.searchsorted(WORD_LENGTH_BINS, spans),
            len(WORD_LENGTH_BINS) + 1,
            passage_ids,
            n_passages,
        ),
        *(
            _count_repeats(hashes, passage_ids, n_passages) / lengths
            for hashes in ngram_hashes
        ),
        np.bincount(passage_ids, words.codes == lagged_hashes[1], n_passages) / lengths,
        lengths / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(features)), bag_sizes


@dataclass(frozen=True)
class QualityModel:
    """A trained attention network and its feature standardisation parameters."""

    net: Parameters
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        most_documents: int = 4000,
        most_bytes: int = 16 << 20,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on a sample of `labels` (`doc_id`, `label`; 1 is high quality). Sample limits apply per class.

        Only `doc_id` and `text` are read from `documents`. If there are no valid labels, every non-blank text
        scores 0.5.
        """
        sample = sample_labelled_documents(
            documents, labels, most_documents, most_bytes
        )
        chunk_features = map(passage_features, [[], *chunks(sample.texts)])
        features, bag_sizes = map(np.concatenate, zip(*chunk_features))
        centre = np.zeros(FEATURE_COUNT)
        scale = np.ones(FEATURE_COUNT)
        if len(features):
            # Floor the scale so that a feature with low variance in the sample cannot dominate at inference.
            centre = features.mean(axis=0)
            scale = np.maximum(features.std(axis=0), 0.15)
        non_empty = bag_sizes > 0
        net = train(
            (features - centre) / scale,
            bag_sizes[non_empty],
            sample.labels[non_empty],
            sample.weights[non_empty],
            seed,
        )
        return cls(net, centre, scale)

    def assess(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the score of each text and the attention weight of each passage, in input order."""
        features, bag_sizes = passage_features(texts)
        output = forward(
            self.net, (features - self.centre) / self.scale, bag_sizes[bag_sizes > 0]
        )
        scores = np.zeros(len(bag_sizes))
        scores[bag_sizes > 0] = sigmoid(output.logits)
        return scores, output.attention

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full, untruncated text is high quality. Null, empty or blank text scores 0.

        The score depends only on the text, so duplicate rows get the same score and other columns are ignored.
        """
        return build_score_column(lambda texts: self.assess(texts)[0], text)
