"""Toxicity classifier that compares the compressed size of text windows under two zstandard dictionaries.

One dictionary is trained on toxic documents and one on non-toxic documents. Each window is compressed with both,
and its margin is the number of bytes saved by the toxic dictionary. Margins above a threshold contribute to the
document's score. The threshold and score are calibrated on out-of-fold texts.

Most words in a toxic document are non-toxic, which requires two changes to standard dictionary compression:

- The built-in trainer selects frequent content, so both classes get nearly identical dictionaries. This trainer
  also uses greedy set cover, but only selects words that are significantly rarer in the other class.
- Encoding a match on a short word costs more than it saves, so each word is hashed to eight bytes first.
"""

import heapq
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from forecourt.llm.supervision import (
    LabelledSample,
    fit_logistic,
    sample_labelled_documents,
    log_loss,
    build_score_column,
    sigmoid,
)
from forecourt.llm.words import (
    DIGIT,
    GOLDEN_RATIO_64,
    chunks,
    mix64,
    segment_ids,
    places,
    split_words,
)

WINDOW_WORDS = 30
PASSAGE_WINDOWS = 12
# Zero padding appended to each window so that zstandard never skips compression because the input is too short.
PADDING_WORDS = 4
DICTIONARY_WORDS = 8192
# A dictionary word must be over MIN_LIFT times as likely in its class. COVER_DEPTH such words cover a text.
MIN_LIFT = 20
COVER_DEPTH = 4

CALIBRATION_FOLDS = 4
# Hyperparameter grid: a dictionary word's minimum log-likelihood ratio (nats) and the margin noise floor (bytes).
EVIDENCE_LEVELS = (6, 8, 11, 16)
THRESHOLDS = (0, 2, 6)

# Padding for both ends of a dictionary, where zstandard does not find matches.
_FILLER = bytes(range(1, 17))
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 4,
    "window_log": 17,
    "hash_log": 17,
    "chain_log": 17,
}


def encode_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Encode each text as an array of case-insensitive 64-bit hashes, one per alphanumeric word."""
    words = split_words(texts, DIGIT)
    return np.split(words.codes, np.cumsum(words.counts))[:-1]


def _greedy_set_cover(
    text_ids: np.ndarray, word_ids: np.ndarray, n_texts: int
) -> list[int]:
    """Given (text, word) pairs, repeatedly select the word that occurs in the most texts not yet fully covered."""
    order = np.argsort(word_ids, kind="stable")
    unique_words, offsets = np.unique(word_ids[order], return_index=True)
    inverted_index = dict(
        zip(unique_words.tolist(), np.split(text_ids[order], offsets[1:]))
    )
    remaining_depth = np.full(n_texts, COVER_DEPTH)
    selected = []
    heap = sorted(
        (-len(postings), candidate) for candidate, postings in inverted_index.items()
    )
    while heap and len(selected) < DICTIONARY_WORDS:
        neg_cached_gain, candidate = heapq.heappop(heap)
        gain = int(np.count_nonzero(remaining_depth[inverted_index[candidate]] > 0))
        if gain == -neg_cached_gain:
            selected.append(candidate)
            remaining_depth[inverted_index[candidate]] -= 1
        elif gain:
            heapq.heappush(heap, (-gain, candidate))
    return selected


class _DictionaryTrainer:
    """Trains compression dictionaries from an index of the distinct words in each training text."""

    def __init__(self, texts: Sequence[np.ndarray], labels: np.ndarray):
        unique_words = [np.unique(words) for words in texts]
        self._labels = labels
        self._text = segment_ids(
            np.array([len(words) for words in unique_words], np.int64)
        )
        self._codes, self._word = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *unique_words]), return_inverse=True
        )

    def dictionaries(
        self, train_mask: np.ndarray, min_evidence: float
    ) -> tuple[bytes, bytes]:
        """Return the raw (non-toxic, toxic) dictionaries trained on the texts selected by `train_mask`."""
        class_masks = [
            (train_mask & (self._labels == label))[self._text] for label in (0, 1)
        ]
        counts = np.array(
            [
                np.bincount(self._word[class_mask], minlength=len(self._codes))
                for class_mask in class_masks
            ]
        )
        totals = counts.sum(axis=1, keepdims=True) + 1
        expected = totals / totals.sum() * np.maximum(counts.sum(axis=0), 1)
        is_significant = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=0
        ) >= min_evidence
        rates = counts / totals
        contents = []
        for class_mask, is_discriminative in zip(
            class_masks, is_significant & (rates > MIN_LIFT * rates[::-1])
        ):
            is_candidate = class_mask & is_discriminative[self._word]
            selected = _greedy_set_cover(
                self._text[is_candidate], self._word[is_candidate], len(self._labels)
            )
            # Put the most useful words last, where match offsets are cheapest to encode.
            contents.append(_FILLER + self._codes[selected[::-1]].tobytes() + _FILLER)
        return contents[0], contents[1]


def window_margins(
    texts: Sequence[np.ndarray], dictionaries: tuple[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's margin and each text's window count (at least one). The windows cover every word."""
    word_counts = np.array([len(words) for words in texts], np.int64)
    window_counts = np.maximum(-(-word_counts // WINDOW_WORDS), 1)
    window_indices, positions = np.divmod(places(word_counts), WINDOW_WORDS)
    windows = np.zeros((window_counts.sum(), WINDOW_WORDS + PADDING_WORDS), np.uint64)
    windows[
        np.repeat(np.cumsum(window_counts) - window_counts, word_counts)
        + window_indices,
        positions,
    ] = np.concatenate(texts)
    buffers = windows.view(f"V{windows.strides[0]}").ravel().tolist()
    compressed_sizes = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        compressed_sizes.append(np.fromiter(map(len, map(compress, buffers)), np.int64))
    return compressed_sizes[0] - compressed_sizes[1], window_counts


def _worst_passage_features(
    margins: np.ndarray, window_counts: np.ndarray, threshold: int
) -> np.ndarray:
    """Return per-text features: intercept, log1p of the top passage's excess margin, and log of the passage size.

    Max pooling over passages prevents surrounding non-toxic text from diluting a toxic passage.
    """
    cumulative_excess = np.r_[0, np.cumsum(np.maximum(margins - threshold, 0))]
    text_ends = np.cumsum(window_counts)
    passage_ends = np.minimum(
        np.arange(len(margins)) + PASSAGE_WINDOWS, np.repeat(text_ends, window_counts)
    )
    max_excess = np.maximum.reduceat(
        cumulative_excess[passage_ends] - cumulative_excess[:-1],
        text_ends - window_counts,
    )
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            np.log1p(max_excess),
            np.log(np.minimum(window_counts, PASSAGE_WINDOWS)),
        ]
    )


def _drop_near_duplicates(
    sample: LabelledSample,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Deduplicate by label and word trigram MinHash, since duplicates would inflate the evidence for their words."""
    deduplicated = {}
    texts = (words for chunk in chunks(sample.texts) for words in encode_words(chunk))
    for words, label, weight in zip(texts, sample.labels, sample.weights):
        trigram_hashes = mix64(
            (words * GOLDEN_RATIO_64 + np.roll(words, 1)) * GOLDEN_RATIO_64
            + np.roll(words, 2)
        )
        deduplicated.setdefault(
            (label, trigram_hashes.max(initial=0)), (words, label, weight)
        )
    texts, labels, weights = zip(*deduplicated.values())
    return list(texts), np.array(labels), np.array(weights) / np.mean(weights)


@dataclass(frozen=True)
class ToxicityModel:
    """The raw (non-toxic, toxic) compression dictionaries and their calibration parameters."""

    dictionaries: tuple[bytes, bytes] = (_FILLER, _FILLER)
    threshold: int = 0
    # Prior: most texts are non-toxic, and a margin above the threshold indicates toxicity.
    coefficients: tuple[float, ...] = (-2.0, 1.0, 0.0)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        most_documents: int = 4000,
        most_bytes: int = 12 << 20,
    ) -> "ToxicityModel":
        """Train on a sample of `labels` (`doc_id`, `label`; 1 is toxic). Sample limits apply per class.

        Only `doc_id` and `text` are read from `documents`. If there are no valid labels, every text scores 0.12.
        """
        sample = sample_labelled_documents(
            documents, labels, most_documents, most_bytes
        )
        return cls.fit_sample(sample) if len(sample.labels) else cls()

    @classmethod
    def fit_sample(cls, sample: LabelledSample) -> "ToxicityModel":
        """Train with the evidence level and threshold that minimise log loss on out-of-fold margins."""
        texts, labels, weights = _drop_near_duplicates(sample)
        trainer = _DictionaryTrainer(texts, labels)
        candidates = []
        fold_ids = np.arange(len(texts)) * CALIBRATION_FOLDS // len(texts)
        for min_evidence in EVIDENCE_LEVELS:
            fold_results = [
                window_margins(
                    list(itertools.compress(texts, validation_mask)),
                    trainer.dictionaries(~validation_mask, min_evidence),
                )
                for validation_mask in fold_ids == np.unique(fold_ids)[:, None]
            ]
            for threshold in THRESHOLDS:
                features = np.vstack(
                    [
                        _worst_passage_features(*result, threshold)
                        for result in fold_results
                    ]
                )
                fitted = fit_logistic(
                    features, labels, weights, np.array(cls.coefficients), strength=1.0
                )
                candidates.append(
                    (
                        log_loss(features @ fitted, labels, weights),
                        min_evidence,
                        threshold,
                        tuple(fitted),
                    )
                )
        _, min_evidence, threshold, coefficients = min(candidates)
        return cls(
            trainer.dictionaries(np.ones(len(texts), bool), min_evidence),
            threshold,
            coefficients,
        )

    def assess(self, texts: Sequence[str]) -> np.ndarray:
        """Return the toxicity score of each text. Requires at least one text."""
        return sigmoid(
            _worst_passage_features(
                *window_margins(encode_words(texts), self.dictionaries), self.threshold
            )
            @ self.coefficients
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full, untruncated text is toxic.

        Null or empty text scores the same as a short text with zero margin. The score depends only on the text,
        so duplicate rows get the same score and other columns are ignored.
        """
        return build_score_column(self.assess, text)
