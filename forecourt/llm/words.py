"""Batches of texts as numpy arrays of character kinds and hashed words, for use inside tasks."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19

# Kinds of character. Letters and digits come first, then the other visible ones, then white space.
CHAR_CLASS_COUNT = 9
LETTER, CAPITAL, DIGIT, FULL_STOP, PAUSE, EXCLAMATION, SYMBOL, SPACE, LINE_BREAK = (
    range(CHAR_CLASS_COUNT)
)
_PUNCTUATION_BY_CLASS = {
    FULL_STOP: ".。।",
    PAUSE: ",;:'\"()-’“”、，",
    EXCLAMATION: "!?¡¿！？",
    LINE_BREAK: "\n\r",
}


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LMN":
        return DIGIT if category[0] == "N" else CAPITAL if category == "Lu" else LETTER
    marked = (
        kind for kind, marks in _PUNCTUATION_BY_CLASS.items() if character in marks
    )
    return next(marked, SPACE if character.isspace() else SYMBOL)


# Both tables cover the Basic Multilingual Plane. Characters beyond it take the last entry: a symbol without case.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(point)) for point in range(1 << 16)], np.uint8
)
_LOWERCASE_OFFSETS = np.array(
    [ord(chr(point).lower()[0]) - point for point in range(1 << 16)], np.int32
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sanitize_utf8(text: str | Column) -> Column:
    """A text column as Python can read it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Consecutive runs of whole texts of about `size` bytes, so that working memory does not follow the batch."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    firsts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    for first, end in zip(firsts, [*firsts[1:], len(texts)]):
        yield texts[first:end].to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For runs of the given sizes laid end to end, the number of the run that each item is in."""
    return np.repeat(np.arange(len(sizes)), sizes)


def places(sizes: np.ndarray) -> np.ndarray:
    """For runs of the given sizes laid end to end, each item's place in its run, from 0."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts that were laid end to end, each followed by a line break."""

    kinds: np.ndarray  # per character
    starts: np.ndarray  # per word, the index of its first character
    codes: np.ndarray  # per word, a 64-bit hash of its lower-case form
    counts: np.ndarray  # per text, its number of words


def split_words(texts: Sequence[str], last_kind: int = SYMBOL) -> TokenizedTexts:
    """Find the runs of characters of the kinds up to `last_kind`; by default, whatever white space separates."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.int32)
    kinds = _CHAR_CLASSES.take(points, mode="clip")
    inside = kinds <= last_kind
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    letters = points[inside]
    placed = (places(lengths) + 1) << 21 | letters + _LOWERCASE_OFFSETS.take(
        letters, mode="clip"
    )
    codes = np.add.reduceat(mix64(placed.view(np.uint64)), np.cumsum(lengths) - lengths)
    ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return TokenizedTexts(
        kinds, starts, codes, np.diff(np.searchsorted(starts, ends), prepend=0)
    )
