"""Synthetic test documents: randomly generated text and edge-case rows."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.brute_force import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ka",
    "lé",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vö",
    "zu",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "_metadata",
        "_salt",
        "a",
        "bag",
        "block",
        "component",
        "count",
        "digest",
        "file",
        "host",
        "kept",
        "label_2",
    ),
    *(
        "length",
        "node",
        "paragraph",
        "position",
        "rank",
        "row",
        "score",
        "text_key",
        "tokens",
        "weight",
        "whole",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "😀 日本語 İß",
    "word " * 60_000,
    "y" * 300_000,
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words, `num_words` in total."""
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(f"{token}." if rng.random() < 0.1 else token for token in tokens)


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text`."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    return make_df(
        spark,
        [(*(*row, "en", "src0")[:4], len(row[1] or "")) for row in rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in CONFLICTING_COLUMNS."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def shingle_bag(text: str | None, width: int = 5) -> Counter:
    """Count the shingles of `width` words in the lowercased text."""
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Return the weighted Jaccard similarity: the sum of minimum counts divided by the sum of maximum counts."""
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
