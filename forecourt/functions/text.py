"""Text normalization: missing values, trimming, and case and accent folding."""

import re
import unicodedata
from collections.abc import Iterable
from itertools import chain

from forecourt.functions.sql_text import ColumnFunction, quote, quote_all
from forecourt.vocabulary import MISSING_TOKENS

# All characters with the Unicode White_Space property; Spark's trim removes only the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII replacements for ordinal indicators, dashes, curly quotes and the no-break space.
_SYMBOL_REPLACEMENTS = {
    "º": "O",
    "ª": "A",
    "–": "-",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "\xa0": " ",
}
# Characters that expand to two when folded, followed by their case and accent variants.
_LIGATURES = {"ß": "SS", "Æ": "AE", "Œ": "OE", "—": "--"}
_LIGATURE_VARIANTS = {
    "ẞ": "ß",
    "æ": "Æ",
    "Ǣ": "Æ",
    "ǣ": "Æ",
    "Ǽ": "Æ",
    "ǽ": "Æ",
    "œ": "Œ",
}
_COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))
# Fast path: most values are already trimmed ASCII with no lowercase letters and need no folding.
_ALREADY_FOLDED_PATTERN = r"\A(?! )[ -`]*+(?<! )\z"


def _build_latin_uppercase_map() -> dict[str, str]:
    """Map each lowercase or accented Latin letter to its uppercase ASCII form, based on its Unicode name."""
    uppercase_map = {}
    for letter in map(chr, chain(range(ord("a"), 0x250), range(0x1E00, 0x1F00))):
        name_match = re.fullmatch(
            r"LATIN \w+ LETTER ([A-Z])( WITH (?!SMALL).+)?",
            unicodedata.name(letter, ""),
        )
        if name_match:
            uppercase_map[letter] = name_match[1]
    return uppercase_map


_REPLACEMENTS = _build_latin_uppercase_map() | _SYMBOL_REPLACEMENTS | _LIGATURE_VARIANTS
# A single translate() strips accents and uppercases. Combining accents have no replacement, so it deletes them.
_FOLD_FROM = "".join(_REPLACEMENTS) + _COMBINING_ACCENTS
_FOLD_TO = "".join(_REPLACEMENTS.values())


@ColumnFunction
def missing_as_null(text: str) -> str:
    """Replace missing-value tokens such as 'N/A' with null; tokens with surrounding whitespace are left unchanged."""
    return f"IF({text} IN ({quote_all(MISSING_TOKENS)}), NULL, {text})"


@ColumnFunction
def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    # Trimming by a character set is slow, so check the first and last characters before doing it.
    needs_trim = " OR ".join(
        f"contains({quote(WHITESPACE)}, substr({text}, {pos}, 1))" for pos in (1, -1)
    )
    return f"IF({needs_trim}, btrim({text}, {quote(WHITESPACE)}), {text})"


@ColumnFunction
def folded(text: str) -> str:
    """Normalize text for name matching: strip accents, uppercase and trim.

    Internal spaces and characters from non-Latin scripts are preserved.
    """
    normalized = f"translate({text}, {quote(_FOLD_FROM)}, {quote(_FOLD_TO)})"
    for ligature, replacement in _LIGATURES.items():
        normalized = f"replace({normalized}, '{ligature}', '{replacement}')"
    return f"IF({text} RLIKE {quote(_ALREADY_FOLDED_PATTERN)}, {text}, btrim({normalized}, {quote(WHITESPACE)}))"


@ColumnFunction
def is_one_of(text: str, values: Iterable[str]) -> str:
    """Return whether `text` is in `values`; false rather than null for null input."""
    return f"coalesce({text} IN ({quote_all(values)}), false)"
