"""Normalization and validation of company IDs (CNPJ), postcodes (CEP) and state codes (UF)."""

from string import ascii_lowercase, ascii_uppercase, digits

from forecourt.functions.sql_text import ColumnFunction, quote, quote_all, quote_map
from forecourt.functions.text import WHITESPACE
from forecourt.vocabulary import REGION_OF_STATE, STATE_CODES, STATE_OF_NAME

# Modulo-11 weights for the first and second CNPJ check digits.
_FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
_SECOND_CHECK_WEIGHTS = (6, *_FIRST_CHECK_WEIGHTS)
_PLACEHOLDER_CNPJS = tuple(digit * 14 for digit in digits)


def _extract_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]+', '')"


@ColumnFunction
def clean_cnpj(text: str) -> str:
    """Normalize a CNPJ to 14 digits; null if it has no digits, too many digits or 14 identical digits."""
    padded = f"lpad({_extract_digits(text)}, 14, '0')"
    clean_pattern = quote(r"\A(?!(.)\1{13})[0-9]{14}\z")
    return f"""
        CASE WHEN {text} RLIKE {clean_pattern} THEN {text}
             WHEN length({_extract_digits(text)}) <= 14 AND {padded} NOT IN ({quote_all(_PLACEHOLDER_CNPJS)})
             THEN {padded}
        END"""


@ColumnFunction
def has_valid_check_digits(cnpj: str) -> str:
    """Return whether both check digits of a normalized CNPJ are valid; false for null."""

    def build_digit_check(weights: tuple[int, ...]) -> str:
        weighted_sum = " + ".join(
            f"{weight} * int(substr({cnpj}, {pos}, 1))"
            for pos, weight in enumerate(weights, 1)
        )
        return f"pmod(-({weighted_sum}), 11) % 10 = int(substr({cnpj}, {len(weights) + 1}, 1))"

    return f"coalesce({build_digit_check(_FIRST_CHECK_WEIGHTS)} AND {build_digit_check(_SECOND_CHECK_WEIGHTS)}, false)"


@ColumnFunction
def verified_cnpj(text: str) -> str:
    """Return the normalized CNPJ if its check digits are valid, otherwise null."""
    # Bind the normalized CNPJ to a lambda variable so that the check does not recompute it for every digit.
    return f"transform(array({clean_cnpj.sql(text)}), id -> IF({has_valid_check_digits.sql('id')}, id, NULL))[0]"


@ColumnFunction
def is_scientific(text: str) -> str:
    """Return whether a spreadsheet converted the ID to scientific notation (4.35e+13), losing trailing digits."""
    return f"{text} RLIKE '[eE][+-]?[0-9]'"


@ColumnFunction
def formatted_cnpj(cnpj: str) -> str:
    """Format a CNPJ as XX.XXX.XXX/XXXX-XX; strings that are not 14 characters long are left unchanged."""
    pattern = quote(r"\A(.{2})(.{3})(.{3})(.{4})(.{2})\z")
    return f"regexp_replace({cnpj}, {pattern}, '$1.$2.$3/$4-$5')"


@ColumnFunction
def cnpj_root(cnpj: str) -> str:
    """Return the eight-digit CNPJ root shared by all branches of a company group."""
    return f"substr({cnpj}, 1, 8)"


@ColumnFunction
def padded_cep(text: str) -> str:
    """Restore a postcode's leading zeros without removing punctuation or truncating it."""
    return f"lpad({text}, greatest(length({text}), 8), '0')"


@ColumnFunction
def clean_cep(text: str) -> str:
    """Extract a postcode's digits and zero-pad them to eight; null if there are no digits."""
    return padded_cep.sql(f"nullif({_extract_digits(text)}, '')")


@ColumnFunction
def state_code(text: str) -> str:
    """Trim and uppercase a state code; null if it is not one of the 27 valid codes."""
    normalized = f"translate(btrim({text}, {quote(WHITESPACE)}), '{ascii_lowercase}', '{ascii_uppercase}')"
    codes = quote_all(STATE_CODES)
    return f"CASE WHEN {text} IN ({codes}) THEN {text} WHEN {normalized} IN ({codes}) THEN {normalized} END"


@ColumnFunction
def state_named(folded_name: str) -> str:
    """Look up the state code for a case- and accent-folded state name; null if there is no match."""
    return f"try_element_at({quote_map(STATE_OF_NAME)}, {folded_name})"


@ColumnFunction
def region_of(uf: str) -> str:
    """Look up the macro-region for a state code; null if there is no match."""
    return f"try_element_at({quote_map(REGION_OF_STATE)}, {uf})"
