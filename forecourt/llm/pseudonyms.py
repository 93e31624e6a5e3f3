"""Replace PII with format-preserving pseudonyms, using only built-in Spark functions.

A single regex finds candidates of every PII type. Each candidate is validated for its type and encrypted with a
keyed permutation, and its check digits are recomputed. A pseudonym is therefore a valid value in the same format,
is consistent across documents without a lookup table or shuffle, and can be reversed by anyone with the key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.errors import SettingsError
from forecourt.functions.binding import let
from forecourt.llm.feistel import FeistelCipher

# The first code point and size of each alphabet within which characters are permuted: digits, ASCII letters,
# and the contiguous ranges of accented letters in Latin-1.
ALPHABET_RANGES = (
    (0x30, 10),
    (0x41, 26),
    (0x61, 26),
    (0xC0, 23),
    (0xD8, 7),
    (0xE0, 23),
    (0xF8, 7),
)

# The years 1900 to 2099 contain exactly 17 * 4297 days.
BASE_DATE = "1900-01-01"
DAY_RADICES = (17, 4297)

_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Date formats and their regexes. An ambiguous date uses the first format that parses it.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR_PATTERN}/\d\d/\d\d",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}",
}


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _extract_numbers(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<int>")


def _strip_separators(value: Column) -> Column:
    return F.regexp_replace(value, r"\W", "")


def _restore_separators(value: Column, stripped: Column) -> Column:
    """Insert the separators from `value` into `stripped` at their original positions."""

    def apply_format(replacement: Column) -> Column:
        def replace_character(char: Column, i: Column) -> Column:
            return F.when(char.rlike(r"\W"), char).otherwise(
                F.substring(
                    replacement, F.length(_strip_separators(F.left(value, i))) + 1, 1
                )
            )

        return F.array_join(
            F.transform(_split_characters(value), replace_character), ""
        )

    return let(stripped, apply_format)


def _permute_characters(text: Column, permute: FeistelCipher, tweak: Column) -> Column:
    """Permute `text`, keeping each character in its alphabet. Characters outside ALPHABET_RANGES are unchanged."""

    def encode_code_point(code_point: Column) -> Column:
        encoded = F.array(code_point, F.lit(1), F.lit(0))
        for start, size in ALPHABET_RANGES:
            range_encoding = F.array(F.lit(start), F.lit(size), code_point - start)
            encoded = F.when(
                code_point.between(start, start + size - 1), range_encoding
            ).otherwise(encoded)
        return encoded

    def permute_and_decode(encoded_chars: Column) -> Column:
        symbols = permute(
            F.transform(encoded_chars, lambda entry: entry[2]),
            F.transform(encoded_chars, lambda entry: entry[1]),
            tweak,
        )
        return F.array_join(
            F.zip_with(
                encoded_chars,
                symbols,
                lambda entry, symbol: F.format_string("%c", entry[0] + symbol),
            ),
            "",
        )

    return let(
        F.transform(
            F.transform(_split_characters(text), lambda char: F.ascii(char)),
            encode_code_point,
        ),
        permute_and_decode,
    )


def _weighted_sum(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `term_fn(digit, index)` over all digits, indexing from zero at the rightmost digit."""
    return F.aggregate(
        F.transform(F.reverse(_extract_numbers(digits, r"\d")), term_fn),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _append_luhn_digit(body: Column) -> Column:
    total = _weighted_sum(
        body,
        lambda digit, i: F.when((i % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(
            digit
        ),
    )
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _append_mod_11_digit(body: Column) -> Column:
    return F.concat(
        body,
        (_weighted_sum(body, lambda digit, i: digit * (i + 2)) * 10 % 11 % 10).cast(
            "string"
        ),
    )


def _pseudonymise_card(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    network = F.left(value, F.lit(1))
    body = F.regexp_extract(_strip_separators(value), "^.(.*).$", 1)
    pseudonym = let(
        F.concat(
            network,
            _permute_characters(body, permute, F.concat(F.lit("card"), network)),
        ),
        _append_luhn_digit,
    )
    return F.when(
        _append_luhn_digit(F.concat(network, body)) == _strip_separators(value),
        _restore_separators(value, pseudonym),
    )


def _pseudonymise_cpf(value: Column, permute: FeistelCipher) -> Column:
    def append_check_digits(body: Column) -> Column:
        return let(let(body, _append_mod_11_digit), _append_mod_11_digit)

    body = F.left(_strip_separators(value), F.lit(9))
    return F.when(
        append_check_digits(body) == _strip_separators(value),
        _restore_separators(
            value, append_check_digits(_permute_characters(body, permute, F.lit("cpf")))
        ),
    )


def _pseudonymise_iban(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code."""
    country_code = F.left(value, F.lit(2))
    account = F.substr(_strip_separators(value), F.lit(5))

    def build_iban(body: Column) -> Column:
        rotated = _split_characters(F.concat(body, country_code, F.lit("00")))
        numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        return F.format_string("%s%02d%s", country_code, 98 - remainder, body)

    pseudonym = let(
        _permute_characters(account, permute, F.concat(F.lit("iban"), country_code)),
        build_iban,
    )
    return F.when(
        build_iban(account) == _strip_separators(value),
        _restore_separators(value, pseudonym),
    )


def _pseudonymise_ssn(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise an SSN within the valid ranges: area 1 to 899 except 666, with a non-zero group and serial."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    symbols = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + F.when(permuted[0] < 665, 1).otherwise(2),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        let(permute(symbols, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn),
    )


def _pseudonymise_ip_address(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value, r"\d+")
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    symbols = permute(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low),
        radices,
        F.lit("ip"),
    )
    permuted_octets = F.zip_with(
        symbols, lower_bounds, lambda symbol, low: (symbol + low).cast("string")
    )
    return F.when(F.array_max(octets) <= 255, F.array_join(permuted_octets, "."))


def _pseudonymise_phone(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving the country code if it is +1 or is followed by a separator."""
    country_code = F.regexp_extract(value, r"^\+(1|\d{1,3}\b)", 1)
    pseudonym = F.concat(
        country_code,
        _permute_characters(
            F.substr(_strip_separators(value), F.length(country_code) + 1),
            permute,
            F.lit("phone"),
        ),
    )
    return F.when(
        F.length(_strip_separators(value)).between(8, 15),
        _restore_separators(value, pseudonym),
    )


def _pseudonymise_date(value: Column, permute: FeistelCipher) -> Column:
    def permute_date(parsed: Column) -> Column:
        day_offset = F.datediff(parsed["day"], F.lit(BASE_DATE))
        base_date = F.lit(BASE_DATE).cast("date")
        symbols = F.array(
            day_offset % DAY_RADICES[0], F.floor(day_offset / DAY_RADICES[0])
        )
        permuted = permute(symbols, F.lit(list(DAY_RADICES)), F.lit("date"))
        new_date = let(
            permuted,
            lambda digits: F.date_add(
                base_date, digits[0] + digits[1] * DAY_RADICES[0]
            ),
        )
        return F.when(
            parsed.isNotNull(), F.call_function("date_format", new_date, parsed["form"])
        )

    parse_attempts = (
        F.struct(
            F.when(
                value.rlike(f"^{pattern}$"), F.try_to_date(value, date_format)
            ).alias("day"),
            F.lit(date_format).alias("form"),
        )
        for date_format, pattern in DATE_FORMATS.items()
    )
    return let(
        F.get(
            F.filter(
                F.array(*parse_attempts), lambda parsed: parsed["day"].isNotNull()
            ),
            0,
        ),
        permute_date,
    )


def _pseudonymise_email(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise an email address, preserving the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat_ws(
        "@", _permute_characters(local_part, permute, F.lit("email")), domain
    )


_SECRET_PREFIX_PATTERN = (
    r"""(?:AKIA|ASIA|gh[pousr]_|(?i:token|secret|password|api_?key) ?[=:] ?["']?)"""
)


def _pseudonymise_secret(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise a secret, preserving the prefix or key name used to detect it."""
    prefix = F.regexp_extract(value, f"^{_SECRET_PREFIX_PATTERN}", 0)
    return F.concat(
        prefix,
        _permute_characters(
            F.substr(value, F.length(prefix) + 1), permute, F.lit("secret")
        ),
    )


@dataclass(frozen=True)
class PiiType:
    """A PII type's detection regex and pseudonym function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_NATIONAL_PHONE_PATTERN = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"

# If two patterns match at the same position, the one listed first takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymise_email,
    ),
    "secret": PiiType(
        rf"(?:AKIA|ASIA)[A-Z\d]{{16}}|(?!A[KS]IA){_SECRET_PREFIX_PATTERN}[\w/+-]{{16,512}}",
        _pseudonymise_secret,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": PiiType(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "cpf": PiiType(r"\d{3}\.\d{3}\.\d{3}-\d\d", _pseudonymise_cpf),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ip": PiiType(
        rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        _pseudonymise_ip_address,
    ),
    "date": PiiType("|".join(dict.fromkeys(DATE_FORMATS.values())), _pseudonymise_date),
    "phone": PiiType(
        rf"(?:\+\d{{1,3}}[ .-]?)?{_NATIONAL_PHONE_PATTERN}|\+\d(?:[ .()-]{{0,2}}\d){{7,14}}",
        _pseudonymise_phone,
    ),
}


def _replace_pii(
    text: Column, permute: FeistelCipher, pii_types: Sequence[str]
) -> Column:
    """Return a struct of the pseudonymised `text` and its `findings`."""
    alternatives = "|".join(PII_TYPES[name].pattern for name in pii_types)
    pattern = rf"(?<![\p{{L}}\d])(?:{alternatives})(?:(?![\p{{L}}\d]|\.\d)|(?=T\d\d:))"

    def build_finding(value: Column) -> Column:
        finding = F.lit(None)
        for name in reversed(pii_types):
            type_finding = F.struct(
                F.lit(name).alias("kind"),
                PII_TYPES[name].pseudonym(value, permute).alias("pseudonym"),
            )
            finding = F.when(
                value.rlike(f"^(?:{PII_TYPES[name].pattern})$"), type_finding
            ).otherwise(finding)
        return finding

    def build_result(matches: Column, findings: Column) -> Column:
        replacements = F.zip_with(
            findings,
            matches,
            lambda finding, value: F.coalesce(finding["pseudonym"], value),
        )
        replaced_text = F.array_join(
            F.zip_with(
                F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
            ),
            "",
        )
        valid_findings = F.filter(
            findings, lambda finding: finding["pseudonym"].isNotNull()
        )
        return F.struct(
            F.when(F.size(valid_findings) > 0, replaced_text)
            .otherwise(text)
            .alias("text"),
            valid_findings.alias("findings"),
        )

    candidates = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    return let(
        candidates,
        lambda matches: let(
            F.transform(matches, build_finding),
            lambda findings: build_result(matches, findings),
        ),
    )


def pseudonymise(
    documents: DataFrame,
    key: str,
    pii_types: Sequence[str] = tuple(PII_TYPES),
    restore: bool = False,
) -> DataFrame:
    """Pseudonymise the given `pii_types` in `text`, and list each `kind` and `pseudonym` in `findings`.

    Matches that fail validation, such as a card number with a wrong check digit or 30 February, are unchanged.
    With `restore`, the same key reverses the replacement, except for month-first or unpadded dates whose pseudonym
    also parses in an earlier format. The key appears in the query plan, so Spark logs are as sensitive as the key.

    Each row is processed independently and in full, so duplicate rows get identical results and empty input
    produces empty output. A null text stays null and has no findings. Other columns pass through, but an existing
    `findings` column is overwritten.
    """
    if not key or not pii_types or set(pii_types) - set(PII_TYPES):
        raise SettingsError(
            f"Pseudonyms need a key and one or more of the kinds {', '.join(PII_TYPES)}."
        )
    result = _replace_pii(
        F.col("text"),
        FeistelCipher(key, restore),
        [name for name in PII_TYPES if name in pii_types],
    )
    # Wrap the struct in a generator (explode) so Spark evaluates it once rather than once per field access.
    rows = documents.withColumn("findings", F.explode(F.array(result)))
    return rows.withColumns(
        {"text": F.col("findings.text"), "findings": F.col("findings.findings")}
    )
