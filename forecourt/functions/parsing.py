"""Parse dates and numbers from raw strings. Malformed values become null instead of raising an error."""

from collections.abc import Sequence

from forecourt.errors import SettingsError
from forecourt.functions.sql_text import ColumnFunction, quote
from forecourt.functions.text import WHITESPACE

ISO_FORMAT = "yyyy-MM-dd"
DAY_FIRST_FORMAT = "d/M/yyyy"

_ISO_DATE_PATTERN = quote(r"\A(?!0000)\d{4}-\d\d-\d\d\z")
_DAY_FIRST_DATE_PATTERN = quote(r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z")
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = quote(
    rf"\A{_PADDING_PATTERN}([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+){_PADDING_PATTERN}\z"
)
_DIGITS_PATTERN = quote(r"\A\d++\z")
_DMS_PATTERN = quote(
    rf"\A{_PADDING_PATTERN}([+-]?)(\d{{1,3}}):([0-5]?\d):([0-5]?\d(?:[.,]\d+)?){_PADDING_PATTERN}\z"
)


@ColumnFunction
def iso_date(text: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return f"IF({text} RLIKE {_ISO_DATE_PATTERN}, try_cast({text} AS date), NULL)"


@ColumnFunction
def day_first_date(text: str) -> str:
    """Parse a valid calendar date in strict d/M/yyyy format, with a one- or two-digit day and month."""
    year_first = f"regexp_replace({text}, {_DAY_FIRST_DATE_PATTERN}, '$3-$2-$1')"
    return f"IF({text} RLIKE {_DAY_FIRST_DATE_PATTERN}, try_cast({year_first} AS date), NULL)"


@ColumnFunction
def date_in_formats(text: str, formats: Sequence[str]) -> str:
    """Parse a date using the first matching Spark datetime pattern in `formats`."""
    if isinstance(formats, str) or not formats:
        raise SettingsError(
            f"Date formats must be a non-empty list of patterns, not {formats!r}."
        )
    strict_exprs = {
        ISO_FORMAT: iso_date.sql(text),
        DAY_FIRST_FORMAT: day_first_date.sql(text),
    }
    parse_exprs = (
        strict_exprs.get(pattern, f"try_to_date({text}, {quote(pattern)})")
        for pattern in formats
    )
    return f"coalesce({', '.join(parse_exprs)})"


@ColumnFunction
def number(text: str) -> str:
    """Parse a finite double in decimal or scientific notation; commas, units and 'inf' yield null."""
    value = f"try_cast(regexp_extract({text}, {_NUMBER_PATTERN}, 1) AS double)"
    # Adding 0 * value turns an overflow to infinity into NaN, and -0.0 into 0.0.
    return f"nanvl({value} + 0 * {value}, NULL)"


@ColumnFunction
def coordinate(text: str) -> str:
    """Parse decimal degrees, accepting a point or a comma as the decimal separator."""
    return number.sql(f"replace({text}, ',', '.')")


@ColumnFunction
def dms_coordinate(text: str) -> str:
    """Convert a degrees-minutes-seconds (DMS) string such as -09:49:12,368 to decimal degrees."""
    sign, degrees, minutes, seconds = (
        f"regexp_extract({text}, {_DMS_PATTERN}, {group})" for group in range(1, 5)
    )
    return f"""
        IF({sign} = '-', -1, 1) * (try_cast({degrees} AS double)
                                   + try_cast({minutes} AS double) / 60
                                   + try_cast(replace({seconds}, ',', '.') AS double) / 3600)"""


@ColumnFunction
def whole_number(text: str) -> str:
    """Parse a digits-only string as a bigint; signs, separators and footnote marks yield null."""
    trimmed = f"btrim({text}, {quote(WHITESPACE)})"
    return f"IF({trimmed} RLIKE {_DIGITS_PATTERN}, try_cast({trimmed} AS bigint), NULL)"
