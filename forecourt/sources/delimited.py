"""Column expressions that parse raw CSV bytes into records and fields.

Spark's CSV reader cannot handle these files: it applies one file's header to all files, cannot
skip preamble lines, and does not support Windows-1252. These expressions parse each file using its
own header, so any number of layouts can be read in a single scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.sql_text import quote
from forecourt.sources.catalog import WINDOWS_1252, FileLayout

_BYTE_ORDER_MARK = "X'EFBBBF'"
# Maps ISO-8859-1 control codes to the Windows-1252 characters for the same bytes (dashes, curly quotes, etc.).
_WINDOWS_GLYPHS = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") or chr(byte)
    for byte in range(0x80, 0xA0)
}
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def _field_pattern(layout: FileLayout) -> str:
    """Return a regex for one field. A quote starts a quoted section only at the field start; elsewhere it is literal."""
    return rf'(?:"{_QUOTED_TEXT}")?+[^{layout.separator}\r\n]*+'


def _record_pattern(layout: FileLayout) -> str:
    """Return a regex that skips blank lines and captures the next record in group 1."""
    return rf"\G(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)({_field_pattern(layout)}(?:{layout.separator}{_field_pattern(layout)})*+)"


def body(content_col: str, layout: FileLayout) -> Column:
    """Decode file content, stripping the BOM and preamble lines. Invalid UTF-8 bytes become U+FFFD."""
    without_bom = f"IF(substr({content_col}, 1, 3) = {_BYTE_ORDER_MARK}, substr({content_col}, 4), {content_col})"
    if layout.encoding == WINDOWS_1252:
        control_chars = quote("".join(_WINDOWS_GLYPHS))
        glyphs = quote("".join(_WINDOWS_GLYPHS.values()))
        text_expr = (
            f"translate(decode({without_bom}, 'ISO-8859-1'), {control_chars}, {glyphs})"
        )
    else:
        text_expr = f"make_valid_utf8(string({without_bom}))"
    if layout.report_lines:
        preamble_pattern = quote(rf"\A(?:[^\n]*+\n?){{{layout.report_lines}}}")
        text_expr = f"regexp_replace({text_expr}, {preamble_pattern}, '')"
    return F.expr(text_expr)


def first_record(text_col: str, layout: FileLayout) -> Column:
    """Extract the first record from decoded CSV text, or null if there are no records."""
    return F.expr(
        f"nullif(regexp_extract({text_col}, {quote(_record_pattern(layout))}, 1), '')"
    )


def records(text_col: str, layout: FileLayout) -> Column:
    """Split decoded CSV text into records, including the header. Quoted fields may contain line breaks."""
    return F.expr(
        f"regexp_extract_all({text_col}, {quote(_record_pattern(layout))}, 1)"
    )


def fields(record_col: str, layout: FileLayout) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    separator = quote(layout.separator)
    raw_fields = f"regexp_extract_all({separator} || {record_col}, {quote(f'{layout.separator}({_field_pattern(layout)})')}, 1)"
    quoted_pattern = quote(rf'\A"({_QUOTED_TEXT})"')
    unquote_expr = f"""IF(startswith(f, '"'), replace(regexp_replace(f, {quoted_pattern}, '$1'), '""', '"'), f)"""
    quoted_split = f"transform({raw_fields}, f -> {unquote_expr})"
    plain_split = f"split({record_col}, {separator})"
    return F.expr(f"""IF(contains({record_col}, '"'), {quoted_split}, {plain_split})""")
