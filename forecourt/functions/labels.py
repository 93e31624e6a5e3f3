"""Formatting of dashboard labels. Values are rounded half to even."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_thousands(count: str) -> str:
    return f"replace(format_number({count}, 0), ',', '.')"


def count_label(count: str) -> Column:
    """Format a count with thousands separators, e.g. 12345 as '12.345'."""
    return F.expr(_format_thousands(count))


def format_count_with_percent(count: str, total: str) -> Column:
    """Format a count with its percentage, e.g. 10246 of 12345 as '10.246 (83%)'; null if `total` is 0."""
    percent = f"bround(try_divide(cast({count} AS decimal(19, 0)) * 100, {total}))"
    return F.expr(f"concat({_format_thousands(count)}, ' (', string({percent}), '%)')")


def thousand_m3_label(m3: str) -> Column:
    """Format a decimal volume in thousands, e.g. 1234500 as '1234.5 mil m³'."""
    return F.expr(f"concat(string(bround({m3} * 0.001, 1)), ' mil m³')")


def million_m3_label(m3: str) -> Column:
    """Format a decimal volume in millions, e.g. 12345000 as '12.3 M m³'."""
    return F.expr(f"concat(string(bround({m3} * 0.000001, 1)), ' M m³')")
