"""Helpers for building Spark SQL literals and defining column functions as SQL strings."""

from collections.abc import Callable, Iterable, Mapping
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql import functions as F


class ColumnFunction[**Arguments]:
    """Decorator for a function that builds SQL. Calling it returns a Column; `.sql(...)` returns the SQL string."""

    def __init__(self, sql: Callable[Arguments, str]):
        self.sql = sql
        update_wrapper(self, sql)

    def __call__(self, *args: Arguments.args, **kwargs: Arguments.kwargs) -> Column:
        return F.expr(self.sql(*args, **kwargs))


def quote(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(values: Iterable[str]) -> str:
    """Format `values` as comma-separated SQL string literals, e.g. for an IN list."""
    return ", ".join(map(quote, values))


def quote_map(mapping: Mapping[str, str]) -> str:
    """Format `mapping` as a SQL map literal."""
    return f"map({quote_all(text for pair in mapping.items() for text in pair)})"
