"""Unions by column name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from forecourt.functions.sql_text import quote


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{quote(name)} AS {label_col}", "*") for name, df in dfs.items()
    )
