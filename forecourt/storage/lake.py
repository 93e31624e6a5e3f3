"""Parquet storage for the tables passed between pipeline layers."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.errors import MissingInputError
from forecourt.operators.stacking import union_all
from forecourt.schema import Table
from forecourt.storage import files
from forecourt.storage.scratch import scratch_folder
from forecourt.storage.splits import read_parquet

_STATS_FILE = "_figures.json"


@dataclass(frozen=True)
class Lake:
    """An output folder laid out as `<root>/<layer>/<table>`."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at `root`, or a new one in shared scratch storage if no root is given."""
        return cls(spark, root or scratch_folder(spark, "lake"))

    def path(self, folder: str) -> str:
        """Return the full path of a folder in the lake."""
        return f"{self.root}/{folder}"

    def read_folder(self, folder: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet folder. Raise MissingInputError if it has no _SUCCESS marker, as it may be incomplete."""
        if not files.exists(self.spark, self.path(f"{folder}/_SUCCESS")):
            raise MissingInputError(
                f"{self.path(folder)} is absent or unfinished; run the job that stores it."
            )
        return read_parquet(self.spark, schema, self.path(folder))

    def write_folder(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite a folder with `df` and read it back."""
        df.write.mode("overwrite").parquet(self.path(folder))
        return self.read_folder(folder, df.schema)

    def has(self, table: Table) -> bool:
        """Return whether the table's folder exists, even if it is only partially written."""
        return files.exists(self.spark, self.path(table.folder))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return self.read_folder(table.folder, table.ddl).selectExpr(*table.columns)

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's schema, overwrite the table and read it back."""
        return self.write_folder(table.folder, table.conform(df))

    def write_figures(self, table: Table, stats: Mapping[str, Any]) -> None:
        """Write build statistics inside the table's folder, so that overwriting the table also removes them."""
        files.create_text_atomically(
            self.spark, self.path(table.folder), _STATS_FILE, json.dumps(stats)
        )

    def read_figures(self, table: Table) -> dict[str, Any]:
        """Read the build statistics stored with a table."""
        path = self.path(f"{table.folder}/{_STATS_FILE}")
        if not files.exists(self.spark, path):
            raise MissingInputError(
                f"{self.path(table.folder)} is absent or unfinished; run the job that stores it."
            )
        return json.loads(files.read_text(self.spark, path))


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its name in `name_col` and its row_count."""
    return union_all(
        df.selectExpr(f"'{name}' AS {name_col}", "count(*) AS row_count")
        for name, df in tables.items()
    )
