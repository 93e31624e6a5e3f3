"""Readers for source files in the landing zone.

Files are distributed across tasks and each is read whole, so there is no limit on the number of files,
but each file must fit in a task's memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.errors import LayoutError, MissingInputError
from forecourt.functions.sql_text import quote, quote_all
from forecourt.functions.text import missing_as_null
from forecourt.operators.stacking import union_all
from forecourt.sources import catalog, delimited
from forecourt.sources.catalog import CSV, XLSX, FileLayout, Source
from forecourt.sources.workbook import read_sheet_records
from forecourt.storage import files
from forecourt.storage.scratch import scratch_folder

ARCHIVE = "landed_files.parquet"

# Product sheet columns that are not used by any star schema table.
UNUSED_PRODUCT_COLUMNS = (
    "latitude_dms",
    "longitude_dms",
    "data_delivery",
    "num_despacho_delivery",
    "sistema_coordenadas",
    "data_obtencao",
    "origem",
)


@dataclass(frozen=True)
class LandingZone:
    """A landing folder with one subfolder per source, or with the same files packed into an archive table.

    The archive has one row per file, with its path (`caminho`) and binary content (`conteudo`).
    """

    spark: SparkSession
    root: str
    _copies: dict[tuple[str, str], str | None] = field(
        default_factory=dict, compare=False, repr=False
    )

    def require_any(self, layouts: Sequence[FileLayout]) -> None:
        """Raise MissingInputError unless the archive or a subfolder for one of the layouts exists."""
        expected = [*(layout.folder for layout in layouts), ARCHIVE]
        if set(expected).isdisjoint(files.list_names(self.spark, self.root)):
            raise MissingInputError(
                f"{self.root} is no landing folder: it has none of {', '.join(expected)}."
            )

    def delivered(
        self, layout: FileLayout, suffix: str = CSV, with_empty: bool = False
    ) -> DataFrame:
        """Return `caminho` and `conteudo` for each file ending in `suffix`, searching the layout's folder recursively.

        Spark skips names that start with '_' or '.', so those files are read from renamed copies.
        It lists zero-byte files but does not scan them; `with_empty` adds them from the file listing.
        """
        folder = f"{self.root}/{layout.folder}"
        archive_path = f"{self.root}/{ARCHIVE}"
        if files.exists(self.spark, folder):
            files_df = self._scanned(folder, suffix, with_empty).filter(
                "NOT path RLIKE '/[_.]'"
            )
            if copy_folder := self._visible_copies(folder, suffix):
                copies_df = self._scanned(copy_folder, suffix, with_empty)
                files_df = files_df.union(
                    copies_df.selectExpr("replace(path, '/x', '/')", "content")
                )
            return files_df.selectExpr(
                f"'{layout.folder}' || path AS caminho", "content AS conteudo"
            )
        if files.exists(self.spark, archive_path):
            archive_df = self.spark.read.schema(
                "caminho string, conteudo binary"
            ).parquet(archive_path)
            return archive_df.filter(
                f"startswith(caminho, '{layout.folder}/') AND endswith(caminho, '{suffix}')"
            )
        return self.spark.sql("SELECT '' AS caminho, X'' AS conteudo LIMIT 0")

    def headers(self, layout: FileLayout, with_empty: bool = False) -> DataFrame:
        """Return each CSV file's `caminho`, decoded `body` and `header` names (empty if it has no records)."""
        return (
            self.delivered(layout, CSV, with_empty)
            .withColumn("body", delimited.body("conteudo", layout))
            .withColumn("header", delimited.first_record("body", layout))
            .withColumn(
                "header", F.coalesce(delimited.fields("header", layout), F.array())
            )
        )

    def records(self, source: Source, suffixes: Sequence[str] = (CSV,)) -> DataFrame:
        """Return one row per data record, with `caminho`, its `position` in the file and the source's string columns.

        Fails fast if no files are found or a header is missing a required column.
        """
        layout = source.layout
        readers = {CSV: self._csv_records, XLSX: self._workbook_records}
        dfs = [
            readers[suffix](source)
            for suffix in suffixes
            if not self.delivered(layout, suffix).isEmpty()
        ]
        if not dfs:
            raise MissingInputError(
                f"There is no {' or '.join(suffixes)} file in {self.root}/{layout.folder}."
            )
        index_template = "places[{}]" if layout.headers else "{}"
        field_exprs = [
            f"get(fields, {index_template.format(i)}) AS {name}"
            for i, name in enumerate(source.columns)
        ]
        nullify_exprs = [
            f"{missing_as_null.sql(name)} AS {name}" for name in source.columns
        ]
        df = union_all(dfs).filter(f"position >= {int(layout.has_header)}")
        return df.selectExpr("caminho", "position", *field_exprs).selectExpr(
            "caminho", "position", *nullify_exprs
        )

    def _scanned(self, folder: str, suffix: str, with_empty: bool) -> DataFrame:
        """Return the relative `path` (with a leading slash) and `content` of each file visible to Spark."""
        files_df = self.spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
        if with_empty:
            paths = [
                (unquote(uri).replace(":///", ":/", 1),)
                for uri in files_df.inputFiles()
            ]
            paths_df = self.spark.createDataFrame(paths, "path string")
            files_df = union_all(
                [
                    files_df,
                    paths_df.join(files_df, "path", "anti").selectExpr(
                        "path", "X'' AS content"
                    ),
                ]
            )
        return files_df.selectExpr(
            f"substr(path, {len(files.qualify_path(self.spark, folder)) + 1}) AS path",
            "content",
        )

    def _visible_copies(self, folder: str, suffix: str) -> str | None:
        """Copy hidden files to a shared scratch folder and return its path, or None if there are none.

        Each path component is prefixed with 'x' so that Spark does not skip the copies.
        """
        if (folder, suffix) not in self._copies:
            hidden_paths = [
                path
                for path in files.list_hidden_files(self.spark, folder)
                if path.endswith(suffix)
            ]
            copy_folder = scratch_folder(self.spark, "landed") if hidden_paths else None
            prefix_length = len(files.qualify_path(self.spark, folder))
            for path in hidden_paths:
                try:
                    files.copy(
                        self.spark,
                        path,
                        copy_folder + path[prefix_length:].replace("/", "/x"),
                    )
                except Py4JJavaError as error:
                    raise MissingInputError(
                        f"{path} cannot be read: {error.java_exception.getMessage()}"
                    ) from error
            self._copies[folder, suffix] = copy_folder
        return self._copies[folder, suffix]

    def _csv_records(self, source: Source) -> DataFrame:
        layout = source.layout
        headers_df = self.headers(layout)
        if layout.headers and not layout.columns_optional:
            self._require_columns(headers_df, layout)
        indices_sql = ", ".join(
            f"int(array_position(header, {quote(name)})) - 1"
            for name in layout.headers or ()
        )
        return (
            headers_df.selectExpr("caminho", "body", f"array({indices_sql}) AS places")
            .select(
                "caminho",
                "places",
                F.posexplode(delimited.records("body", layout)).alias(
                    "position", "record"
                ),
            )
            .withColumn("fields", delimited.fields("record", layout))
        )

    def _workbook_records(self, source: Source) -> DataFrame:
        date_indices = {
            i for i, name in enumerate(source.columns) if name.startswith("data_")
        }
        return read_sheet_records(self.delivered(source.layout, XLSX), date_indices)

    def _require_columns(self, headers_df: DataFrame, layout: FileLayout) -> None:
        missing_expr = f"IF(size(header) = 0, array(), array_except(array({quote_all(layout.headers)}), header))"
        missing_df = (
            headers_df.selectExpr("caminho", f"explode({missing_expr}) AS name")
            .groupBy("name")
            .agg(F.min("caminho"))
        )
        details = [
            f"{name!r} (first in {path})" for name, path in sorted(missing_df.collect())
        ]
        if details:
            raise LayoutError(
                f"Files in {self.root}/{layout.folder} lack columns: {', '.join(details)}."
            )


def read_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the semicolon-delimited station registry files as strings, matching columns by header name."""
    return LandingZone(spark, folder).records(catalog.STATION_REGISTRY).drop("position")


def read_distributor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Windows-1252 distributor reports as strings, skipping each file's four preamble lines."""
    return (
        LandingZone(spark, folder)
        .records(catalog.DISTRIBUTOR_REGISTRY)
        .drop("position")
    )


def read_tank_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tank snapshots recursively, union them by column name and add the source file name."""
    df = LandingZone(spark, folder).records(catalog.TANK_SNAPSHOTS)
    file_name = F.substring_index("caminho", "/", -1).alias("arquivo_origem")
    return df.select("caminho", file_name, *catalog.TANK_SNAPSHOTS.columns)


def read_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the 20 columns used from the product sheet exports, by position because the headers are unreliable."""
    return (
        LandingZone(spark, folder)
        .records(catalog.STATION_PRODUCTS)
        .drop("position", *UNUSED_PRODUCT_COLUMNS)
    )
