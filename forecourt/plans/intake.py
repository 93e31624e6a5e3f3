"""Source reading and cleaning configuration, shared by every layer, job and report."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import cleaning
from forecourt.plans.cleaning import Extraction
from forecourt.schema import TANKS, Table
from forecourt.sources.catalog import (
    POPULATION_SHEET,
    REGISTRIES,
    STATION_SALES,
    Source,
)
from forecourt.sources.raw import is_large_table, read_source, source_path
from forecourt.storage import files

MODE_SETTING = "spark.forecourt.source.mode"
DATE_FORMATS_SETTING = "spark.forecourt.source.dateFormats"
VERIFY_IDS_SETTING = "spark.forecourt.source.verifyIds"


def configured_extractions(
    spark: SparkSession,
    date_formats: Sequence[str] | None = None,
    verify_ids: bool | None = None,
) -> dict[Table, Extraction]:
    """Return the extraction for each registry entity. Omitted options default to the session config."""
    if date_formats is None:
        date_formats = spark.conf.get(
            DATE_FORMATS_SETTING, ";".join(cleaning.SNAPSHOT_DATE_FORMATS)
        ).split(";")
    if verify_ids is None:
        verify_ids = spark.conf.get(VERIFY_IDS_SETTING, "false").lower() == "true"
    extractions = (
        cleaning.STATIONS,
        cleaning.DISTRIBUTORS,
        cleaning.build_tank_extraction(date_formats),
        cleaning.PRODUCTS,
    )
    return {
        extraction.table: extraction.verifying_ids() if verify_ids else extraction
        for extraction in extractions
    }


class SourceReader:
    """Reader for the sources in `folder`, configured by the keyword options that jobs accept.

    `mode` is 'tables' for raw Parquet tables or 'files' for a landing folder; if unset, it is detected per
    source. `date_formats` are tried in order when parsing snapshot dates. `verify_ids` enables CNPJ
    check digit validation. Each option defaults to its value in the session config.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mode: str | None = None,
        date_formats: Sequence[str] | None = None,
        verify_ids: bool | None = None,
    ):
        self.spark, self.folder = spark, folder
        self.mode = mode or spark.conf.get(MODE_SETTING, None)
        self.extractions = configured_extractions(spark, date_formats, verify_ids)

    def raw(self, source: Source, where: str = "true") -> DataFrame:
        """Read the raw rows of a source, converting missing-value tokens to null."""
        return read_source(self.spark, self.folder, source, self.mode, where)

    def is_bulk(self, source: Source) -> bool:
        """Return whether a source is large enough to justify extra scans that reduce shuffle volume."""
        return is_large_table(self.spark, self.folder, source, self.mode)

    def entity(self, table: Table) -> DataFrame:
        """Read and clean one of the four registries."""
        extraction = self.extractions[table]
        return extraction.entity(
            self.raw(extraction.source),
            table is TANKS and self.is_bulk(extraction.source),
        )

    def digest(self) -> str:
        """Return a fingerprint of the options and of each source file's name, size and modification time."""
        sources = (*REGISTRIES, POPULATION_SHEET, STATION_SALES)
        paths = sorted(
            {
                source_path(self.spark, self.folder, source, self.mode)
                for source in sources
            }
        )
        options = [
            (extraction.date_formats, extraction.rules["cnpj"])
            for extraction in self.extractions.values()
        ]
        return hashlib.sha256(
            repr(
                (
                    options,
                    [files.list_file_statuses(self.spark, path) for path in paths],
                )
            ).encode()
        ).hexdigest()
