"""Resumable end-to-end ETL pipeline from the sources to the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schema
from forecourt.errors import SettingsError
from forecourt.functions.decimals import total
from forecourt.jobs.extract import extract_into, count_extracted_rows
from forecourt.jobs.load import load_counts, load_lake, loaded_tables
from forecourt.jobs.sales import write_sales
from forecourt.jobs.tally import log
from forecourt.jobs.transform import transform_lake, transformed_counts
from forecourt.operators.stacking import union_with_label
from forecourt.plans.intake import SourceReader
from forecourt.quality.gate import Thresholds, quality_gate, assert_checks_passed
from forecourt.sources.catalog import STATION_SALES
from forecourt.sources.raw import FILES
from forecourt.storage.lake import Lake, row_counts
from forecourt.storage.versioned import Journal

LAYERS = ("extract", "transform", "load")

# Expression summed for each stored table to produce a control total for reconciliation.
CONTROL_TOTAL_EXPRESSIONS = {
    **schema.PRIMARY_MEASURES,
    schema.DIM_STATIONS: "latitude",
    schema.DIM_DISTRIBUTORS: "int(is_ativa)",
}


class LakeRefresh:
    """Refresh the lake at `output` from the sources in `folder`, passing `options` to SourceReader.

    A layer is marked complete only after all of its tables are written. An incomplete run is resumed only if
    the source files and options are unchanged; otherwise it restarts. If `gate` is set, the run fails before
    the load layer when stored data does not meet those quality thresholds. The monthly tank history is built
    if `with_history` is true or the table already exists. An existing sales fact table is also rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str,
        strict: bool = False,
        gate: Thresholds | None = None,
        with_history: bool = True,
        **options,
    ):
        self._spark = spark
        self._lake = Lake(spark, output)
        self._intake = SourceReader(spark, folder, **options)
        self._strict = strict
        self._gate = gate
        self._with_history = with_history

    def run(self, until: str = LAYERS[-1]) -> None:
        """Run the pending layers up to and including `until`."""
        source_digest = self._intake.digest()
        for layer in LAYERS[
            self._finished(source_digest) % len(LAYERS) : _position(until) + 1
        ]:
            self._run(layer, source_digest)

    def run_layer(self, layer: str) -> DataFrame:
        """Run one layer and return its row counts. It and all downstream layers are first marked incomplete."""
        return self._run(layer, self._intake.digest())

    def stored_counts(self) -> DataFrame:
        """Return `layer`, `entity` and `row_count` for the tables stored by all three layers."""
        loaded_counts = row_counts(
            {table.name: df for table, df in loaded_tables(self._lake).items()},
            "entity",
        )
        counts = (
            count_extracted_rows(self._lake),
            transformed_counts(self._lake),
            loaded_counts,
        )
        return union_with_label(dict(zip(LAYERS, counts)), "layer")

    def _run(self, layer: str, source_digest: str) -> DataFrame:
        layer_index = _position(layer)
        root = self._lake.root
        num_completed = min(self._finished(source_digest), layer_index)
        self._note(source_digest, num_completed)
        log.info("Starting the %s layer of %s.", layer, root)
        if layer == "extract":
            extract_into(
                self._lake, self._intake, schema.EXTRACTED_TABLES, self._with_history
            )
            counts = count_extracted_rows(self._lake)
        elif layer == "transform":
            counts = transform_lake(self._spark, root)
            if self._lake.has(schema.SALES_FACT):
                write_sales(
                    self._lake,
                    self._intake.raw(STATION_SALES),
                    self._lake.read(schema.DIM_STATIONS),
                )
        else:
            if self._gate:
                assert_checks_passed(quality_gate(self._spark, root, self._gate))
            counts = load_lake(self._spark, root, self._strict)
        if num_completed == layer_index:
            self._note(source_digest, layer_index + 1)
        return counts

    def _journal(self) -> Journal:
        return Journal(self._spark, self._lake.path("_progress"))

    def _finished(self, source_digest: str) -> int:
        progress = self._journal().latest
        return (
            len(progress["finished"]) if progress.get("sources") == source_digest else 0
        )

    def _note(self, source_digest: str, num_completed: int) -> None:
        self._journal().append(
            {"sources": source_digest, "finished": LAYERS[:num_completed]}
        )


def _position(layer: str) -> int:
    if layer not in LAYERS:
        raise SettingsError(
            f"There is no layer {layer!r}; the layers are {', '.join(LAYERS)}."
        )
    return LAYERS.index(layer)


def full_refresh(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Run a full refresh that stops after the extract layer and then resumes, and return the stored row counts.

    The second run recovers its progress solely from the lake, as it would after a crash.
    """
    root = Lake.at(spark, output).root
    LakeRefresh(spark, folder, root, **options).run(until="extract")
    resumed = LakeRefresh(spark, folder, root, **options)
    resumed.run()
    return resumed.stored_counts()


def landing_to_warehouse(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Rebuild the warehouse from the current landing files and return each table's load counts and control total."""
    lake = Lake.at(spark, output)
    LakeRefresh(spark, folder, lake.root, **{"mode": FILES, **options}).run()
    control_totals = {
        table.name: df.agg(
            total(CONTROL_TOTAL_EXPRESSIONS[table])
            .cast("double")
            .alias("control_total")
        )
        for table, df in loaded_tables(lake).items()
    }
    return load_counts(lake).join(
        union_with_label(control_totals, "table_name"), "table_name"
    )
