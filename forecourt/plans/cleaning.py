"""Transform raw registry rows into typed, validated and deduplicated entities."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.identifiers import (
    clean_cep,
    clean_cnpj,
    padded_cep,
    region_of,
    state_code,
    state_named,
    verified_cnpj,
)
from forecourt.functions.parsing import (
    ISO_FORMAT,
    coordinate,
    date_in_formats,
    day_first_date,
    number,
    whole_number,
)
from forecourt.functions.sql_text import ColumnFunction
from forecourt.functions.text import folded, trimmed
from forecourt.operators.best_row import top_n_per_key, latest_per_key, prune_stale_rows
from forecourt.schema import TANK_SORT_KEY, Table
from forecourt.sources import catalog
from forecourt.sources.catalog import Source

SNAPSHOT_DATE_FORMATS = (ISO_FORMAT,)

# Tank attributes: all snapshot columns except the tank key and the snapshot date.
TANK_DETAIL_COLUMNS = tuple(
    name
    for name in catalog.TANK_SNAPSHOTS.columns
    if name not in (*TANK_SORT_KEY, "data_ref")
)


def _rules_for_columns(rule: ColumnFunction, *columns: str) -> dict[str, str]:
    return {name: rule.sql(name) for name in columns}


def _norm_column_rules(*columns: str) -> dict[str, str]:
    return {f"{name}_norm": folded.sql(name) for name in columns}


# SQL expressions that derive each cleaned column from the raw ones. Columns without a rule pass through unchanged.
_COMMON_RULES = {
    **_rules_for_columns(clean_cnpj, "cnpj"),
    **_rules_for_columns(state_code, "uf"),
    **_rules_for_columns(trimmed, "municipio"),
    **_norm_column_rules("municipio"),
}
_STATION_RULES = {
    **_COMMON_RULES,
    **_rules_for_columns(trimmed, "codigo_isimp"),
    **_rules_for_columns(padded_cep, "cep"),
    **_rules_for_columns(day_first_date, "data_publicacao", "data_vinculacao"),
}
_DISTRIBUTOR_RULES = {
    **_COMMON_RULES,
    **_rules_for_columns(clean_cep, "cep"),
    **_rules_for_columns(folded, "situacao"),
    **_rules_for_columns(day_first_date, "inicio_situacao", "data_publicacao"),
    **_norm_column_rules("nome_reduzido"),
}
_TANK_RULES = {
    **_COMMON_RULES,
    **_rules_for_columns(
        folded, "segmento", "detalhe_instalacao", "tipo_unidade", "grupo_produtos"
    ),
    **_rules_for_columns(number, "tancagem_m3"),
}
_PRODUCT_RULES = {
    **_COMMON_RULES,
    **_rules_for_columns(trimmed, "codigo_isimp"),
    **_rules_for_columns(clean_cep, "cep"),
    **_rules_for_columns(
        day_first_date, "data_publicacao", "data_vinculacao_distribuidor"
    ),
    **_rules_for_columns(number, "tancagem_m3", "qtde_bico"),
    **_rules_for_columns(coordinate, "latitude", "longitude"),
    **_norm_column_rules("vinculacao_distribuidor", "produto"),
}


def dated_snapshots(raw: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Add `data`, the snapshot date parsed with the first matching format."""
    return raw.withColumn("data", date_in_formats("data_ref", date_formats))


def condense_snapshots(dated: DataFrame) -> DataFrame:
    """Pre-aggregate snapshot rows that differ only in their date.

    Most tanks are unchanged from month to month, so this greatly reduces the input to the expensive text cleaning
    and deduplication. Each output row has the latest date (`data`), the first source file with that date
    (`arquivo`), the earliest date (`first_seen`) and the number of merged rows (`copies`).
    """
    return dated.groupBy(
        *TANK_SORT_KEY, *TANK_DETAIL_COLUMNS, F.isnull("data").alias("undated")
    ).agg(
        F.max("data").alias("data"),
        F.expr("min_by(arquivo, struct(-unix_date(data), arquivo)) AS arquivo"),
        F.min("data").alias("first_seen"),
        F.count("*").alias("copies"),
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _with_unit_count(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "1 AS copies")


@dataclass(frozen=True, eq=False)
class Extraction:
    """Validation, cleaning and deduplication steps that turn a registry into an entity table.

    Raw rows are prepared for validation (`prepare`), optionally pre-aggregated (`condense`), and rejected at the
    first of the `checks` they fail. Valid rows are cleaned and cast by the `rules`, then deduplicated on `key`,
    keeping the row with the latest `dated_by`. Without a key, all valid rows are kept.
    """

    source: Source
    table: Table
    checks: tuple[str, ...]
    rules: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    prepare: Callable[[DataFrame], DataFrame] = _identity
    condense: Callable[[DataFrame], DataFrame] = _with_unit_count
    date_formats: tuple[str, ...] = ()

    @property
    def faults(self) -> dict[str, str]:
        """The SQL failure condition for each validation check."""
        return {
            "date": "data IS NULL",
            "cnpj": f"{self.rules['cnpj']} IS NULL",
            "uf": f"uf IS NOT NULL AND {self.rules['uf']} IS NULL",
        }

    def verifying_ids(self) -> "Extraction":
        """Return a copy that also validates CNPJ check digits."""
        return replace(
            self, rules={**self.rules, **_rules_for_columns(verified_cnpj, "cnpj")}
        )

    def uncondensed(self) -> "Extraction":
        """Return a copy that validates raw rows without pre-aggregation, avoiding a shuffle."""
        return replace(self, condense=_with_unit_count)

    def with_reason(self, prepared: DataFrame) -> DataFrame:
        """Add `reason`, the first check that a row fails, or null for a valid row."""
        cases = " ".join(
            f"WHEN {self.faults[check]} THEN '{check}'" for check in self.checks
        )
        return prepared.selectExpr("*", f"CASE {cases} END AS reason")

    def screen(self, raw: DataFrame) -> DataFrame:
        """Prepare, condense and validate raw rows, adding a row count (`copies`) and a rejection `reason`."""
        return self.with_reason(self.condense(self.prepare(raw)))

    def clean(self, prepared: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the cleaned entity columns followed by `extra_columns`, without filtering out invalid rows."""
        columns = (
            f"{self.rules[name]} AS {name}" if name in self.rules else name
            for name in self.table.columns
        )
        return prepared.selectExpr(*columns, *extra_columns)

    def valid(self, checked: DataFrame, *extra_columns: str) -> DataFrame:
        """Clean and return the rows that passed validation."""
        return self.clean(checked.filter("reason IS NULL"), *extra_columns)

    def newest_valid(
        self, checked: DataFrame, raw: DataFrame, spared: str | None = None
    ) -> DataFrame:
        """Return the `valid` rows, pruning most of those superseded by a newer row in `raw` before cleaning.

        Valid rows that match the `spared` condition are never pruned.
        """
        valid_df, valid_raw_df = (
            df.filter("reason IS NULL")
            for df in (checked, self.uncondensed().screen(raw))
        )
        *key_exprs, date_expr = (
            self.rules.get(name, name) for name in (*self.key, self.dated_by)
        )
        return self.clean(
            prune_stale_rows(valid_df, valid_raw_df, key_exprs, date_expr, spared)
        )

    def deduplicate(self, rows: DataFrame) -> DataFrame:
        """Keep one cleaned row per key. Extra columns after the entity columns are the final tiebreakers."""
        if self.dated_by:
            return latest_per_key(rows, self.key, self.dated_by)
        return rows.dropDuplicates(list(self.key)) if self.key else rows

    def entity(self, raw: DataFrame, bulk: bool = False) -> DataFrame:
        """Build the entity table. For mostly stale input, `bulk` prunes superseded rows before the shuffle."""
        valid_df = (
            self.newest_valid(self.uncondensed().screen(raw), raw)
            if bulk
            else self.valid(self.screen(raw))
        )
        return self.deduplicate(valid_df)

    def drop_counts(self) -> dict[str, str]:
        """Return SQL aggregates over the output of `screen` that count all raw rows and the failures per check.

        Invalid CNPJs are counted even when they do not cause a row to be rejected.
        """
        conditions = {"raw_rows": "true"} | {
            f"bad_{check}": f"reason = '{check}'" for check in self.faults
        }
        if "cnpj" not in self.checks:
            conditions["bad_cnpj"] = self.faults["cnpj"]
        return {
            name: f"coalesce(sum(IF({condition}, copies, 0)), 0)"
            for name, condition in conditions.items()
        }


def build_tank_extraction(
    date_formats: Sequence[str] = SNAPSHOT_DATE_FORMATS,
) -> Extraction:
    """Build the extraction that keeps the latest record per physical tank, parsing dates with `date_formats`."""
    return Extraction(
        catalog.TANK_SNAPSHOTS,
        schema.TANKS,
        checks=("date", "cnpj", "uf"),
        rules=_TANK_RULES,
        key=TANK_SORT_KEY,
        dated_by="data",
        prepare=partial(dated_snapshots, date_formats=date_formats),
        condense=condense_snapshots,
        date_formats=tuple(date_formats),
    )


STATIONS = Extraction(
    catalog.STATION_REGISTRY,
    schema.STATIONS,
    checks=("cnpj", "uf"),
    rules=_STATION_RULES,
    key=("cnpj",),
    dated_by="data_publicacao",
)
DISTRIBUTORS = Extraction(
    catalog.DISTRIBUTOR_REGISTRY,
    schema.DISTRIBUTORS,
    checks=("cnpj", "uf"),
    rules=_DISTRIBUTOR_RULES,
    key=tuple(schema.DISTRIBUTORS.columns),
)
TANKS = build_tank_extraction()
PRODUCTS = Extraction(
    catalog.STATION_PRODUCTS, schema.PRODUCTS, checks=("uf",), rules=_PRODUCT_RULES
)

EXTRACTIONS = (STATIONS, DISTRIBUTORS, TANKS, PRODUCTS)


def extract_state_population(sheet: DataFrame) -> DataFrame:
    """Return the first sheet row per state that has a valid state name and an integer population."""
    states = (
        sheet.withColumns(
            {
                "name": folded("nome_estado"),
                "populacao_estimada": whole_number("populacao_estimada"),
            }
        )
        .withColumn("uf", state_named("name"))
        .dropna(subset=["uf", "populacao_estimada"])
    )
    first_per_state = top_n_per_key(states, ["uf"], ["linha"])
    return first_per_state.withColumn("regiao", region_of("uf")).select(
        *schema.POPULATION.columns
    )
