"""Data quality checks that must pass before a release."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt import schema
from forecourt.errors import QualityGateError
from forecourt.operators.stacking import union_all
from forecourt.plans.registries import Registries
from forecourt.storage.lake import Lake
from forecourt.vocabulary import STATE_CODES


@dataclass(frozen=True)
class Thresholds:
    """Minimum ratios of valid CNPJs, stations with coordinates and distinct station codes, and minimum state count."""

    valid_cnpj: float = 0.95
    coordinates: float = 0.8
    station_codes: float = 1.0
    states: int = len(STATE_CODES)


def _build_check(
    name: str, df: DataFrame, metric_expr: str, threshold: float
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS check_name",
        f"double({metric_expr}) AS observed",
        f"{threshold!r}D AS threshold",
    )


def _build_ratio_check(
    name: str, df: DataFrame, count_args: str, threshold: float
) -> DataFrame:
    return _build_check(
        name, df, f"try_divide(count({count_args}), count(*))", threshold
    )


def evaluate_release_checks(
    id_counts: Mapping[str, DataFrame],
    stations: DataFrame,
    population: DataFrame,
    thresholds: Thresholds,
) -> DataFrame:
    """Return check_name, observed, threshold and passed for each check. A ratio over empty input is null and fails.

    `id_counts` maps each registry entity to a single-row DataFrame with `raw_rows` and `valid_ids`.
    """
    checks = [
        _build_check(
            f"cnpj_{entity}",
            counts_df,
            "try_divide(valid_ids, raw_rows)",
            thresholds.valid_cnpj,
        )
        for entity, counts_df in id_counts.items()
    ]
    checks += [
        _build_ratio_check(
            "coordinates", stations, "latitude, longitude", thresholds.coordinates
        ),
        _build_ratio_check(
            "station_codes", stations, "DISTINCT codigo_isimp", thresholds.station_codes
        ),
        _build_check("states", population, "count(*)", thresholds.states),
    ]
    return union_all(checks).selectExpr(
        "*", "(observed >= threshold) IS TRUE AS passed"
    )


def failed_checks(checks: DataFrame) -> list[str]:
    """Return a message for each failed check, or an empty list if all passed."""
    failed_rows = checks.filter("NOT passed").collect()
    return sorted(
        f"{row.check_name} is {row.observed}, needs {row.threshold}"
        for row in failed_rows
    )


def assert_checks_passed(checks: DataFrame) -> None:
    """Raise `QualityGateError` if any check failed."""
    if failures := failed_checks(checks):
        raise QualityGateError(
            f"The data is not fit for release: {'; '.join(failures)}."
        )


def quality_gate(
    spark: SparkSession, folder: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the results of the seven release checks; use `assert_checks_passed` to enforce them.

    For a lake, the checks use its stored tables and the counts recorded at extraction time.
    """
    registries = Registries(spark, folder)
    id_counts = {}
    for table, extraction in registries.intake.extractions.items():
        if registries.is_lake:
            extraction_stats = Lake(spark, folder).read_figures(table)
            counts_df = spark.sql("SELECT :valid_ids, :raw_rows", extraction_stats)
        else:
            counts_df = registries[extraction.source].selectExpr(
                f"count({extraction.rules['cnpj']})", "count(*)"
            )
        id_counts[table.entity] = counts_df.toDF("valid_ids", "raw_rows")
    return evaluate_release_checks(
        id_counts,
        registries[schema.DIM_STATIONS],
        registries[schema.POPULATION],
        thresholds,
    )
