"""Test physical plan properties that affect performance at scale but are not visible in results."""

import re

import pytest

from forecourt import schema
from forecourt.dashboard.market import infra_market
from forecourt.dashboard.overview import density_per_capita
from forecourt.dashboard.station_map import map_points_filtered
from forecourt.jobs.tally import ObservedMetrics
from forecourt.operators.edit_distance import edit_distance_join
from forecourt.operators.lookup import BROADCAST_ROWS, broadcast_if_small, lookup
from forecourt.plans import registries
from forecourt.plans.cleaning import EXTRACTIONS
from forecourt.plans.registries import Registries
from forecourt.quality.accounting import model_quality_report
from forecourt.quality.audits import audit_fk
from forecourt.sources.landing import read_tank_files
from forecourt.storage.scratch import materialize

# The JVM never JIT-compiles methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )

    def get_physical_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("report", [infra_market, density_per_capita, read_tank_files])
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small, explain, report
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", explain(report(spark, small))
    )


@pytest.mark.parametrize(
    "table",
    [schema.STATIONS, schema.TANKS, schema.TANK_HISTORY],
    ids=lambda table: table.name,
)
def test_partial_deduplication_runs_before_shuffle(spark, small, explain, table):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        explain(Registries(spark, small)[table]),
    )


def test_station_dimension_prunes_product_scan_to_seven_columns(spark, small, explain):
    plan = explain(Registries(spark, small)[schema.DIM_STATIONS])
    assert (
        re.search(r"station_products.*ReadSchema: struct<(.*)>", plan)[1].count(":")
        == 7
    )


@pytest.mark.parametrize("report", [audit_fk, model_quality_report])
def test_full_model_report_scans_each_raw_table_once(spark, small, monkeypatch, report):
    materialized_dfs = []
    monkeypatch.setattr(
        registries,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    result_df = report(spark, small)
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in [*materialized_dfs, result_df]
    )
    assert plans.count("] parquet") == 5


def test_broadcast_hint_respects_size_limits(spark, explain, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    boundary_dfs = [
        broadcast_if_small(spark.range(size), size)
        for size in (BROADCAST_ROWS, BROADCAST_ROWS + 1)
    ]
    wide_dfs = (
        spark.range(10_000).selectExpr("id", f"repeat('x', {width}) AS text")
        for width in (40, 4_000)
    )
    lookup_dfs = [*boundary_dfs, *map(broadcast_if_small, wide_dfs)]
    assert [
        "Broadcast" in explain(lookup(spark.range(9), df, ["id"])) for df in lookup_dfs
    ] == [True, False] * 2


def test_edit_distance_join_does_not_broadcast_exploded_keys(spark, explain):
    names_df = spark.range(9).selectExpr("string(id) AS probe")
    assert "Broadcast" not in explain(
        edit_distance_join(names_df, names_df.toDF("target"))
    )


def test_cleaning_codegen_stays_within_jit_limit(spark, small, explain, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    tables = Registries(spark, small)
    extracted_dfs = [
        spec.valid(
            ObservedMetrics(spec.screen(tables[spec.source]), spec.drop_counts()).rows
        )
        for spec in EXTRACTIONS
    ]
    for df in [*extracted_dfs, tables[schema.TANKS], tables[schema.TANK_HISTORY]]:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
