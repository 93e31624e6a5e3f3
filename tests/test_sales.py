"""Test the sales fact table and its reports against hand-computed values, and backtest the demand forecast."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.analysis.sales import sold_volume_share, stock_cover
from forecourt.jobs.refresh import LakeRefresh
from forecourt.jobs.sales import QUARANTINE_PATH, station_sales_fact
from forecourt.models.demand import forecast_demand, station_demand_forecast
from forecourt.plans.registries import Registries
from tests.comparing import assert_same_rows, assert_same_values
from tests.made_up import cnpj, distributor, product, sale, station

JANUARY = date(2025, 1, 1)
JULY = date(2025, 7, 1)
OCTOBER = date(2025, 10, 1)


def test_sales_fact_applies_corrections_and_quarantines_invalid_rows(
    spark, sources, tmp_path
):
    valid = [
        *[sale(1, "2025-01-01", "5")] * 2,
        sale(
            1, "2025-01-31", "7.0005", produto=" gasolína", data_declaracao="2/3/2025"
        ),
        sale(1, "2025-01-01", "9", codigo_isimp=" 1\t", data_declaracao="02/03/2025"),
        sale(1, "2025-01-01", "1", data_declaracao="soon"),
        sale(1, "2025-07-01", "-0.0004", data_declaracao=None),
    ]
    invalid = {
        "date": sale(9, "01/01/2025", "-1", produto=None),
        "product": sale(9, "2025-01-01", "-1", produto=" "),
        "volume": sale(9, "2025-01-01", "1e11"),
        "station": sale(9, "2025-01-01", "0"),
    }
    stations = [station(2, codigo_isimp="1", uf="RJ"), station(1, uf=None)]
    sales = [*valid, *invalid.values()]
    folder = sources(
        station_registry=stations, station_products=[product(1)], station_sales=sales
    )
    assert_same_values(
        station_sales_fact(spark, folder, str(tmp_path)).collect(),
        [
            (
                "1",
                "GASOLINA",
                JANUARY,
                cnpj(1),
                None,
                None,
                "AURORA",
                7.001,
                date(2025, 3, 2),
                4,
            ),
            ("1", "GASOLINA", JULY, cnpj(1), None, None, "AURORA", 0, None, 1),
        ],
    )
    quarantined = {
        row.reason: row.asDict()
        for row in spark.read.parquet(f"{tmp_path}/{QUARANTINE_PATH}").collect()
    }
    assert quarantined == {
        reason: {**row, "reason": reason} for reason, row in invalid.items()
    }


def test_lake_refresh_updates_existing_sales_fact(spark, sources, tmp_path):
    station_sales_fact(spark, sources(), str(tmp_path))
    folder = sources(
        station_registry=[station(1, uf="RJ")],
        station_sales=[sale(1, "2025-01-01", "31")],
    )
    LakeRefresh(spark, folder, str(tmp_path), with_history=False).run(until="transform")
    assert stock_cover(spark, str(tmp_path)).select("uf", "daily_m3").collect() == [
        ("RJ", 1)
    ]


def test_volume_share_separates_unbranded_and_unmatched_from_distributors(
    spark, sources
):
    suppliers = {1: "Aurora ", 2: "BANDEIRA BRANCA", 3: "Brisa", 4: "Cedro", 5: None}
    sales = [
        sale(station_id, "2025-01-01", m3)
        for station_id, m3 in zip(suppliers, ("30", "50", "5", "5", "10"))
    ]
    folder = sources(
        station_registry=[station(station_id) for station_id in suppliers],
        station_products=[
            product(station_id, vinculacao_distribuidor=name)
            for station_id, name in suppliers.items()
        ],
        distributor_registry=[distributor(900), distributor(901, situacao="CANCELADA")],
        station_sales=[*sales, sale(1, "2025-07-01", "60")],
    )
    assert_same_values(
        sold_volume_share(spark, folder)
        .where("regiao = 'Sudeste'")
        .drop("regiao", "produto_norm")
        .collect(),
        [
            (JANUARY, "distributor", "AURORA", True, 1, 30, 0.3, 0.5),
            (JANUARY, "unbranded", None, None, 1, 50, 0.5, 0.5),
            (JANUARY, "unmatched", None, None, 2, 10, 0.1, 0.5),
            (JANUARY, "unreported", None, None, 1, 10, 0.1, 0.5),
            (JULY, "distributor", "AURORA", True, 1, 60, 1, 1.5),
        ],
    )


def test_stock_cover_uses_days_in_declared_months_and_normalized_product_names(
    spark, sources
):
    sales = [
        sale(1, "2024-02-01", "58"),
        sale(1, "2024-04-01", "1"),
        sale(2, "2024-04-01", "30"),
    ]
    folder = sources(
        station_registry=[station(station_id, uf=None) for station_id in range(1, 5)],
        station_products=[
            product(1),
            product(1, produto="Gasolina"),
            product(2),
            product(3),
        ],
        station_sales=[*sales, sale(3, "2024-04-01", "0"), sale(4, "2024-04-01", "30")],
    )
    assert_same_values(
        stock_cover(spark, folder).drop("produto_norm", "uf").collect(),
        [
            ("1", 2, 1, 2, 20, 20, 10, 15),
            ("2", 1, 1, 1, 10, 10, 10, 15),
            ("3", 1, 0, 0, 10, None, None, 15),
            ("4", 1, 1, 1, None, None, None, 15),
        ],
    )


def test_forecast_beats_median_baseline_without_data_leakage(spark, medium):
    sales_df = Registries(spark, medium).pin(schema.SALES_FACT)[schema.SALES_FACT]
    forecast_df = forecast_demand(sales_df, OCTOBER).checkpoint()
    holdout_pdf = forecast_df.dropna().toPandas()
    errors = [
        (holdout_pdf[name] - holdout_pdf.actual_m3).abs().median()
        for name in ("forecast_m3", "baseline_m3")
    ]
    assert len(holdout_pdf) >= 2000 and errors[0] <= 0.55 * errors[1]
    train_only_forecast_df = forecast_demand(
        sales_df.where(F.col("sales_month") <= OCTOBER)
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_m3").collect(),
        forecast_df.drop("actual_m3").collect(),
    )


def test_forecast_covers_full_horizon_for_short_discontinued_and_zero_series(
    spark, sources
):
    sales = [
        sale(1, "2025-03-01", "4"),
        sale(2, "2025-09-01", "0"),
        sale(2, "2025-12-01", "8"),
    ]
    folder = sources(
        station_registry=[*map(station, (1, 2, 3))],
        station_sales=[*sales, sale(3, "2025-11-01", "1")],
    )
    november = date(2025, 11, 1)
    december = date(2025, 12, 1)
    assert_same_values(
        station_demand_forecast(spark, folder, date(2025, 10, 31), horizon=2)
        .drop("produto_norm")
        .collect(),
        [
            ("1", november, 4, 4, None),
            ("1", december, 4, 4, None),
            ("2", november, 0, 0, None),
            ("2", december, 0, 0, 8),
        ],
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_forecasts_are_finite_and_non_negative(request, spark, data):
    rows = station_demand_forecast(spark, request.getfixturevalue(data)).collect()
    assert bool(rows) == (data == "awkward") and all(
        0 <= row.forecast_m3 < math.inf for row in rows
    )
