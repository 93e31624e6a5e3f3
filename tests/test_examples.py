"""Small hand-computed examples covering the most error-prone business rules."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from forecourt import schema
from forecourt.analysis import licences, products, retail, trends
from forecourt.dashboard import market, overview, station_map
from forecourt.models.forecast import forecast_linear_trend
from forecourt.plans import star
from forecourt.quality.folding import folding_audit
from tests.brute_force import make_df
from tests.comparing import assert_same_rows
from tests.made_up import station


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a table spec and dicts. Omitted columns are null."""
    return lambda spec, *rows: make_df(
        spark, [tuple(map(row.get, spec.columns)) for row in rows], spec.ddl
    )


def month(month_number: int, tag: str, m3: int | None, **overrides) -> dict:
    day = date(2024 + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)
    capacity = None if m3 is None else Decimal(m3)
    return {
        "snapshot_month": day,
        "data": day,
        "cnpj": "c",
        "tag": tag,
        "tancagem_m3": capacity,
        **overrides,
    }


def test_company_capacity_is_summed_before_rounding(table):
    tanks_df = table(
        schema.TANKS,
        {
            "cnpj": "c",
            "tag": "new",
            "data": date(2025, 1, 1),
            "tancagem_m3": 1.004,
            "municipio": "Nova",
        },
        {
            "cnpj": "c",
            "tag": None,
            "data": date(2024, 1, 1),
            "tancagem_m3": 1.001,
            "municipio": "Velha",
            "uf": "SP",
        },
        {"cnpj": "d", "tag": "void", "data": date(2024, 1, 1)},
    )
    agg_df = schema.TANK_AGG.conform(star.aggregate_company_capacity(tanks_df))
    assert_same_rows(
        agg_df.select(
            "cnpj",
            "uf",
            "municipio",
            "qtd_tanques",
            "tancagem_total_m3",
            "tancagem_media_m3",
        ).collect(),
        [
            ("c", "SP", "Nova", 1, Decimal("2.01"), Decimal("1.00")),
            ("d", None, None, 1, Decimal("0.00"), None),
        ],
    )


@pytest.mark.parametrize(
    "cancelling",
    [(1.5e20, -7.5e19, -7.5e19), (1e300, -1e300, 0.0), (1.2e16, -6e15, -6e15)],
)
def test_company_capacity_avoids_catastrophic_cancellation(table, cancelling):
    tanks_df = table(
        schema.TANKS, *({"cnpj": "c", "tancagem_m3": m3} for m3 in (*cancelling, 5.0))
    )
    agg_df = schema.TANK_AGG.conform(star.aggregate_company_capacity(tanks_df))
    assert agg_df.select("tancagem_total_m3", "tancagem_media_m3").collect() == [
        (5, 1.25)
    ]


def test_folding_audit_reports_replacement_per_character(spark, sources):
    names = ["São—João", "São—João", "Sa\u0303o\xa0😀", "Sã", "plain", None]
    audit_df = folding_audit(
        spark, sources(station_registry=[station(1, municipio=name) for name in names])
    )
    assert_same_rows(
        audit_df.drop("source_table", "column_name").collect(),
        [
            (0xE3, 3, 2, "Sã", "A", False),
            (0x2014, 2, 1, names[0], "--", False),
            (0x303, 1, 1, names[2], "", False),
            (0xA0, 1, 1, names[2], " ", False),
            (0x1F600, 1, 1, names[2], "😀", True),
        ],
    )


def test_station_dimension_uses_first_product_row_including_nulls(table):
    stations_df = table(
        schema.STATIONS, {"cnpj": "a", "codigo_isimp": "1"}, {"cnpj": "b"}
    )
    products_df = table(
        schema.PRODUCTS,
        {"linha": 9, "codigo_isimp": "1", "latitude": -1.0, "longitude": -2.0},
        {"linha": 2, "codigo_isimp": "1", "latitude": -23.5505205},
        {"linha": 1, "latitude": -3.0},
    )
    dimension_df = schema.DIM_STATIONS.conform(
        star.build_station_dimension(stations_df, products_df)
    )
    assert_same_rows(
        dimension_df.select("cnpj", "latitude", "longitude").collect(),
        [("a", Decimal("-23.550521"), None), ("b", None, None)],
    )


def test_null_brand_is_not_merged_with_brand_matching_its_placeholder(table):
    stations_df = table(
        schema.STATIONS,
        {"cnpj": "a"},
        {"cnpj": "b"},
        {"cnpj": "c", "bandeira": "Não informado"},
    )
    assert overview.rank_brands(stations_df).collect() == [
        (1, "Não informado", 2),
        (2, "Não informado", 1),
    ]


def test_map_filters_are_optional_and_match_display_labels(table):
    coordinates = {"latitude": Decimal(1), "longitude": Decimal(1)}
    stations_df = table(
        schema.DIM_STATIONS,
        {
            "codigo_isimp": "1",
            "uf": "SP",
            "vinculacao_distribuidor": "Aurora",
            **coordinates,
        },
        {"codigo_isimp": "2", "uf": "RJ", **coordinates},
        {"codigo_isimp": "3", "uf": "SP", "latitude": Decimal(1)},
    )

    def get_ids(**filters):
        return sorted(
            row.codigo_isimp
            for row in station_map.build_map_points(stations_df, **filters).collect()
        )

    assert (
        get_ids(),
        get_ids(state="SP"),
        get_ids(suppliers=["Não informado", "AURORA"]),
    ) == (["1", "2"], ["1"], ["2"])


def test_market_capacity_with_and_without_join_fan_out(table):
    common = {
        "nome_reduzido": "Aurora",
        "nome_reduzido_norm": "AURORA",
        "is_ativa": True,
    }
    distributors = table(
        schema.DIM_DISTRIBUTORS,
        {"cnpj": "c", "regiao": "Sul", **common},
        {"cnpj": "d", **common},
    )
    station_rows = (
        {"codigo_isimp": str(code), "vinculacao_distribuidor_norm": "AURORA"}
        for code in range(11)
    )
    stations = table(schema.DIM_STATIONS, *station_rows)
    companies = table(
        schema.TANK_AGG,
        {"cnpj": "c", "is_distribuicao": True, "tancagem_total_m3": Decimal(100)},
    )

    def get_capacity_by_region(report):
        return {
            row.regiao: row.capacidade_m3
            for row in report(distributors, stations, companies).collect()
        }

    assert get_capacity_by_region(market.inflated_presence) == {"Sul": 1100, None: 0}
    assert get_capacity_by_region(market.presence_and_capacity) == {"Sul": 100, None: 0}
    assert market.aggregate_presence_by_region(
        market.compute_market_presence(distributors, stations)
    ).collect() == [("Sul", 11, 1.0)]


def test_unbranded_stations_count_as_separate_competitors(table):
    brands = ["Aurora", "AURORA ", "Bandeira Branca", None]
    stations_df = table(
        schema.STATIONS,
        *({"uf": "SP", "municipio_norm": "X", "bandeira": brand} for brand in brands),
    )
    assert retail.compute_market_concentration(stations_df).collect() == [
        ("SP", "X", 4, 2, 1, "AURORA", 0.5, 3750.0)
    ]


def test_licence_period_includes_start_date_and_excludes_end_date(table):
    granted = date(2020, 1, 1)
    revoked = date(2021, 1, 1)
    statuses = {
        granted: "AUTORIZADA",
        date(2020, 6, 1): "AUTORIZADA",
        revoked: "REVOGADA",
    }
    distributors = table(
        schema.DISTRIBUTORS,
        *(
            {
                "cnpj": "d",
                "nome_reduzido_norm": "A",
                "inicio_situacao": d,
                "situacao": s,
            }
            for d, s in statuses.items()
        ),
    )
    days = {"before": date(2019, 12, 31), "first": granted, "end": revoked}
    stations = table(
        schema.STATIONS,
        *({"cnpj": c, "bandeira": "a", "data_vinculacao": d} for c, d in days.items()),
    )
    periods = licences.build_status_periods(distributors)
    assert sorted((row.valid_from, row.valid_to) for row in periods.collect()) == [
        (granted, revoked),
        (revoked, None),
    ]
    actual = licences.check_brand_authorization(
        stations, star.build_distributor_dimension(distributors), periods
    ).collect()
    assert {row.cnpj: row.authorized for row in actual} == {
        "before": False,
        "first": True,
        "end": False,
    }


def test_version_spans_gaps_and_reverted_value_starts_new_version(table):
    history = table(
        schema.TANK_HISTORY,
        month(1, "A", 5),
        month(3, "A", 5),
        month(4, "A", None),
        month(5, "A", 5),
    )
    versions = trends.version_periods(history).select(
        "version_no", "valid_to", "tancagem_m3", "months_seen"
    )
    assert sorted(versions.collect()) == [
        (1, date(2024, 4, 1), 5, 2),
        (2, date(2024, 5, 1), None, 1),
        (3, None, 5, 1),
    ]


def test_monthly_bridge_skips_empty_month_and_counts_reappearing_tank_as_added(table):
    snapshots = [
        (1, "stays", 10),
        (1, "pauses", 7),
        (3, "stays", 12),
        (4, "stays", 12),
        (4, "pauses", 7),
    ]
    bridge_df = trends.monthly_bridge(
        table(schema.TANK_HISTORY, *(month(*row) for row in snapshots))
    )
    assert sorted(bridge_df.collect()) == [
        (date(2024, 3, 1), date(2024, 1, 1), 17, 0, 0, 1, 7, 1, 2, 12),
        (date(2024, 4, 1), date(2024, 3, 1), 12, 1, 7, 0, 0, 0, 0, 19),
    ]


def test_declining_forecast_is_clamped_at_zero(table):
    declining_rows = (
        month(n, "A", 100 - 10 * n, uf="SP", grupo_produtos="GAS")
        for n in (1, 2, 3, 5, 6, 7)
    )
    forecast_df = forecast_linear_trend(
        table(schema.TANK_HISTORY, *declining_rows), months_ahead=4
    ).orderBy("forecast_month")
    assert [row.forecast_m3 for row in forecast_df.collect()] == pytest.approx(
        [20, 10, 0, 0]
    )


def test_association_rule_support_and_confidence_thresholds_are_inclusive(table):
    baskets = ["AB"] * 3 + ["A"] * 2 + ["B"] * 3 + ["CD"] * 2
    rows = (
        {"codigo_isimp": str(i), "produto_norm": fuel}
        for i, basket in enumerate(baskets)
        for fuel in basket
    )
    rules_df = products.mine_association_rules(
        table(schema.PRODUCT_FACT, *rows), Fraction(3, 10), Fraction(6, 10)
    )
    assert_same_rows(rules_df.collect(), [("A", "B", 3, 0.3, 0.6, 1.0)])
