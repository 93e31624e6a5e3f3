"""Tests for approximate results: sketches, sampling, depot siting, geocoding and models."""

import math
import statistics
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.analysis.products import approx_product_reach
from forecourt.analysis.trends import approx_tank_quantiles
from forecourt.geo.coordinates import recovered_coordinates
from forecourt.geo.geocoding import geocode_addresses, geocode_stations
from forecourt.geo.maps import map_sample
from forecourt.geo.supply import depot_siting
from forecourt.models.holdout import held_out
from forecourt.models.product_group import predicted_groups, product_group_model
from forecourt.models.quality_risk import predict_failure_risk, quality_status_model
from forecourt.models.station_capacity import (
    estimated_capacities,
    station_capacity_model,
)
from forecourt.plans.registries import Registries
from tests.brute_force import distance_km
from tests.comparing import assert_same_rows, stated
from tests.made_up import cnpj, product, station, tank

MODELS = {
    product_group_model: "confidence",
    quality_status_model: "risk",
    station_capacity_model: "predicted_m3",
}


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_product_reach_is_close_to_exact_distinct_counts(spark, folder):
    codes_by_group = defaultdict(set, {(None, None): set()})
    for row in stated(folder, "extract_station_products"):
        code = row["codigo_isimp"]
        uf = row["uf"]
        fuel = row["produto_norm"]
        if None not in (code, uf, fuel):
            for group in [(uf, fuel), (uf, None), (None, fuel), (None, None)]:
                codes_by_group[group].add(code)
    estimates = approx_product_reach(spark, folder).collect()
    assert len(estimates) == len(codes_by_group)
    expected = {
        group: pytest.approx(len(codes), rel=0.03, abs=1)
        for group, codes in codes_by_group.items()
    }
    assert {(row.uf, row.produto_norm): row.stations for row in estimates} == expected


def test_tank_quantile_rank_error_is_within_one_percent(spark, folder):
    sizes = defaultdict(list)
    for row in stated(folder, "tank_history"):
        if row["tancagem_m3"] is not None:
            sizes[row["snapshot_month"], row["segmento"]].append(
                float(row["tancagem_m3"])
            )
    rows = approx_tank_quantiles(spark, folder).collect()
    assert {(row[0], row[1]): row.tanks for row in rows} == {
        group: len(values) for group, values in sizes.items()
    }
    for month, segment, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in sizes[month, segment]
            assert (
                sum(size < estimate for size in sizes[month, segment])
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(size <= estimate for size in sizes[month, segment])
                >= (quantile - 0.01) * count - 1
            )


def test_map_sample_represents_states_and_brands(spark, folder):
    located = stated(folder, "located_stations")
    sample = map_sample(spark, folder).collect()
    assert len({row.cnpj for row in sample} & {row["cnpj"] for row in located}) == len(
        sample
    )
    for uf in {row["uf"] for row in located}:
        assert sum(row.uf == uf for row in sample) == math.ceil(
            sum(row["uf"] == uf for row in located) / 10
        )
    for brand in {row["bandeira"] for row in located}:
        error = sum(r.weight for r in sample if r.bandeira == brand) - sum(
            r["bandeira"] == brand for r in located
        )
        assert abs(error) / len(located) <= 2.5 / math.sqrt(len(sample))


def test_every_station_is_assigned_to_nearest_depot(spark, folder):
    rows = depot_siting(spark, folder).collect()
    depots = {(row.depot, row.depot_latitude, row.depot_longitude) for row in rows}
    assert sorted(row.cnpj for row in rows) == sorted(
        row["cnpj"] for row in stated(folder, "located_stations")
    )
    assert sorted(depot_id for depot_id, *_ in depots) == (
        list(range(1, 13)) if rows else []
    )
    for row in rows:
        assert math.dist(row[1:3], row[4:]) == pytest.approx(
            min(math.dist(row[1:3], site) for _, *site in depots)
        )


def test_geocoding_uses_most_precise_match_level(spark, sources):
    known = {
        1: ("Rua Um, 100", "-10"),
        2: ("RUA UM Nº 200", "-10.01"),
        3: ("Avenida 7 de Maio, S/N", "-11"),
    }
    targets = {
        4: "R. Um 100",
        5: "Rua Um, nº 125; sala 2",
        6: "Rua Um, 900",
        7: "Av 7 de Maio 5",
        8: "Beco",
        9: None,
    }
    addresses = {
        station_id: address for station_id, (address, _) in known.items()
    } | targets
    town_stations = [
        station(n, endereco=a, cep="1-1" if n in (3, 8) else None)
        for n, a in addresses.items()
    ]
    source_dir = sources(
        station_registry=[*town_stations, station(10, municipio="Outra")],
        station_products=[
            product(n, latitude=latitude, longitude="-40")
            for n, (_, latitude) in known.items()
        ],
    )
    actual = (
        geocode_addresses(spark, source_dir)
        .select("cnpj", "latitude", "matched_on", "donors")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (cnpj(4), -10.0, "address", 1),
            (cnpj(5), -10.0025, "interpolated", 2),
            (cnpj(6), -10.005, "street", 2),
            (cnpj(7), -11.0, "street", 1),
            (cnpj(8), -11.0, "postcode", 1),
            (cnpj(9), -10.01, "town", 3),
            (cnpj(10), None, "none", 0),
        ],
    )


def test_geocoding_recovers_held_out_coordinates(spark, medium):
    stations_df = Registries(spark, medium)[schema.DIM_STATIONS]
    masked_df = stations_df.withColumn(
        "latitude", F.when(~held_out("codigo_isimp"), F.col("latitude"))
    )
    located = stated(medium, "located_stations")
    expected = {
        row["cnpj"]: (float(row["lat"]) * 1e6, float(row["lon"]) * 1e6)
        for row in located
    }
    rows = [
        row for row in geocode_stations(masked_df).collect() if row.cnpj in expected
    ]
    errors = [
        distance_km(expected[row.cnpj], (row.latitude * 1e6, row.longitude * 1e6))
        for row in rows
        if row.donors
    ]
    assert len(errors) > len(rows) / 2
    assert statistics.median(errors) < 2


def test_coordinates_are_recovered_from_later_rows_and_other_notations(spark, sources):
    source_dir = sources(
        station_registry=[station(station_id) for station_id in range(1, 5)],
        station_products=[
            product(1, latitude="0", longitude="0"),
            product(1, latitude="-9,5", longitude="-40"),
            product(
                2,
                latitude="-95000000",
                longitude="-40",
                latitude_dms="-09:30:00,0",
                longitude_dms="-40:15:00",
            ),
            product(3, latitude="-1", longitude="-2"),
            product(4),
        ],
    )
    actual = (
        recovered_coordinates(spark, source_dir)
        .select("cnpj", "notation", "latitude", "longitude")
        .collect()
    )
    assert_same_rows(
        actual, [(cnpj(1), "decimal", -9.5, -40.0), (cnpj(2), "dms", -9.5, -40.25)]
    )


def test_geocoding_prefers_source_coordinates_and_reports_error_radius(spark, sources):
    addresses = {
        1: "Rua Um, 100000",
        2: "Rua Um, 300000",
        3: "Rua Um, 200000",
        4: "Rua Um, 100000",
    }
    source_dir = sources(
        station_registry=[
            station(station_id, endereco=address)
            for station_id, address in addresses.items()
        ],
        station_products=[
            product(1, latitude="-10", longitude="-40"),
            product(2, latitude="-10.02", longitude="-40"),
            product(4, latitude_dms="-09:30:00", longitude_dms="-40:00:00"),
        ],
    )
    actual = (
        geocode_addresses(spark, source_dir)
        .select("cnpj", "latitude", "matched_on", "error_km")
        .collect()
    )
    assert_same_rows(
        actual,
        [(cnpj(3), -10.01, "interpolated", 1.112), (cnpj(4), -9.5, "stated", 0.0)],
    )


def split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    labelled_df = df[df.label.notna()]
    return labelled_df[~labelled_df.held_out], labelled_df[labelled_df.held_out]


def test_product_group_model_beats_segment_mode_baseline(spark, large):
    tanks_df = Registries(spark, large)[schema.TANK_FACT].checkpoint()
    train, test = split(
        predicted_groups(tanks_df)
        .toPandas()
        .merge(tanks_df.toPandas(), on=list(schema.TANK_KEY))
    )
    baseline = test.segmento.map(train.groupby("segmento").label.agg(statistics.mode))
    assert len(test) >= 3000
    assert (test.predicted == test.label).mean() >= (
        baseline == test.label
    ).mean() + 0.05
    assert test.confidence.mean() == pytest.approx(
        (test.predicted == test.label).mean(), abs=0.03
    )


def test_product_group_model_supports_many_classes(spark, sources):
    tanks = [
        tank(
            f"{group}-{i}",
            "2024-01-01",
            f"{1.35**group:.2f}",
            cod_instalacao="12",
            grupo_produtos=f"G{group}",
        )
        for group in range(80)
        for i in range(6)
    ]
    rows = product_group_model(spark, sources(tank_snapshots=tanks)).collect()
    assert len(rows) == 480 and all(row.predicted == row.label for row in rows)


def test_risk_ranks_failing_stations_first(spark, large):
    _, test = split(quality_status_model(spark, large).toPandas())
    failed_scores, passed_scores = (
        test.risk[test.label == label].to_numpy() for label in (1, 0)
    )
    assert (failed_scores[:, None] > passed_scores).mean() >= 0.7


def test_capacity_model_beats_product_median_baseline(spark, medium):
    products_df = Registries(spark, medium)[schema.PRODUCTS]
    train, test = split(
        estimated_capacities(products_df).join(products_df, "linha").toPandas()
    )
    baseline = test.produto_norm.map(
        train.groupby("produto_norm").label.median()
    ).fillna(train.label.median())
    assert (test.predicted_m3 - test.label).abs().mean() <= 0.8 * (
        baseline - test.label
    ).abs().mean()


def test_held_out_labels_do_not_leak_into_predictions(spark, small):
    data = Registries(spark, small).pin(
        schema.TANK_FACT, schema.DIM_STATIONS, schema.PRODUCT_FACT, schema.PRODUCTS
    )

    def predict_risk(stations_df):
        return predict_failure_risk(stations_df, data[schema.PRODUCT_FACT])

    for model, table, key_col, label_col, bad_label in [
        (
            predicted_groups,
            schema.TANK_FACT,
            "cod_instalacao",
            "grupo_produtos",
            "WATER",
        ),
        (
            predict_risk,
            schema.DIM_STATIONS,
            "codigo_isimp",
            "status_pmqc",
            "NAO CONFORME",
        ),
        (estimated_capacities, schema.PRODUCTS, "codigo_isimp", "tancagem_m3", 1e9),
    ]:
        corrupt_df = data[table].withColumn(
            label_col, F.when(held_out(key_col), bad_label).otherwise(F.col(label_col))
        )
        assert_same_rows(
            model(corrupt_df).drop("label").collect(),
            model(data[table]).drop("label").collect(),
        )


@pytest.mark.parametrize("model", MODELS)
def test_predictions_are_finite_for_edge_case_rows(spark, awkward, model):
    upper_bound = math.inf if model is station_capacity_model else 1.000001
    rows = model(spark, awkward).collect()
    assert rows and all(0 <= row[MODELS[model]] < upper_bound for row in rows)


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize(("codes", "learns"), [((10, 11), False), ((12, 13), True)])
def test_model_trains_on_two_rows_unless_held_out(spark, sources, model, codes, learns):
    first_code, second_code = codes
    source_dir = sources(
        station_registry=[station(first_code), station(second_code)],
        station_products=[
            product(first_code, status_pmqc="CONFORME"),
            product(second_code, status_pmqc="NÃO CONFORME", tancagem_m3="20"),
        ],
        tank_snapshots=[
            tank("A", "2024-01-01", None, cod_instalacao=str(n), grupo_produtos="GAS")
            for n in codes
        ],
    )
    assert [
        row[MODELS[model]] is not None for row in model(spark, source_dir).collect()
    ] == [learns, learns]
