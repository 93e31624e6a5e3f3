"""Table-driven tests for the column functions. IDs and malformed strings are synthetic."""

import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.errors import SettingsError
from forecourt.functions import decimals, identifiers, labels, parsing, sphere, text
from forecourt.functions.sql_text import quote
from forecourt.vocabulary import MISSING_TOKENS

CASES = {
    text.missing_as_null: {
        **dict.fromkeys(MISSING_TOKENS),
        " NA": " NA",
        "na": "na",
        "-": "-",
        " ": " ",
    },
    text.trimmed: {
        "\t a  b\xa0\n": "a  b",
        "\u2003": "",
        "": "",
        "à": "à",
        "a\u200b": "a\u200b",
    },
    text.folded: {
        "\t São  João \xa0": "SAO  JOAO",
        "Sa\u0303o Joa\u0303o": "SAO JOAO",
        "Straße Æsir œil": "STRASSE AESIR OEIL",
        "1º\xa0d’Água – “2ª”": '1O D\'AGUA - "2A"',
        "Łódź ørn Việt": "LODZ ORN VIET",
        "A \u0301": "A",
        "PLAIN ": "PLAIN",
        "A\tB\n": "A\tB",
        " ": "",
    },
    identifiers.clean_cnpj: {
        "11.222.333/0001-81": "11222333000181",
        "11222333000181\n": "11222333000181",
        "191": "00000000000191",
        "1111111111111": "01111111111111",
        "4.35e+13": "00000000043513",
        **dict.fromkeys(
            [
                "011222333000181",
                "0",
                "0" * 14,
                "1" * 14,
                "11.111.111/1111-11",
                "",
                "abc",
                "١٢٣",
            ]
        ),
    },
    identifiers.formatted_cnpj: {"11222333000181": "11.222.333/0001-81", "123": "123"},
    identifiers.is_scientific: {
        "4,35E+13": True,
        "1e5": True,
        "e+": False,
        "11222333000181": False,
    },
    identifiers.padded_cep: {
        "1310100": "01310100",
        "01310-100": "01310-100",
        "123456789": "123456789",
    },
    identifiers.clean_cep: {
        "01310-100": "01310100",
        "-": None,
        "1310100": "01310100",
        "123456789": "123456789",
    },
    identifiers.state_code: {"SP": "SP", "\xa0sp ": "SP", "XX": None, " ": None},
    identifiers.state_named: {"SAO PAULO": "SP", "BRASIL": None},
    identifiers.region_of: {"DF": "Centro-Oeste", "XX": None},
    parsing.day_first_date: {
        "01/02/2024": date(2024, 2, 1),
        "1/2/2024": date(2024, 2, 1),
        **dict.fromkeys(
            [
                "31/02/2024",
                "01/02/24",
                "01/02/2024 10:00",
                " 1/2/2024",
                "1/2/2024\n",
                "1/1/0000",
            ]
        ),
    },
    parsing.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-1",
                "2024-02",
                "2024-02-01T00",
                "2024-02-01\n",
                "0000-01-01",
            ]
        ),
    },
    parsing.number: {
        **{"1.5": 1.5, "1e3": 1000.0, "\xa0-.5\t": -0.5, "+5.": 5.0, "1e-999": 0.0},
        **dict.fromkeys(
            [
                "1,5",
                "1_000",
                "1.0d",
                "1f",
                "0x1p3",
                "NaN",
                "inf",
                "1e999",
                "",
                ".",
                "1 m3",
                "1e",
            ]
        ),
    },
    parsing.coordinate: {
        "-23,5505": -23.5505,
        "x": None,
        "1,2,3": None,
        "-17.3°": None,
    },
    parsing.dms_coordinate: {
        "-09:30:00,000": -9.5,
        "-00:15:00": -0.25,
        "+01:00:00.0": 1.0,
        "09:61:00": None,
    },
    parsing.whole_number: {
        " 42\xa0": 42,
        **dict.fromkeys(["1.000", "-1", "307455(2)", "9" * 20, ""]),
    },
}


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(value).cast(data_type) for value in values))).alias(
            "v"
        )
    )
    return [result for (result,) in df.select(function("v")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, settings, function, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = {**CASES[function], None: None}
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITESPACE)
        == {c for c in map(chr, range(sys.maxunicode)) if c.isspace()} - separators
    )


def test_text_folding_is_idempotent(spark):
    folded = apply_column_function(
        spark,
        text.folded,
        ["".join(map(chr, range(i, i + 64))) for i in range(1, 0x2100, 64)],
    )
    assert apply_column_function(spark, text.folded, folded) == folded


def test_check_digits(spark):
    ids = ["11222333000181", "00000000000191", "11222333000182", "11222333000171", None]
    assert apply_column_function(spark, identifiers.has_valid_check_digits, ids) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_date_formats_are_tried_in_order(spark):
    def parse(*formats):
        return apply_column_function(
            spark,
            lambda v: parsing.date_in_formats(v, formats),
            ["01/02/2024", "13/02/2024", "x"],
        )

    assert parse("MM/dd/yyyy", parsing.DAY_FIRST_FORMAT) == [
        date(2024, 1, 2),
        date(2024, 2, 13),
        None,
    ]
    assert parse(parsing.DAY_FIRST_FORMAT, "MM/dd/yyyy") == [
        date(2024, 2, 1),
        date(2024, 2, 13),
        None,
    ]
    with pytest.raises(SettingsError):
        parse()


def test_labels_round_half_to_even(spark):
    assert apply_column_function(spark, labels.count_label, [0, 1234567], "bigint") == [
        "0",
        "1.234.567",
    ]
    percents = apply_column_function(
        spark,
        lambda v: labels.format_count_with_percent(v, "8000"),
        [1000, 3000],
        "bigint",
    )
    assert percents == ["1.000 (12%)", "3.000 (38%)"]
    thousands = apply_column_function(
        spark,
        labels.thousand_m3_label,
        ["1250", "1350", "1250.01", "1234500"],
        "decimal(26, 2)",
    )
    assert thousands == ["1.2 mil m³", "1.4 mil m³", "1.3 mil m³", "1234.5 mil m³"]
    assert apply_column_function(
        spark, labels.million_m3_label, ["0", "12250000"], "decimal(26, 2)"
    ) == ["0.0 M m³", "12.2 M m³"]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ("0.1D, 0.2D, NULL", (Decimal("0.3"), Decimal("0.15"))),
        ("double(NULL)", (0, None)),
        ("1e30D, -1e30D, 3D", (3, 1)),
        ("1e308D, 1e308D", (decimals.OVERFLOW_THRESHOLD, decimals.OVERFLOW_THRESHOLD)),
    ],
)
def test_exact_sum_and_mean(spark, values, expected):
    df = spark.sql(f"SELECT explode(array({values})) AS v")
    assert (
        tuple(df.agg(decimals.exact_sum("v"), decimals.exact_mean("v")).first())
        == expected
    )


def test_great_circle_distances(spark):
    point_pairs = [
        ("0", "0", "0", "90000000"),
        ("0", "179999999", "0", "-179999999"),
        ("1", "0", "-1", "180000000"),
    ]
    distances = (
        spark.range(1)
        .select(*(sphere.distance_km(*pair) for pair in point_pairs))
        .first()
    )
    assert list(distances) == pytest.approx([10007.543398, 0.00022238985, 20015.086796])


def test_quote_round_trips_special_characters(spark):
    value = 'it\'s \\ \\n "%" \n'
    assert spark.range(1).selectExpr(quote(value)).first()[0] == value
