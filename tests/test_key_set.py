"""KeySet splits rows exactly, whether it uses broadcast keys, a selective filter or a saturated filter."""

import pytest
from pyspark.sql import functions as F

from forecourt.operators.key_set import KeySet
from tests.brute_force import make_df
from tests.comparing import assert_same_rows

ROWS_SCHEMA = "name string, number long, payload int"


@pytest.mark.parametrize("most_bytes", [None, 0])
def test_handles_null_keys_and_duplicate_rows(spark, most_bytes):
    rows = [
        (name, number, 7) for name in ("a", "", None) for number in (1, 2, None)
    ] * 2
    keys = [("a", 1), ("a", 1), (None, 2), ("", None), (None, None), ("absent", 3)]
    key_set = KeySet(make_df(spark, keys, "name string, number long"), most_bytes)
    df = make_df(spark, rows, ROWS_SCHEMA)
    assert_same_rows(
        key_set.matching(df).collect(), [row for row in rows if row[:2] in keys]
    )
    assert_same_rows(
        key_set.others(df).collect(), [row for row in rows if row[:2] not in keys]
    )


def test_saturated_filter_returns_exact_results(spark):
    df = spark.range(200_000)
    even_keys = KeySet(spark.range(0, 200_000, 2), most_bytes=0)
    counts = [
        part.groupBy(F.col("id") % 2).count().collect()
        for part in (even_keys.matching(df), even_keys.others(df))
    ]
    assert counts == [[(0, 100_000)], [(1, 100_000)]]


def test_few_false_positives_reach_shuffle(spark):
    key_set = KeySet(spark.range(0, 200_000, 10), most_bytes=32 << 10)
    assert (
        20_000 <= key_set._sifted(spark.range(200_000), passing=True).count() < 22_500
    )


def test_empty_key_set_matches_no_rows(spark):
    df = spark.range(3)
    empty_keys = KeySet(spark.range(0), most_bytes=0)
    assert (empty_keys.matching(df).count(), empty_keys.others(df).count()) == (0, 3)


def test_key_type_mismatch_raises_type_error(spark):
    with pytest.raises(TypeError, match="bigint"):
        KeySet(spark.range(1)).matching(spark.range(1).selectExpr("int(id) AS id"))
