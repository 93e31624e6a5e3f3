"""Tests for streaming exact deduplication across micro-batches, restarts and hash collisions."""

import hashlib
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.exact_dedup import (
    STATE_STORE_SETTINGS,
    CopyLedger,
    drop_exact_duplicates,
    sha256,
)
from tests.comparing import assert_same_rows, connect
from tests.llm import corpus
from tests.llm.corpus import documents

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def expected_decisions(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (-len(row[1] or ""), row[0])):
        groups.setdefault("".join((text or "").split()), []).append(doc_id)
    return [
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    ]


def test_sample_table_matches_reference_sql(spark, medium):
    result_df = queries.exact_duplicates(spark, medium)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
    assert_same_rows(
        result_df.collect(),
        connect(medium).execute(queries.EXACT_DUPLICATES_SQL).fetchall(),
    )


def test_keeps_longest_text_and_ignores_only_ascii_whitespace(spark, tmp_path):
    rows = [
        (1, "a b"),
        (2, "a\t\x0b\x0c\r\nb"),
        (3, " a    b"),
        (4, "a\xa0b"),
        (5, "A b"),
    ]
    rows += [(6, None), (7, " "), (8, "")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = {
        row.doc_id: row
        for row in queries.exact_duplicates(spark, str(tmp_path)).collect()
    }
    assert [actual[i].keep_id for i in range(1, 9)] == [2, 2, 2, 4, 5, 7, 7, 7]
    assert [actual[i].text_sha256 for i in (1, 6)] == [
        hashlib.sha256(text).hexdigest() for text in (b"ab", b"")
    ]


def test_resolves_hash_collisions_across_batches_and_restart(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(2)
    rows = [
        (1000 - i, f"text {rng.randrange(50)}{' ' * rng.randrange(3)}")
        for i in range(300)
    ]
    source_path = f"{tmp_path}/documents"
    original_conf = [spark.conf.get(name, None) for name in STATE_STORE_SETTINGS]

    def make_ledger() -> CopyLedger:
        return CopyLedger(
            spark,
            source_path,
            f"{tmp_path}/ledger",
            lambda text: F.left(sha256(text), F.lit(1)),
            1,
        )

    documents(spark, rows[:200]).coalesce(2).write.parquet(source_path)
    assert_same_rows(
        make_ledger().catch_up().decisions().select(DECISION_COLUMNS).collect(),
        expected_decisions(rows[:200]),
    )

    documents(spark, rows[200:]).coalesce(1).write.mode("append").parquet(source_path)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        original_verify = CopyLedger._verify
        patch.setattr(
            CopyLedger, "_verify", lambda *args: original_verify(*args) or 1 / 0
        )
        make_ledger().catch_up()
    assert_same_rows(
        make_ledger().catch_up().decisions().select(DECISION_COLUMNS).collect(),
        expected_decisions(rows),
    )
    assert list(tmp_path.glob("ledger/progress/verdicts/state/0/*/3.changelog"))
    assert [
        spark.conf.get(name, None) for name in STATE_STORE_SETTINGS
    ] == original_conf


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_keeps_one_unmodified_row_per_group_for_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("forecourt.operators.key_set.BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *[(20, "same")] * 200,
        (None, "same"),
        (None, "own", None, None),
    ]
    input_df = corpus.with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(input_df).collect()
    assert sorted(str(row.doc_id) for row in deduplicated) == [
        "2",
        "20",
        "3",
        "4",
        "5",
        "6",
        "7",
        "None",
    ]
    assert set(deduplicated) <= set(input_df.collect())


def test_empty_input(spark):
    assert (
        drop_exact_duplicates(
            spark.createDataFrame([], corpus.DOCUMENT_SCHEMA)
        ).collect()
        == []
    )
