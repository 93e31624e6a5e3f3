"""Tests for hierarchical quotas against hand-computed values, and for prefix sampling against a full sort."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from forecourt.llm.mixing import MixtureConfig, allocate_leaf_quotas, mix_sources
from tests.brute_force import make_df
from tests.llm import corpus
from tests.llm.corpus import documents

LEAF_GROUPS = [
    ("web", "en", "small", 50),
    ("web", "en", "large", 1000),
    ("web", "de", "only", 1000),
    ("books", "en", "shelf", 1000),
    ("books", "en", "banned", 1000),
    ("books", None, "blank", 0),
]


@pytest.mark.parametrize(
    ("budget", "quotas"),
    [
        pytest.param(400, [75, 75, 150, 100], id="by weight"),
        pytest.param(1600, [100, 500, 600, 400], id="a sibling makes up"),
        pytest.param(5400, [100, 1950, 2000, 1350], id="the other language makes up"),
        pytest.param(6000, [100, 2000, 2000, 1900], id="the other domain makes up"),
        pytest.param(9000, [100, 2000, 2000, 2000], id="all is used up"),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, budget, quotas):
    config = MixtureConfig(
        {("web",): 3, ("*", "*", "banned"): 0}, tokens=budget, max_epochs=2
    )
    quotas_df = allocate_leaf_quotas(
        make_df(
            spark, LEAF_GROUPS, "domain string, lang string, source string, supply long"
        ),
        config,
    )
    assert {row.source: row.quota for row in quotas_df.collect()} == dict(
        zip(["small", "large", "only", "shelf"], quotas)
    )


def test_samples_prefix_of_seeded_epoch_order_per_leaf(spark):
    rng = random.Random(3)
    rows = [
        (i, "w " * rng.randint(0, 30), "en", "hot" if i % 10 else "rare")
        for i in range(3000)
    ]
    config = MixtureConfig({("*", "*", "hot"): 2}, tokens=33_000, seed=7)
    df = documents(spark, rows)
    sorted_rows = (
        df.withColumn("epoch", F.explode(F.lit([0, 1, 2, 3])))
        .orderBy("epoch", config.draw("epoch"))
        .collect()
    )
    expected = []
    for source, quota in {"hot": 22_000, "rare": 11_000}.items():
        source_rows = [row for row in sorted_rows if row.source == source]
        token_offsets = accumulate(
            (len(row.text.split()) for row in source_rows), initial=0
        )
        expected += [
            (row.doc_id, row.epoch)
            for row, offset in zip(source_rows, token_offsets)
            if offset < quota
        ]
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert sorted(
        map(tuple, mix_sources(df, config).select("doc_id", "epoch").collect())
    ) == sorted(expected)


def test_emits_edge_case_rows_once_per_epoch_without_shuffling_text(spark, tmp_path):
    rows = [(i, text, None, None) for i, text in enumerate(corpus.EDGE_CASE_TEXTS)] + [
        (None, "a b"),
        (9, "c"),
    ] * 2
    corpus.with_conflicting_columns(documents(spark, rows)).withColumn(
        "epoch", F.lit("x")
    ).write.parquet(f"{tmp_path}/in")
    input_df = spark.read.parquet(f"{tmp_path}/in")
    mixed_df = mix_sources(input_df, MixtureConfig(corpus_share=2, max_epochs=2))
    assert "hashpartitioning" not in corpus.get_physical_plan(mixed_df)
    assert mixed_df.columns == [
        *input_df.columns[:-1],
        "domain",
        "epoch",
        "draw",
        "n_tokens",
    ]
    expected = [
        (*row[:-1], "other", epoch) for row in input_df.collect() for epoch in (0, 1)
    ]
    assert sorted((row[:-2] for row in mixed_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input(spark):
    assert (
        mix_sources(
            spark.createDataFrame([], corpus.DOCUMENT_SCHEMA), MixtureConfig()
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": {("web",): -1}}, {"weights": {"web": 1}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)
