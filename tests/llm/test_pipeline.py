"""Tests for the corpus pipeline, stage by stage on injected records and end to end."""

import random
from collections import Counter

import corpus_pipeline
from forecourt.llm.queries import TRAINING_MIX, table
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, documents


def run_pipeline_stages(spark, df, source_dir: str, output_dir) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, corpus.with_conflicting_columns(df), source_dir).write.parquet(
            f"{output_dir}/{name}"
        )
        df = spark.read.parquet(f"{output_dir}/{name}")
        assert (
            df.columns == corpus_pipeline.COLUMNS
            or stage is corpus_pipeline.encode_pieces
        )
        results.append(df.collect())
    return results


def test_each_filter_stage_drops_expected_records(spark, medium, tmp_path):
    high_quality_df = table(spark, medium, "documents").join(
        table(spark, medium, "labels").filter("quality = 1"), "doc_id"
    )
    text_a, text_b = (
        row.text
        for row in high_quality_df.filter("n_chars > 2000").orderBy("doc_id").take(2)
    )
    # Synthetic low-quality and duplicate documents.
    injected = [
        (3, "BUY!! NOW!! " * 80),
        (4, None),
        (5, text_a.replace("\n", " ")),
        (6, replace_random_words(random.Random(1), text_a, 1)),
    ]
    input_df = documents(
        spark, [(1, text_a), (1, text_a), (2, text_b, None, None), *injected]
    )
    *filtered, mixed, encoded = run_pipeline_stages(spark, input_df, medium, tmp_path)
    assert [sorted(row.doc_id for row in rows) for rows in filtered] == [
        [1, 1, 2, 5, 6],
        [1, 2, 6],
        [1, 2],
    ]
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert encoded and all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_empty_input(spark, small, tmp_path):
    assert (
        run_pipeline_stages(
            spark, spark.createDataFrame([], corpus.DOCUMENT_SCHEMA), small, tmp_path
        )
        == [[]] * 5
    )


def test_full_pipeline_limits_text_repeats_to_max_epochs(spark, small):
    rows = corpus_pipeline.run(spark, small).collect()
    sequence_counts = Counter(tuple(row.token_ids) for row in rows)
    assert len(sequence_counts) == len({row.doc_id for row in rows}) > 50
    assert max(sequence_counts.values()) == TRAINING_MIX.max_epochs
