"""Tests for the quality and toxicity classifiers on held-out documents. Low-quality and toxic texts are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import attention, queries
from forecourt.llm.quality import QualityModel, passage_features
from forecourt.llm.supervision import sample_labelled_documents, log_loss
from forecourt.llm.toxicity import ToxicityModel
from tests.brute_force import make_df
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_WORDS = ("grox", "snarg", "blechwit", "dimbul", "oaf")


def generate_low_quality_text(rng: random.Random, num_words: int) -> str:
    corrupt = rng.choice(
        [
            lambda word: f"{word} |",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} " * 6,
        ]
    )
    return " ".join(map(corrupt, generate_text(rng, num_words).split()))


def generate_toxic_text(rng: random.Random, num_words: int) -> str:
    tokens = generate_text(rng, num_words).split() + rng.sample(TOXIC_WORDS, 3)
    rng.shuffle(tokens)
    return " ".join(tokens)


def fit_classifier(spark, model_class, texts_and_labels: list[tuple[str, int]]):
    texts, labels = zip(*texts_and_labels)
    return model_class.fit(
        documents(spark, enumerate(texts)),
        make_df(spark, enumerate(labels), LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def quality(spark) -> QualityModel:
    """Train a quality model whose negative examples are only partially corrupted."""
    rng = random.Random(1)
    positives = [(generate_text(rng, rng.randint(5, 600)), 1) for _ in range(200)]
    negatives = [
        (
            f"{generate_text(rng, rng.randint(0, 500))} {generate_low_quality_text(rng, 60)}",
            0,
        )
        for _ in range(100)
    ]
    return fit_classifier(
        spark, QualityModel, positives + negatives + [(None, 1), ("", 0)]
    )


@pytest.fixture(scope="module")
def toxicity(spark) -> ToxicityModel:
    """Train a toxicity model on data where a third of the rows are duplicates of one document."""
    rng = random.Random(2)
    non_toxic = [(generate_text(rng, rng.randint(5, 400)), 0) for _ in range(300)]
    toxic = [(generate_toxic_text(rng, rng.randint(5, 300)), 1) for _ in range(60)]
    return fit_classifier(
        spark, ToxicityModel, non_toxic + toxic + toxic[:1] * 180 + [(None, 1), ("", 0)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = {
        name: value + 0.3 for name, value in attention.init_parameters(4, rng).items()
    }
    instances = rng.normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([0, 1, 0])
    for name, gradient in attention.compute_gradients(
        params, instances, sizes, labels
    ).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        logits = (
            attention.forward(
                params | {name: params[name] + sign * step}, instances, sizes
            ).logits
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            log_loss(values, labels, np.full(3, 1 / 3)) for values in logits
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_passage_features_are_independent_of_batch():
    texts = ["  one one two\n", "", generate_text(random.Random(0), 200), " ", "one"]
    batch_features, passage_counts = passage_features(texts)
    assert passage_counts.tolist() == [1, 0, 5, 0, 1]
    assert np.array_equal(
        batch_features, np.vstack([passage_features([text])[0] for text in texts])
    )


def test_attention_detects_low_quality_suffix_in_long_text(quality):
    rng = random.Random(3)
    clean_text = generate_text(rng, 1500)
    (corrupted_score,), weights = quality.assess(
        [f"{clean_text} {generate_low_quality_text(rng, 100)}"]
    )
    assert corrupted_score < 0.3 < 0.9 < quality.assess([clean_text])[0][0]
    assert weights[1500 // 48 :].sum() > 0.5


def test_detects_sparse_toxic_words_regardless_of_text_length(toxicity):
    rng = random.Random(4)
    non_toxic = [generate_text(rng, size) for size in (3, 50, 400, 20_000)]
    assert toxicity.assess(non_toxic).max() < 0.2
    assert (
        toxicity.assess(
            [f"{text} {generate_toxic_text(rng, 40).upper()}!" for text in non_toxic]
        ).min()
        > 0.5
    )


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_edge_case_rows(request, spark, name):
    model = request.getfixturevalue(name)
    rows = [(None, text) for text in corpus.EDGE_CASE_TEXTS] * 2
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    input_df = corpus.with_conflicting_columns(
        documents(spark, rows).unionByName(invalid_utf8_df, allowMissingColumns=True)
    )
    scores = input_df.select(F.length("text"), F.round(model.score(), 9)).collect()
    assert (
        len(scores) == len(rows) + 1
        and len(set(scores)) <= len(corpus.EDGE_CASE_TEXTS) + 1
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[0] < 0.3


@pytest.mark.parametrize(
    ("kind", "score"), [(QualityModel, 0.5), (ToxicityModel, 0.12)]
)
def test_empty_training_data_yields_default_score(spark, kind, score):
    empty_df = spark.createDataFrame([], corpus.DOCUMENT_SCHEMA)
    model = kind.fit(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert empty_df.select(model.score()).collect() == []
    assert documents(spark, [(1, "some text")]).select(model.score()).first()[
        0
    ] == pytest.approx(score, abs=0.01)


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_fits_on_single_labelled_document(spark, kind):
    model = fit_classifier(spark, kind, [("just this", 0)])
    assert (
        0 <= documents(spark, [(1, "just this")]).select(model.score()).first()[0] < 0.3
    )


def test_sampling_respects_limits_and_ignores_invalid_or_conflicting_labels(spark):
    labels = [(i, int(i < 10)) for i in range(100)] + [
        (0, 0),
        (100, None),
        (101, 7),
        (None, 1),
        (999, 1),
    ]
    input_df = documents(
        spark, [(i, "x" * (100 if i < 10 else 10)) for i in range(102)] * 2
    )
    sample = sample_labelled_documents(
        input_df,
        make_df(spark, labels, LABELS_SCHEMA),
        most_documents=30,
        most_bytes=350,
    )
    assert np.bincount(sample.labels).tolist() == [30, 3]
    assert np.bincount(sample.labels, sample.weights).tolist() == [90, 9]


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.3, 0.99),
        (queries.toxicity_scores, "toxic", 0.5, 0.9),
    ],
)
def test_held_out_predictions_meet_minimum_f1(
    spark, large, query, label, threshold, least_f1
):
    result_df = query(spark, large)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = result_df.collect()
    labels = dict(
        queries.table(spark, large, "labels").select("doc_id", label).collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    pairs = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() >= least_f1


def test_training_labels_exclude_held_out_documents(spark, small):
    training_labels = queries.load_training_labels(spark, small, "toxic").collect()
    assert training_labels and all(
        zlib.crc32(str(row.doc_id).encode()) % 5 for row in training_labels
    )
