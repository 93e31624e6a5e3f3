"""Tests for the shared-prefix encoder against the SentencePiece library, and for round-trip decoding."""

import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from forecourt.errors import SettingsError
from forecourt.llm import queries
from forecourt.llm.sentence_pieces import (
    DEFAULT_MODEL,
    TOKENIZER_DIR_ENV_VAR,
    SentencePieceCodec,
    PieceEncoder,
)
from tests.llm import corpus
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def search(model) -> PieceEncoder:
    return PieceEncoder(model)


def build_synthetic_model(algorithm: int, *extra_pieces: str) -> bytes:
    """Build a serialized model with short, randomly scored pieces over a three-letter alphabet and no byte fallback."""
    rng = random.Random(1)
    model_proto = model_format.ModelProto()
    model_proto.trainer_spec.model_type = algorithm
    model_proto.pieces.add(
        piece="<unk>", type=model_format.ModelProto.SentencePiece.UNKNOWN
    )
    multi_char_pieces = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("▁abc", *["abc"] * size)
    ]
    for piece in [*"▁abc", *rng.sample(multi_char_pieces, 70), *extra_pieces]:
        model_proto.pieces.add(
            piece=piece, score=-rng.randrange(1 << 10, 1 << 13) / 1024
        )
    return model_proto.SerializeToString()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" ▁\n\r\tthein.);{é日") | st.text(), min_size=1, max_size=8))
def test_token_ids_match_sentencepiece_for_arbitrary_text(search, library, texts):
    assert next(search.encode([texts])).to_pylist() == library.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize(
    "algorithm", [model_format.TrainerSpec.UNIGRAM, model_format.TrainerSpec.BPE]
)
def test_unigram_and_bpe_handle_unknown_characters(algorithm):
    rng = random.Random(2)
    model = build_synthetic_model(algorithm)
    texts = [
        "".join(rng.choices("aaabbbccc  ?\n", k=rng.randint(0, 40))) for _ in range(500)
    ]
    encoded = pa.chunked_array(PieceEncoder(model).encode([texts[:200], texts[200:]]))
    assert encoded.to_pylist() == SentencePieceProcessor(model_proto=model).encode(
        texts
    )


def test_edge_case_rows_round_trip(spark, library, monkeypatch):
    monkeypatch.setattr("forecourt.llm.sentence_pieces.TRIE_BYTES", 1000)
    texts = [*corpus.EDGE_CASE_TEXTS, "<s> </s>", " " * 70, "  a  b \r\n"] * 2
    codec = SentencePieceCodec()
    input_df = corpus.with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    ).coalesce(1)
    encoded_df = input_df.select("text", codec.encode("text").alias("ids"))
    rows = encoded_df.withColumn("back", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    assert all(
        row.ids == library.encode(row.text or "") and row.back == (row.text or "")
        for row in rows
    )
    assert input_df.filter("doc_id = 1").select(codec.encode("text")).collect() == []


def test_decode_handles_special_and_invalid_token_ids(spark, library):
    sequences = [
        [1, *library.encode("a b"), 2],
        [0],
        [library.piece_to_id("<0xC3>")],
        None,
        [5, None],
        [-1],
        [32_000],
    ]
    input_df = spark.createDataFrame(
        [(ids,) for ids in sequences], "ids array<int>"
    ).coalesce(1)
    expected = ["a b", "⁇ ", "�", None, None, None, None]
    assert [
        text
        for (text,) in input_df.select(SentencePieceCodec().decode("ids")).collect()
    ] == expected


def test_rejects_model_with_pieces_spanning_word_boundaries(tmp_path):
    (tmp_path / "model").write_bytes(
        build_synthetic_model(model_format.TrainerSpec.UNIGRAM, "a▁b")
    )
    with pytest.raises(SettingsError):
        SentencePieceCodec(str(tmp_path / "model"))


def test_sample_table_matches_sentencepiece(spark, small, library):
    texts = dict(
        queries.table(spark, small, "documents").select("doc_id", "text").collect()
    )
    rows = queries.piece_tokens(spark, small).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
