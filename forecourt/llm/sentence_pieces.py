"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

Pieces never cross a word boundary marker, so each distinct word in a batch is encoded once. Iterating over the
sorted words is a depth-first traversal of their trie: forward scores are kept on a stack, which is truncated
to the prefix shared with the previous word and then extended.

For a unigram model, the best path is the one with the highest score. For BPE, the canonical encoding is the only
path in which every adjacent pair of pieces is reproduced by running BPE on that pair's characters (Berglund and
van der Merwe, 2023), so the search allows only those transitions. In both cases the IDs match `sentencepiece`.
"""

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from forecourt.errors import SettingsError
from forecourt.llm.words import CHUNK_BYTES, chunks, sanitize_utf8

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

SPACE_MARKER = "▁"
TRIE_BYTES = 12 << 20
# Maximum number of BPE transition checks cached per task. The cache is cleared when full.
MAX_CACHED_STEPS = 1_000_000
# SentencePiece's penalty for an unknown character, subtracted from the lowest piece score.
UNKNOWN_PENALTY = 10.0
# Temporary word delimiter used for splitting. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class PieceEncoder:
    """Viterbi encoder for one model. Its lookup tables are built on the worker that uses them."""

    def __init__(self, model_bytes: bytes):
        proto = model_format.ModelProto.FromString(model_bytes)
        piece_types = model_format.ModelProto.SentencePiece
        self._library = SentencePieceProcessor(model_proto=model_bytes)
        self._merging = proto.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self._bytes = [
            i for i, entry in enumerate(proto.pieces) if entry.type == piece_types.BYTE
        ]
        self._texts = [entry.piece for entry in proto.pieces] + [""]
        self._scores = {
            entry.piece: entry.score
            for entry in proto.pieces
            if entry.type == piece_types.NORMAL
        }
        self._steps: dict[tuple[int, int], bool] = {}
        vocab = {
            text: (len(text), self._library.piece_to_id(text), score)
            for text, score in self._scores.items()
        }
        # Map each piece prefix to the pieces that are suffixes of it, longest first. ID -1 represents an unknown
        # character and is also the start-of-word sentinel.
        unknown = (1, -1, min(self._scores.values()) - UNKNOWN_PENALTY)
        self._endings = {}
        for prefix in {
            text[:length] for text in vocab for length in range(len(text) + 1)
        }:
            multi_char_pieces = [
                vocab[prefix[i:]] for i in range(len(prefix) - 1) if prefix[i:] in vocab
            ]
            self._endings[prefix] = (
                *multi_char_pieces,
                vocab.get(prefix[-1:], unknown),
            )
        self._splits_lines = bool(self._bytes) and not any(
            "\n" in text for text in vocab
        )

    def _may_follow(self, prev_id: int, piece_id: int) -> bool:
        """Check whether applying BPE merges to the two pieces' characters, best first, yields the same pieces."""
        expected = [
            text for text in (self._texts[prev_id], self._texts[piece_id]) if text
        ]
        symbols = list("".join(expected))
        get_score = self._scores.get
        while merges := [
            (-score, i)
            for i in range(len(symbols) - 1)
            if (score := get_score(symbols[i] + symbols[i + 1])) is not None
        ]:
            i = min(merges)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        if len(self._steps) >= MAX_CACHED_STEPS:
            self._steps.clear()
        return self._steps.setdefault((prev_id, piece_id), symbols == expected)

    def _unknown(self, char: str, prev_is_unknown: bool) -> list[int]:
        if self._bytes:
            return [self._bytes[byte] for byte in char.encode()]
        return [] if prev_is_unknown else [self._library.unk_id()]

    def paths(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token IDs on each word's Viterbi path."""
        suffix_pieces = self._endings
        is_bpe = self._merging
        get_cached_transition = self._steps.get
        # One entry per prefix length: (forward score, last piece ID, start offset of that piece, longest
        # suffix that is also a piece prefix).
        stack, prev_word = [(0.0, -1, 0, "")], ""
        for word in sorted_words:
            end = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                end += 1
            del stack[end + 1 :]
            suffix, prev_word = stack[end][3], word
            for char in word[end:]:
                end += 1
                suffix += char
                while suffix not in suffix_pieces:
                    suffix = suffix[1:]
                best = None
                for length, piece_id, score in suffix_pieces[suffix]:
                    forward_score, prev_id, _, _ = stack[end - length]
                    if is_bpe:
                        allowed = get_cached_transition((prev_id, piece_id))
                        if (
                            allowed
                            or allowed is None
                            and self._may_follow(prev_id, piece_id)
                        ):
                            best = forward_score + score, piece_id, end - length, suffix
                            break
                    elif best is None or forward_score + score > best[0]:
                        best = forward_score + score, piece_id, end - length, suffix
                stack.append(best)
            reversed_ids = []
            while end:
                _, piece_id, end, _ = stack[end]
                if piece_id >= 0:
                    reversed_ids.append(piece_id)
                else:
                    reversed_ids += self._unknown(
                        word[end], end > 0 and stack[end][1] < 0
                    )[::-1]
            yield reversed_ids[::-1]

    def _marked_words(self, texts: list[str]) -> pa.ListArray:
        """Normalise the texts and split before each run of space markers, and before newlines where safe."""
        marker, delimited = SPACE_MARKER.encode(), []
        for text in texts:
            marked = (
                self._library.normalize(text)
                .encode()
                .replace(marker, _SEPARATOR + marker)
                .replace(marker + _SEPARATOR, marker)
            )
            delimited.append(
                marked.replace(b"\n", _SEPARATOR + b"\n")
                if self._splits_lines
                else marked
            )
        return pc.split_pattern(pa.array(delimited, pa.binary()), _SEPARATOR)

    def encode(self, text_chunks: Iterable[list[str]]) -> Iterator[pa.ListArray]:
        """Yield the token IDs for each chunk of texts, using one shared trie. Requires at least one chunk."""
        chunk_offsets, chunk_words = [], []
        for words in map(self._marked_words, text_chunks):
            chunk_offsets.append(words.offsets)
            chunk_words.append(words.values.dictionary_encode())
        chunk_words = pa.chunked_array(chunk_words).unify_dictionaries().chunks
        order = pc.sort_indices(chunk_words[0].dictionary).to_numpy()
        distinct_words = chunks(chunk_words[0].dictionary.take(order).cast(pa.string()))
        encoded = pa.concat_arrays(
            [
                pa.array(self.paths(words), pa.list_(pa.int32()))
                for words in distinct_words
            ]
        )
        encoded = encoded.take(np.argsort(order))
        for text_offsets, words in zip(chunk_offsets, chunk_words):
            ids = encoded.take(words.indices)
            yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _encode_batches(
    model_bytes: bytes, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    encoder = None
    text_chunks = (texts for batch in batches for texts in chunks(batch))
    for first_chunk in text_chunks:
        encoder = encoder or PieceEncoder(model_bytes)
        yield from encoder.encode(
            chain([first_chunk], islice(text_chunks, TRIE_BYTES // CHUNK_BYTES))
        )
        # Python workers are reused across tasks and would otherwise retain the memory allocated for this trie.
        pa.default_memory_pool().release_unused()


def _decode_ids(surfaces: pa.Array, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten()
    is_valid = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(surfaces)))
    offsets = np.r_[0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
    pieces = pa.ListArray.from_arrays(
        offsets, surfaces.take(pc.if_else(is_valid, flat_ids, None)), mask=ids.is_null()
    )
    return pc.binary_join(pieces, b"")


class SentencePieceCodec:
    """Builds column expressions that convert between text and SentencePiece token IDs.

    Rows are processed independently, so duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(self, model_file: str | None = None):
        """Load a unigram or BPE model on the driver. Defaults to DEFAULT_MODEL in $TOKENIZER_DIR."""
        if model_file is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise SettingsError(
                f"Name a SentencePiece model, or set {TOKENIZER_DIR_ENV_VAR} to a folder of tokenizers."
            )
        with open(
            model_file
            or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL),
            "rb",
        ) as file:
            self._model = file.read()
        self._stored = model_format.ModelProto.FromString(self._model)
        piece_types = model_format.ModelProto.SentencePiece
        model_types = model_format.TrainerSpec
        if self._stored.trainer_spec.model_type not in (
            model_types.UNIGRAM,
            model_types.BPE,
        ) or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            or re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", entry.piece)
            for entry in self._stored.pieces
        ):
            raise SettingsError(
                "Only unigram and BPE models without user-defined, unused or multi-word pieces work."
            )

    def encode(self, text: str | Column) -> Column:
        """Encode the full text as token IDs, without BOS or EOS tokens. Null or empty text gives an empty array."""
        model_bytes = self._model

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(model_bytes, batches)

        return encode_udf(sanitize_utf8(text))

    def decode(self, ids: str | Column) -> Column:
        """Decode token IDs to normalised text. A null array, null ID or out-of-vocabulary ID gives null.

        Control tokens are dropped. As in `sentencepiece`, a U+2581 in the original text decodes to a space.
        """
        piece_types = model_format.ModelProto.SentencePiece
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: self._stored.trainer_spec.unk_surface,
        }
        surfaces = [
            (
                bytes.fromhex(entry.piece[3:5])
                if entry.type == piece_types.BYTE
                else special_surfaces.get(
                    entry.type, entry.piece.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for entry in self._stored.pieces
        ]
        decode_batch = partial(_decode_ids, pa.array(surfaces))
        prefix = b" " if self._stored.normalizer_spec.add_dummy_prefix else b""

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                raw_texts = decode_batch(batch).to_pylist()
                texts = (
                    (
                        None
                        if raw is None
                        else raw.removeprefix(prefix).decode(errors="replace")
                    )
                    for raw in raw_texts
                )
                yield pa.array(texts, pa.string())

        return decode_udf(ids)
