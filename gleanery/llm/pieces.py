"""Encode and decode full documents with token ids that match the SentencePiece library's output.
The library is only used for text normalization; ``viterbi`` handles segmentation."""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from gleanery.llm.documents import map_text_batches, with_fields
from gleanery.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from gleanery.llm.viterbi import NO_PIECE, Segmenter
from gleanery.llm.words import (
    SLICE_BYTES,
    as_lists,
    code_points,
    counts_to_offsets,
    concat_ranges,
    slices_by_size,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# The text SentencePiece emits when decoding the unknown piece.
UNKNOWN_SURFACE = " ⁇ "
TOKEN_FIELDS = "token_ids array<int>, n_tokens bigint"


def load_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, or the default model in the ``TOKENIZER_DIR`` directory.

    Executors don't need the file because the model is serialized with the tasks.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        return PieceModel.parse(file.read())


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full text, without BOS or EOS tokens.

    Null or empty text has no tokens. Out-of-vocabulary characters fall back to byte pieces, or to
    the unknown piece if the model has none. Control piece names are encoded as plain text. All
    rows are preserved, including duplicates, and no shuffle is needed. Added columns overwrite
    input columns of the same name.
    """
    return with_fields(docs, map_text_batches(Encoder(model), TOKEN_FIELDS))


def decode_pieces(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode each array of token ids to text, returning null for a null array.

    Control pieces are skipped. Null and out-of-range ids decode as the unknown piece. Invalid
    UTF-8 is replaced with U+FFFD.
    """
    decode = Decoder(model)

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            n_tokens = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for rows in slices_by_size(n_tokens, SLICE_BYTES):
                yield decode(id_lists[rows])

    return decoded(token_ids)


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Like ``encode_pieces``, but also add ``round_trip``: whether decoding reproduces the text.

    The round trip fails if normalization changes the text or if the text contains U+2581, which
    SentencePiece treats as a space. Encoding and decoding share one Python worker per task.
    """
    encode, decode = Encoder(model), Decoder(model)

    def round_trip_batch(texts: pa.Array) -> list:
        ids, n_tokens = encode(texts)
        return [ids, n_tokens, pc.equal(decode(ids), texts)]

    return with_fields(
        docs, map_text_batches(round_trip_batch, f"{TOKEN_FIELDS}, round_trip boolean")
    )


class Encoder:
    """Encodes a batch of texts to token ids and counts, segmenting each distinct word once."""

    def __init__(self, model: PieceModel):
        self._segmenter = Segmenter(model)
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(model.ids_of_kind(BYTE).items())]
        )
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._serialized = model.serialized
        self._normalizer = None
        # BPE splits out user-defined pieces before merging, using leftmost-longest matching.
        user_pieces = sorted(model.ids_of_kind(USER_DEFINED), key=len, reverse=True)
        self._fixed_pieces = (
            "|".join(map(re.escape, user_pieces)) if model.is_bpe else ""
        )

    def __call__(self, texts: pa.Array) -> list:
        words, n_words = self._split(self._normalize(texts))
        encoded = words.dictionary_encode()
        ids, offsets = self._encode_words(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        counts = np.diff(offsets)[codes]
        ids = ids[concat_ranges(offsets[codes], counts)]
        offsets = counts_to_offsets(counts)[counts_to_offsets(n_words)]
        if not len(self._byte_ids):
            ids, offsets = self._merge_unknown(ids, offsets)
        return [as_lists(ids, offsets), np.diff(offsets)]

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._normalizer is None:
            self._normalizer = SentencePieceProcessor(model_proto=self._serialized)
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(map(self._normalizer.normalize, encoded), pa.string())

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at boundaries no piece crosses, returning zero-copy words and per-text counts."""
        codepoints, lengths = code_points(texts)
        is_start = self._segmenter.word_starts(codepoints)
        text_starts = counts_to_offsets(lengths)
        is_start[text_starts[:-1][lengths > 0]] = True
        for text, text_start in zip(
            texts.to_pylist() if self._fixed_pieces else (), text_starts
        ):
            for match in re.finditer(self._fixed_pieces, text):
                flags = is_start[
                    text_start + match.start() : text_start + match.end() + 1
                ]
                flags[:] = True
                flags[1 : len(match[0])] = False
        starts = np.flatnonzero(is_start)
        data = texts.buffers()[2]
        # Every UTF-8 byte starts a character, except continuation bytes (10xxxxxx).
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        word_offsets = np.append(char_offsets[starts], data.size).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(word_offsets), data
        )
        return words, np.diff(np.searchsorted(starts, text_starts))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's start offset."""
        codepoints, lengths = code_points(words)
        ends, ids = self._segmenter.segment(codepoints, lengths)
        if len(self._byte_ids):
            oov_chars = codepoints[ends[ids == NO_PIECE]]
            n_ids = np.ones(len(ids), np.int64)
            n_ids[ids == NO_PIECE] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], oov_chars, "right"
            )
            ends = np.repeat(ends, n_ids)
            ids = np.repeat(ids, n_ids)
            oov_bytes = oov_chars.tobytes().decode("utf-32-le").encode()
            ids[ids == NO_PIECE] = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        else:
            ids[ids == NO_PIECE] = self._unknown_id
        return ids, np.searchsorted(ends, counts_to_offsets(lengths))

    def _merge_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown pieces within each text into one."""
        keep_mask = (ids != self._unknown_id) | (np.roll(ids, 1) != self._unknown_id)
        keep_mask[offsets[offsets < len(ids)]] = True
        return ids[keep_mask], counts_to_offsets(keep_mask)[offsets]


class Decoder:
    """Decodes a batch of token id lists to texts."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(map(_surface, model.pieces, model.kinds), pa.binary())
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._is_control = np.array(model.kinds) == CONTROL
        self._has_added_space = np.array(
            [piece[0] == SPACE_MARK for piece in model.pieces]
        )
        self._has_added_space &= model.adds_leading_space

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        keep_mask = ~self._is_control[ids]
        offsets = counts_to_offsets(keep_mask)[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[keep_mask]
        joined = pc.binary_join(
            as_lists(self._surfaces.take(ids), offsets), b""
        ).to_pylist()
        starts = np.append(self._has_added_space[ids], False)[offsets[:-1]].tolist()
        texts = [
            text[start:].decode(errors="replace") for text, start in zip(joined, starts)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _surface(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        UNKNOWN_SURFACE if kind == UNKNOWN else piece.replace(SPACE_MARK, " ")
    ).encode()
