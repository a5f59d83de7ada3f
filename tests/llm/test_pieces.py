"""Test encoding and decoding for parity with SentencePiece and for lossless round trips."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gleanery.llm import piece_model, queries, viterbi
from gleanery.llm.piece_model import PieceModel
from gleanery.llm.pieces import (
    Decoder,
    Encoder,
    decode_pieces,
    encode_and_verify,
    load_model,
)
from gleanery.runtime.frames import create_small_df
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_rows,
)
from tests.support import read_rows


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def codec(model):
    return Encoder(model), Decoder(model)


def build_model_bytes(
    model_type: int, scores: dict[str, float], piece_types: dict[str, int]
) -> bytes:
    """Serialize a synthetic model that has no byte pieces and collapses consecutive spaces."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    entries = [("<unk>", 0, piece_model.UNKNOWN)]
    entries += [
        (piece, scores[piece], piece_types.get(piece, piece_model.NORMAL))
        for piece in scores
    ]
    pieces = (
        encode_field(1, p.encode()) + struct.pack("<BfBB", 21, s, 24, t)
        for p, s, t in entries
    )
    return b"".join(encode_field(1, piece) for piece in pieces) + encode_field(
        2, bytes([24, model_type])
    )


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(st.lists(st.text(max_size=40) | st.text("the \n=é", max_size=60), min_size=1))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(codec, library, texts):
    encode, decode = codec
    ids, _ = encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_concatenated_piece_merges_match_sentencepiece(codec, library, model):
    rng = random.Random(1)
    pieces = list(model.ids_of_kind(piece_model.NORMAL))
    texts = ["".join(rng.choices(pieces[:n], k=20)) for n in [300, 3000, 30_000] * 500]
    assert codec[0](pa.array(texts))[0].to_pylist() == library.encode(texts)


def make_random_model(
    model_type: int, rng: random.Random, user_defined=()
) -> PieceModel:
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab▁", repeat=n)
    ]
    scores = {
        piece: -rng.randrange(1, 12) for piece in [*"ab▁", *rng.sample(ngrams, 50)]
    }
    piece_types = dict.fromkeys(user_defined, piece_model.USER_DEFINED)
    return PieceModel.parse(
        build_model_bytes(
            model_type, scores | dict.fromkeys(piece_types, 0), piece_types
        )
    )


def assert_matches_reference_tokenizer(model: PieceModel, texts: list[str]) -> None:
    reference = SentencePieceProcessor(model_proto=model.serialized)
    ids, _ = Encoder(model)(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert Decoder(model)(ids).to_pylist() == [
        reference.decode(seq) for seq in ids.to_pylist()
    ]


@pytest.mark.parametrize("model_kind", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize("seed", range(5))
def test_random_vocabularies_with_tied_scores_and_unknown_characters(model_kind, seed):
    rng = random.Random(seed)
    random_model = make_random_model(model_kind, rng)
    texts = ["".join(rng.choices("aaabbb  ?", k=rng.randrange(30))) for _ in range(300)]
    assert_matches_reference_tokenizer(random_model, texts)


@pytest.mark.parametrize("model_kind", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize("seed", range(3))
def test_overlapping_and_nested_user_defined_pieces(model_kind, seed):
    rng = random.Random(seed)
    user_defined = ["<a>", "<a>b", "ba", "é*", "+", "++", "▁<"]
    random_model = make_random_model(model_kind, rng, user_defined)
    fragments = [*"aabb  <>é?", *user_defined[:-1]]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(300)]
    assert_matches_reference_tokenizer(random_model, texts)


def test_long_text_without_whitespace_matches_sentencepiece(codec, library):
    rng = random.Random(2)
    runs = "".join(rng.choice("xal") * rng.randrange(1, 2000) for _ in range(20))
    texts = [
        "x" * 10**6,
        "ha" * 10**5,
        "".join(rng.choices("ACT", k=300_000)),
        runs,
        "-" * 9999,
    ]
    assert codec[0](pa.array(texts))[0].to_pylist() == library.encode(texts)


@pytest.mark.parametrize(("stride", "overlap"), [(3, 1), (7, 2), (12, 9)])
def test_encoding_is_independent_of_window_stride_and_overlap(
    monkeypatch, stride, overlap
):
    monkeypatch.setattr(viterbi, "WINDOW_STRIDE", stride)
    monkeypatch.setattr(viterbi, "WINDOW_OVERLAP", overlap)
    rng = random.Random(stride)
    random_model = make_random_model(piece_model.BPE, rng)
    assert_matches_reference_tokenizer(
        random_model, ["".join(rng.choices("aaab", k=n)) for n in range(120)]
    )


def test_rejects_model_with_unused_pieces():
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(
            build_model_bytes(piece_model.BPE, {"x": 0}, {"x": piece_model.UNUSED})
        )


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [*make_edge_case_rows(), (1, "<s> is text </s><unk><0x41>")]
    encoded = encode_and_verify(
        documents(spark, rows, ["token_ids", "n_tokens"]), model
    ).collect()
    assert len(encoded) == len(rows) and all(row.round_trip for row in encoded)
    assert all(row.token_ids == library.encode(row.text or "") for row in encoded)
    assert all(row.n_tokens == len(row.token_ids) for row in encoded)
    assert_extra_columns_unchanged(encoded)
    assert encode_and_verify(documents(spark, []), model).isEmpty()


def test_decodes_null_control_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    bos_id = library.bos_id()
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        None,
        [],
        [bos_id, *word_ids, *word_ids],
        [*word_ids, lead_byte_id],
        [*word_ids, None],
        [*word_ids, 10**6],
    ]
    df = create_small_df(spark, zip(sequences), "ids array<int>")
    texts = [row[0] for row in df.select(decode_pieces("ids", model)).collect()]
    assert texts == [None, "", "word word", "word\ufffd", "word ⁇ ", "word ⁇ "]


def test_piece_encoding_query_matches_sentencepiece(spark, sample_dir, library):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    encoded = queries.piece_encoding(spark, sample_dir).filter("round_trip").collect()
    assert {row.doc_id: row.token_ids for row in encoded} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
