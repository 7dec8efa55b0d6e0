"""Tests that the transducer matches SentencePiece token IDs and that decoding round-trips."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quotemill.llm.queries import PIECE_MODEL, tokenizer_file
from quotemill.llm.sentence_pieces import PieceTransducer, decode_pieces, encode_pieces
from tests.building import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents

TEXTS_STRATEGY = st.lists(
    st.text("aaeinrst  \n.-=▁é中") | st.text(), min_size=1, max_size=8
)


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module", params=["byte pairs", "unigram"])
def both(request, model_path):
    """Return (transducer, processor) for the BPE model or a unigram variant with random scores."""
    model = ModelProto.FromString(Path(model_path).read_bytes())
    rng = random.Random(0)
    if request.param == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        model.normalizer_spec.remove_extra_whitespaces = True
        for piece in (piece for piece in model.pieces if piece.type == piece.NORMAL):
            piece.score = -rng.randrange(1, 64) / 4
    serialized_model = model.SerializeToString()
    return PieceTransducer(serialized_model), SentencePieceProcessor(
        model_proto=serialized_model
    )


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS_STRATEGY)
def test_encoding_matches_reference_library(both, texts):
    transducer, processor = both
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]


def test_edge_cases_round_trip(model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    decoded_df = decode_pieces(
        encode_pieces(make_edge_case_documents((20, "a" * 50_000)), model_path),
        model_path,
    )
    rows = decoded_df["text", "ids", "decoded"].collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert all(
        (ids, decoded) == (processor.encode(text or ""), text or "")
        for text, ids, decoded in rows
    )


def test_decoding_handles_null_control_and_invalid_ids(model_path):
    cases = {
        None: "",
        (): "",
        (1, 264, 2): "a",
        (264, None, -1): "a ⁇  ⁇ ",
        (264, 258): "a�",
    }
    decoded_df = decode_pieces(
        make_df("ids array<int>", [(ids,) for ids in cases]), model_path
    )
    assert [row.decoded for row in decoded_df.collect()] == list(cases.values())


def test_rejects_model_with_precompiled_charsmap(model_path, tmp_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.normalizer_spec.precompiled_charsmap = b"made up"
    (tmp_path / "mapped.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="not supported"):
        encode_pieces(make_documents("a"), str(tmp_path / "mapped.model"))


def test_empty_input_returns_no_rows(model_path):
    assert decode_pieces(
        encode_pieces(make_documents(), model_path), model_path
    ).isEmpty()
