import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from weftworks.llm import queries
from weftworks.llm.inputs import PIECE_VOCABULARY, vocabulary_path
from weftworks.llm.piece_model import SentencePieceModel
from weftworks.llm.sentence_pieces import decode_documents, encode_documents

MODEL_PATH = vocabulary_path(PIECE_VOCABULARY)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(MODEL_PATH)


def assert_matches_reference(model, reference, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_concatenated_pieces_and_repeated_characters_match_reference(model):
    rng = random.Random(1)
    pieces = [
        REFERENCE_PROCESSOR.id_to_piece(n) for n in range(259, len(REFERENCE_PROCESSOR))
    ]
    concatenated = [
        "".join(rng.choices(pieces[:limit], k=4)) for limit in (300, None) * 5000
    ]
    runs = [f"a{char * length}b" for char in " -=.*a" for length in range(70)]
    assert_matches_reference(
        model, REFERENCE_PROCESSOR, [*pieces, *concatenated, *runs]
    )


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.text() | st.text("the rain\n\N{LOWER ONE EIGHTH BLOCK}"), min_size=1)
)
def test_arbitrary_text_encoding_matches_reference(model, texts):
    assert_matches_reference(model, REFERENCE_PROCESSOR, texts)


def test_unigram_model_without_byte_fallback_matches_reference(tmp_path):
    # This synthetic model's scores sum without rounding error, so ties match across implementations.
    rng = random.Random(2)
    proto = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del proto.pieces[3:259]
    for piece in proto.pieces[3:]:
        piece.score = -rng.randrange(16, 96) / 8
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(n, 50) for n in range(50)),
        "\n\n",
        "\n",
    ]
    assert_matches_reference(
        SentencePieceModel(str(tmp_path / "unigram.model")), reference, texts
    )


def test_edge_case_rows_round_trip(spark, model):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    encoded = encode_documents(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        model,
    )
    expected_ids = REFERENCE_PROCESSOR.encode([text for _, text in rows], num_threads=1)
    assert_same_rows(
        encoded, [(row[0], ids, len(ids), True) for row, ids in zip(rows, expected_ids)]
    )
    assert_same_rows(decode_documents(encoded, model), rows)


def test_encode_flags_lossy_text_and_decode_skips_null_ids(spark, model):
    lossy = create_documents_df(spark, [(1, "a\N{LOWER ONE EIGHTH BLOCK}b")])
    assert collect_sorted_rows(encode_documents(lossy, model), "round_trips") == [
        (False,)
    ]
    rows = [(1, None), (2, [1, None, *REFERENCE_PROCESSOR.encode("a b"), 2])]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    assert collect_sorted_rows(decode_documents(encoded, model)) == [
        (1, ""),
        (2, "a b"),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert decode_documents(
        encode_documents(create_documents_df(spark, []), model), model
    ).isEmpty()


def test_query_matches_reference(spark, small_dir):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    result = queries.sentence_piece_ids(spark, small_dir).select(
        "doc_id", "ids", "round_trips"
    )
    assert_same_rows(
        result,
        [
            (doc_id, REFERENCE_PROCESSOR.encode(text), True)
            for doc_id, text in texts.items()
        ],
    )
