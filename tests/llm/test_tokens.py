import zlib

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyarrow import array
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from weftworks.llm import arrays, queries
from weftworks.llm.inputs import PIECE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from weftworks.llm.memo import EncodingCache
from weftworks.llm.pre_tokens import PreTokenizingTokenizer
from weftworks.llm.rans import CorruptBlockError, RansCoder, scale_frequencies
from weftworks.llm.token_counts import count_tokens
from weftworks.llm.token_files import read_token_files, write_token_files

WORD_BPE_PATH = vocabulary_path(WORD_VOCABULARY)
BYTE_BPE_PATH = vocabulary_path("byte_bpe_50k.json")
SENTENCEPIECE_PATH = vocabulary_path(PIECE_VOCABULARY)
FRAGMENTS = [*"aZß .,!?'\n\x0b\x1f ́İΣЁ7<|", "'s", "'LL", "<|endoftext|>", "word"]


def reference_token_ids(path, texts):
    if path == SENTENCEPIECE_PATH:
        return SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in texts]
        )
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("path", [WORD_BPE_PATH, BYTE_BPE_PATH])
def test_pre_tokenizing_then_encoding_matches_reference_tokenizer(path):
    reference_tokenizer = Tokenizer.from_file(path)
    tokenizer = PreTokenizingTokenizer(reference_tokenizer.to_str())
    cache = EncodingCache(tokenizer.pieces)

    def assert_ids_match(texts):
        unique_pre_tokens, indices = tokenizer.pre_tokens(array(texts))
        ids = arrays.expand_indices(
            indices, cache.ids_of(unique_pre_tokens)
        ).to_pylist()
        assert ids == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_ids_match(
        [
            f"{chr(code_point)} a{chr(code_point)}{chr(code_point)}."
            for code_point in range(0x530)
        ]
    )
    text_strategy = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map(
        "".join
    )
    property_test = hypothesis.given(st.lists(text_strategy, min_size=1))(
        assert_ids_match
    )
    hypothesis.settings(deadline=None, max_examples=200)(property_test)()


@pytest.mark.parametrize(
    "path, common",
    [
        (WORD_BPE_PATH, 0),
        (WORD_BPE_PATH, 300),
        (BYTE_BPE_PATH, 100_000),
        (SENTENCEPIECE_PATH, 300),
    ],
)
def test_token_counts_match_reference_for_any_number_of_common_pre_tokens(
    spark, path, common
):
    rows = make_edge_case_rows()
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(path, [text for _, text in rows])
        )
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(count_tokens(documents_df, path, common), expected)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 40_000])
@pytest.mark.parametrize("distinct", [1, 2, 70_000])
def test_rans_block_round_trip(count, distinct):
    ids = np.random.default_rng(count).zipf(1.3, count) % distinct
    coder = RansCoder(scale_frequencies(np.bincount(ids, minlength=1)))
    assert coder.decode(*coder.encode(ids), count).tolist() == ids.tolist()


def test_rans_compresses_close_to_entropy_and_detects_corruption():
    ids = np.random.default_rng(1).zipf(1.2, 200_000) % 50_000
    counts = np.bincount(ids)
    coder = RansCoder(scale_frequencies(counts))
    checkpoint, stream = coder.encode(ids)
    assert len(checkpoint + stream) < 1.03 * -np.log2(counts[ids] / len(ids)).sum() / 8
    # Simulate corruption by truncating, padding and overwriting the stream.
    for corrupt_stream in (
        stream[:-4],
        stream[:-1],
        stream + bytes(4),
        bytes(40) + stream[40:],
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(checkpoint, corrupt_stream, len(ids))


def test_token_files_round_trip_all_rows_in_doc_id_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_edge_case_rows(),
        *((1000 - n, generate_text(n, 30)) for n in range(100)),
        *[(70, "same")] * 60,
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    write_token_files(
        documents_df, WORD_BPE_PATH, str(tmp_path), end_id=70_000, block_ids=300
    )
    actual_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    expected_ids = reference_token_ids(WORD_BPE_PATH, [text for _, text in rows])
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual_rows],
        [
            (doc_id, [*token_ids, 70_000])
            for (doc_id, _), token_ids in zip(rows, expected_ids)
        ],
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual_rows] == [*non_null_doc_ids, None, None]
    assert [row.start for row in actual_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in actual_rows[:-1]]),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/blocks").select("shard").distinct().count() > 1
    )


def test_read_fails_on_checksum_mismatch(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, "a b")]),
        WORD_BPE_PATH,
        f"{tmp_path}/good",
        end_id=1,
    )
    # Simulate corruption by copying the tables with an incorrect checksum.
    for table_name in ("frequencies", "blocks", "shards"):
        source_df = spark.read.parquet(f"{tmp_path}/good/{table_name}")
        source_df.withColumn("checksum", F.lit(2**31)).write.parquet(
            f"{tmp_path}/bad/{table_name}"
        )
    with pytest.raises(PythonException, match="does not match its checksum"):
        read_token_files(spark, f"{tmp_path}/bad").collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert count_tokens(create_documents_df(spark, []), WORD_BPE_PATH).isEmpty()
    write_token_files(
        create_documents_df(spark, []), WORD_BPE_PATH, str(tmp_path), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_queries_match_reference_tokenizer(spark, small_dir):
    rows = sorted(
        collect_sorted_rows(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    expected_counts, expected_index, start = [], [], 0
    for (doc_id, text), ids in zip(
        rows, reference_token_ids(WORD_BPE_PATH, [text for _, text in rows])
    ):
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        expected_index.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert_same_rows(queries.token_counts(spark, small_dir), expected_counts)
    assert_same_rows(queries.token_file_index(spark, small_dir), expected_index)
