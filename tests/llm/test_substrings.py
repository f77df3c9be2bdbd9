import random

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from weftworks.llm import queries
from weftworks.llm.substrings import (
    AnchorSettings,
    _emit_anchors,
    cut_repeated_passages,
    drop_repeated_passages,
)


def brute_force(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                removed_indices.update(range(start, start + window))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


def assert_equals_brute_force(spark, rows, anchoring=AnchorSettings(), partitions=3):
    result_rows = cut_repeated_passages(
        create_documents_df(spark, rows, partitions), anchoring
    ).collect()
    actual = [(*row[:3], (row.text or "").encode().split()) for row in result_rows]
    assert_same_rows(actual, brute_force(rows, anchoring.window))


@pytest.mark.parametrize(
    "anchoring", [AnchorSettings(), AnchorSettings(14, 13, (0, 1, 3, 9))]
)
def test_random_texts_from_two_word_vocabulary_match_brute_force(spark, anchoring):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(80)]
    assert_equals_brute_force(spark, rows, anchoring)


def test_detects_full_window_at_every_offset_and_ignores_shorter_matches(spark):
    rows = []
    for case_id, (first_offset, second_offset, length) in enumerate(
        (a, b, n) for a in range(7) for b in range(7) for n in (12, 13)
    ):
        passage = [f"p{case_id}_{n}" for n in range(length)]
        for doc_id, offset in (
            (case_id, first_offset),
            (1000 + case_id, second_offset),
        ):
            rows.append((doc_id, " ".join([f"lead{doc_id}"] * offset + passage)))
    assert_equals_brute_force(spark, rows, partitions=8)


def test_edge_cases_and_skewed_passage_match_brute_force(spark):
    skewed_rows = [
        (
            100 + n,
            f"{generate_text(100 + n, n % 9)} {generate_text(2, 40)} {generate_text(n, 5)}",
        )
        for n in range(200)
    ]
    overlapping_rows = [(999, generate_text(5, 40)), (998, generate_text(1, 9000))]
    assert_equals_brute_force(
        spark, [*make_edge_case_rows(), *skewed_rows, *overlapping_rows]
    )


def test_removes_every_occurrence_of_passage_seen_in_earlier_document(spark):
    passage = generate_text(1, 15)
    rows = [
        (n, " ".join([passage, f"verse{n}"] * 30 + ["la"] * 200)) for n in range(12)
    ]
    rows += [(0, f"{passage} " * 3), (-1, "la " * 12)]
    assert_equals_brute_force(spark, rows, partitions=8)


def test_emit_anchors_deduplicates_keys_within_task():
    texts = [f"own{n} " + "la " * 500 for n in range(40)]
    batch = pa.record_batch(
        {"doc_id": range(40), "digest": pa.array([7] * 40, pa.int32()), "text": texts}
    )
    keys = pa.Table.from_batches(_emit_anchors(AnchorSettings(), [batch]))["key"]
    assert len(keys) == len(keys.unique()) == 40 + 1 + 40


def test_filter_preserves_whitespace_and_columns_and_drops_fully_duplicated_documents(
    spark,
):
    passage = generate_text(1, 13)
    rows = [
        (1, f" {passage}\n"),
        (2, f"A\tb\n{passage}  c\n\nd"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    expected = [rows[0], (2, "A\tb\nc\n\nd"), (4, None), (5, "")]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert cut_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        AnchorSettings(13, 7, (0, 1, 2))


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.repeated_passages(spark, small_dir)
    assert_matches_sql(result_df, small_dir, "repeated_passages")
