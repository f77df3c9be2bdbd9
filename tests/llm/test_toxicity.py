import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    count_text_shuffles,
    with_conflicting_columns,
)
from weftworks.llm import queries
from weftworks.llm.convnet import ConvNet, ConvSettings
from weftworks.llm.frames import prefilter_by_doc_id
from weftworks.llm.toxicity import (
    ToxicityConfig,
    assess_toxicity,
    calibrate_thresholds,
    drop_toxic,
)

# Nonsense words used as synthetic toxic content.
INSULTS = "Blorgish snurfle, you grumbo!"


def make_labelled_rows(count=600):
    return [
        (
            1000 + n,
            f"{generate_text(1000 + n, 30)} {INSULTS if n % 4 == 0 else ''}",
            int(n % 4 == 0),
        )
        for n in range(count)
    ]


def fit(rows, **settings):
    _, texts, labels = zip(*rows)
    return ConvNet(pa.array(texts), np.array(labels), ConvSettings(**settings))


def test_score_is_independent_of_insult_position_in_long_text():
    filler = ["unseen"] * 30_000
    texts = [
        " ".join([*filler[:offset], INSULTS, *filler[offset:]])
        for offset in (5, 8190, 29_995)
    ]
    *toxic_scores, clean_score = fit(make_labelled_rows()).scores(
        pa.array([*texts, " ".join(filler)])
    )
    assert (
        np.allclose(toxic_scores, toxic_scores[0])
        and toxic_scores[0] > 10 * clean_score
    )


def test_wide_convolution_filters_learn_word_order():
    phrases = ("lost get", "get lost")
    rows = [
        (
            n,
            f"{generate_text(n, 4, 9)} {phrases[n % 2]} {generate_text(-n, 4, 9)}",
            n % 2,
        )
        for n in range(500)
    ]
    model = fit(rows[:400])
    scores = model.scores(pa.array([text for _, text, _ in rows[400:]]))
    assert ((scores > 0.5) == [label for _, _, label in rows[400:]]).mean() > 0.95


def test_filter_drops_toxic_rows_and_preserves_edge_case_rows(spark):
    training_rows = make_labelled_rows()
    unlabelled_rows = [
        (None, INSULTS),
        (51, INSULTS),
        (60, INSULTS.upper()),
        (60, INSULTS.upper()),
    ]
    rows = [
        *make_edge_case_rows(),
        *unlabelled_rows,
        *(row[:2] for row in training_rows),
    ]
    documents_df = create_documents_df(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") % 3 > 0, "en")
    )
    label_rows = [
        *((n, label) for n, _, label in training_rows),
        (1000, 0),
        (1, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    filtered_df = drop_toxic(
        with_conflicting_columns(documents_df),
        labels_df,
        ToxicityConfig(sample_rows=300),
    )
    assert filtered_df.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMN_NAMES]
    expected = [
        *make_edge_case_rows(),
        *(row[:2] for row in training_rows if not row[2]),
    ]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_filter_matches_report_without_shuffling_text(spark, small_dir):
    documents_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    config = ToxicityConfig(calibration_rows=1)
    report_rows = assess_toxicity(documents_df, labels_df, config).collect()
    filtered_df = drop_toxic(documents_df, labels_df, config)
    assert count_text_shuffles(filtered_df) == 0 and any(
        row.rejected for row in report_rows
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(row.doc_id,) for row in report_rows if not row.rejected],
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    documents_df = spark.range(-20_000, 20_000).toDF("doc_id")
    candidate_ids = {
        row.doc_id
        for row in prefilter_by_doc_id(
            documents_df, documents_df.where("doc_id % 4 = 0")
        ).collect()
    }
    assert (
        candidate_ids >= set(range(-20_000, 20_000, 4)) and len(candidate_ids) < 10_200
    )


def test_calibrated_thresholds_separate_labels_per_language(spark):
    cases = [("en", 0.105, 0), ("en", 0.905, 1), ("de", 0.605, 0), ("de", 0.805, 1)]
    cases += [("fr", 0.015, 0), ("fr", 0.125, 1), ("es", 0.5, 0)]
    rows = [(n, *case) for n, case in enumerate(cases * 2)]
    scored_df = spark.createDataFrame(
        rows, "doc_id bigint, lang string, score double, toxic int"
    )
    scored_df = scored_df.withColumn("document", F.struct("doc_id"))
    thresholds_df = calibrate_thresholds(
        scored_df, scored_df, ToxicityConfig(calibration_rows=2)
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("de", 0.61),
        ("en", 0.3),
        ("fr", 0.12),
    ]


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    empty_labels_df = spark.createDataFrame([], "doc_id bigint, toxic int")
    for rows in ([(1, INSULTS), (2, None)], []):
        documents_df = create_documents_df(spark, rows).withColumn("lang", F.lit(None))
        report_df = assess_toxicity(documents_df, empty_labels_df)
        assert collect_sorted_rows(report_df, "doc_id", "rejected") == [
            (n, False) for n, _ in rows
        ]


def test_query_exceeds_minimum_f1_on_held_out_labels(spark, medium_dir):
    result_rows = queries.toxicity_scores(spark, medium_dir).collect()
    labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "toxic"
        )
    )
    for row in result_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_rows = [
        row for row in result_rows if row.held_out and row.doc_id in labels
    ]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) > 0.7
