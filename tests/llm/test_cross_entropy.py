import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from weftworks.llm import queries
from weftworks.llm.cross_entropy import NgramSettings, cross_entropy_difference
from weftworks.llm.words import tokenize_texts


def ngrams(tokens, n):
    padded = ["<s>"] * (n - 1) + tokens
    return [tuple(padded[start : start + n]) for start in range(len(tokens))]


def reference_loss(tokens, training_texts, vocab_size, ngram_settings):
    probs = [1 / vocab_size] * len(tokens)
    for n in range(1, ngram_settings.order + 1):
        counts = Counter(gram for text in training_texts for gram in ngrams(text, n))
        context_counts = Counter(gram[:-1] for gram in counts.elements())
        for index, gram in enumerate(ngrams(tokens, n)):
            count = counts[gram]
            context_count = context_counts[gram[:-1]]
            lower_order_prob = probs[index]
            if n > 1:
                prior = ngram_settings.prior_tokens
                probs[index] = (count + prior * lower_order_prob) / (
                    context_count + prior
                )
            elif context_count:
                weight = ngram_settings.uniform_share
                probs[index] = (
                    1 - weight
                ) * count / context_count + weight * lower_order_prob
    return -sum(map(math.log2, probs)) / len(tokens)


def brute_force(rows, is_target, ngram_settings):
    texts = [
        [*words, "</s>"]
        for words in tokenize_texts(pa.array([text for _, text in rows]))
    ]
    vocab_size = len({token for text in texts for token in text})
    for index, tokens in enumerate(texts):
        background_indices = [n for n in range(len(rows)) if n != index]
        target_indices = [n for n in background_indices if is_target(rows[n][0])]
        target_loss, background_loss = (
            reference_loss(
                tokens, [texts[n] for n in training_indices], vocab_size, ngram_settings
            )
            for training_indices in (target_indices, background_indices)
        )
        yield rows[index][0], len(
            tokens
        ), target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize(
    "models",
    [
        NgramSettings(),
        NgramSettings(order=3, prior_tokens=2.0, chunk_bytes=900, shard_tokens=200),
    ],
)
def test_scores_match_leave_one_out_reference(spark, models):
    rows = [(doc_id, text and text[:3000]) for doc_id, text in make_edge_case_rows()]
    rows += [(100 + n, generate_text(n, 40, vocabulary=12)) for n in range(20)]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    result = cross_entropy_difference(documents, F.col("doc_id") % 2 == 0, models)
    assert_same_rows(
        result, brute_force(rows, lambda n: n is not None and n % 2 == 0, models)
    )


def test_tokenizer_lowercases_and_strips_punctuation():
    (words,) = tokenize_texts(pa.array(["«Élan», DON’T stop—now!"]))
    assert b" ".join(words).decode() == "élan don t stop now"


def test_unlabelled_in_domain_documents_score_lower_regardless_of_length(spark):
    in_domain = [(n, generate_text(n, 100, vocabulary=30)) for n in range(40)]
    out_of_domain = [
        (100 + n, generate_text(n, 100 if n else 60_000, vocabulary=900))
        for n in range(200)
    ]
    result = cross_entropy_difference(
        create_documents_df(spark, in_domain + out_of_domain), F.col("doc_id") < 20
    )
    scores = {row.doc_id: row.score for row in result.collect()}
    assert (
        max(scores[n] for n in range(20, 40))
        < 0
        < min(scores[n] for n, _ in out_of_domain)
    )


def test_model_without_training_data_is_uniform(spark):
    (row,) = cross_entropy_difference(
        create_documents_df(spark, [(1, "a b c")]), F.lit(False)
    ).collect()
    assert tuple(row) == (1, 4, 2.0, 2.0, 0.0)


def test_empty_input_returns_no_rows(spark):
    assert cross_entropy_difference(
        create_documents_df(spark, []), F.lit(True)
    ).isEmpty()


def test_query_scores_high_quality_documents_lower_on_average(spark, medium_dir):
    scores = queries.quality_cross_entropy(spark, medium_dir)
    labelled = scores.join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    mean_scores = dict(labelled.groupBy("quality").avg("score").collect())
    assert mean_scores[1] < mean_scores[0]
