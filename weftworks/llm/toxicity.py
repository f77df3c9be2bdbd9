"""Toxicity scoring with a convolutional classifier, and filtering with per-language thresholds.

Only training uses a bounded sample. Every text is scored in full, and thresholds are calibrated
on all labelled documents. A document's score depends only on its text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.convnet import ConvNet, ConvSettings
from weftworks.llm.frames import (
    doc_id,
    document_key,
    prefilter_by_doc_id,
    map_text_batches,
    unique_column_name,
    text_or_empty,
)
from weftworks.runtime import measured

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityConfig:
    """Configuration for classifier training and threshold calibration.

    The network is trained on at most ``sample_rows`` distinct texts and ``sample_bytes`` bytes per
    class, sampled by hash. A language uses ``default_threshold`` unless it has at least
    ``calibration_rows`` labelled documents in each class.
    """

    network: ConvSettings = ConvSettings()
    sample_rows: int = 4000
    sample_bytes: int = 8 << 20
    default_threshold: float = 0.3
    calibration_rows: int = 20


def fit_classifier(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ConvNet:
    """Train a classifier on ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored, and a document with conflicting labels is treated as toxic. With no
    training examples, the classifier gives every text the same low score.
    """
    texts = documents.select(document_key().alias("document"), text_or_empty())
    sizes = texts.select("document", "document.*", F.octet_length("text").alias("size"))
    candidates = measured(
        sizes.join(_resolve_labels(labels), "doc_id")
        .where(F.col("size") <= config.sample_bytes)
        .groupBy("digest", "size")
        .agg(F.min("document").alias("document"), F.max("toxic").alias("toxic"))
    )
    sample = _sample_by_label(candidates, 0, config).union(
        _sample_by_label(candidates, 1, config)
    )
    examples = (
        texts.join(F.broadcast(sample), "document").select("text", "toxic").distinct()
    )
    table = examples.toArrow().sort_by("text")
    return ConvNet(
        table["text"].combine_chunks(), table["toxic"].to_numpy(), config.network
    )


def score_documents(documents: DataFrame, classifier: ConvNet) -> DataFrame:
    """Return the ``document`` key, ``lang`` and a ``score`` from 0 to 1 for each row."""
    texts = documents.select(
        document_key().alias("document"), _language(), text_or_empty()
    )
    schema = "document struct<doc_id bigint, digest bigint>, lang string, score double"
    return texts.mapInArrow(partial(_score_batches, classifier), schema)


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang`` with enough labels.

    Thresholds are tried in steps of 0.01. Ties go to the closest to the default, then the lower.
    """
    counts = (
        scores.select("document.doc_id", "lang", "score")
        .join(_resolve_labels(labels), "doc_id")
        .groupBy("lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))))
    )
    is_flagged = (F.col("step") >= F.col("cut")).cast("int")
    true_positives = F.sum(is_flagged * F.col("toxic"))
    false_positives = F.sum(is_flagged * F.col("clean"))
    metrics = counts.groupBy(
        "lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.try_divide(
            2 * true_positives, true_positives + false_positives + F.sum("toxic")
        ).alias("f1"),
        F.least(F.sum("toxic"), F.sum("clean")).alias("rows"),
    )
    distance = F.abs(F.col("threshold") - config.default_threshold)
    best_threshold = F.min_by(
        "threshold", F.struct(-F.col("f1"), distance, "threshold")
    ).alias("threshold")
    return (
        metrics.where(F.col("rows") >= config.calibration_rows)
        .groupBy("lang")
        .agg(best_threshold)
    )


def assess_toxicity(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``rejected``.

    Null ``text`` and ``lang`` values are treated as empty strings. Duplicate rows are each scored.
    Rows with a null id are also scored, but cannot be labelled. A score equal to the threshold
    is rejected.
    """
    scores = measured(
        score_documents(documents, fit_classifier(documents, labels, config))
    )
    thresholds = measured(calibrate_thresholds(scores, labels, config))
    return (
        scores.join(thresholds, "lang", "left")
        .fillna({"threshold": config.default_threshold})
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
        .select("document.doc_id", "lang", "score", "threshold", "rejected")
    )


def drop_toxic(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Filter out the documents that :func:`assess_toxicity` rejects, preserving all columns.

    Thresholds are calibrated first, on the labelled documents. Scoring and filtering then run
    map-side, so no text is shuffled. Persist the result if it is read more than once.
    """
    labelled_documents = prefilter_by_doc_id(documents, labels)
    classifier = fit_classifier(labelled_documents, labels, config)
    thresholds = calibrate_thresholds(
        score_documents(labelled_documents, classifier), labels, config
    )

    temp_col = unique_column_name(documents, "calibration")
    calibrations = measured(thresholds).select(F.struct("*").alias(temp_col))
    calibration = F.col(temp_col)
    threshold = F.coalesce(calibration["threshold"], F.lit(config.default_threshold))
    return (
        documents.join(calibrations, _language() == calibration["lang"], "left")
        .where(map_text_batches(partial(map, classifier.scores), "double") < threshold)
        .drop(temp_col)
    )


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")


def _resolve_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample_by_label(
    candidates: DataFrame, label: int, config: ToxicityConfig
) -> DataFrame:
    sample = (
        candidates.where(F.col("toxic") == label)
        .orderBy("digest")
        .limit(config.sample_rows)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("digest"))
    capped_sample = sample.withColumn(
        "fits", cumulative_bytes <= config.sample_bytes
    ).where("fits")
    return capped_sample.select("document", "toxic")


def _score_batches(
    classifier: ConvNet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text"):
        scores = classifier.scores(batch["text"]).astype(np.float64)
        yield batch.drop_columns("text").append_column("score", pa.array(scores))
