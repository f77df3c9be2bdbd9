"""Table readers and vocabulary paths for the corpus queries."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.runtime import repartition_small_scan
from weftworks.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs to use all cores."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate classifiers."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is only read on the machine that submits the job.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
