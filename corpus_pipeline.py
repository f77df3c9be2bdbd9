"""From raw documents to training tokens.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input schema. Each operator defines how it handles nulls, empty texts
and duplicates; after the second stage there are no duplicate rows and at most one empty text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from weftworks.llm import inputs
from weftworks.llm.decontamination import drop_contaminated
from weftworks.llm.frames import checkpoint_to_disk
from weftworks.llm.piece_model import SentencePieceModel
from weftworks.llm.sentence_pieces import encode_documents
from weftworks.llm.simhash import drop_near_duplicates
from weftworks.llm.substrings import drop_repeated_passages
from weftworks.llm.toxicity import drop_toxic
from weftworks.runtime import build_session, create_scratch_dir
from weftworks.sources.filesystem import HadoopPath


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, inputs.read_training_labels(spark, sf_dir))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents this leaves empty."""
    return drop_repeated_passages(docs, length_column="n_chars")


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, inputs.read_corpus_table(spark, sf_dir, "benchmark"))


def sentence_piece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode each document with SentencePiece and flag whether it round-trips losslessly."""
    return encode_documents(
        docs, SentencePieceModel(inputs.vocabulary_path(inputs.PIECE_VOCABULARY))
    )


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentence_piece_encoding", sentence_piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, checkpointing each result and then deleting the previous checkpoint."""
    docs = inputs.read_documents(spark, sf_dir)
    previous_dir = None
    for _, stage in STAGES:
        checkpoint_dir = create_scratch_dir(spark)
        docs = checkpoint_to_disk(stage(spark, docs, sf_dir), checkpoint_dir)
        if previous_dir:
            HadoopPath(spark, previous_dir).remove()
        previous_dir = checkpoint_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
