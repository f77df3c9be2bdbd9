"""Queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.llm.cross_entropy import cross_entropy_difference
from weftworks.llm.decontamination import contamination_report
from weftworks.llm.html_text import extract_main_text
from weftworks.llm.inputs import (
    PIECE_VOCABULARY,
    WORD_VOCABULARY,
    is_held_out,
    read_corpus_table,
    read_documents,
    read_training_labels,
    vocabulary_path,
)
from weftworks.llm.piece_model import SentencePieceModel
from weftworks.llm.sentence_pieces import encode_documents
from weftworks.llm.simhash import find_near_duplicate_groups
from weftworks.llm.substrings import cut_repeated_passages
from weftworks.llm.token_counts import count_tokens
from weftworks.llm.token_files import read_token_files, write_token_files
from weftworks.llm.top_k import quantize, top_k
from weftworks.llm.toxicity import assess_toxicity
from weftworks.llm.words import WHITESPACE_PATTERN
from weftworks.runtime import create_scratch_dir, repartition_small_scan

TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 1
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both a fixed and a per-language threshold."""
    documents = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    return assess_toxicity(documents, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier ones, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )
    return cut_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), vocabulary_path(WORD_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = SentencePieceModel(vocabulary_path(PIECE_VOCABULARY))
    return encode_documents(read_documents(spark, data_dir), model)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = repartition_small_scan(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    path = f"{create_scratch_dir(spark)}/tokens"
    documents = read_documents(spark, data_dir)
    write_token_files(documents, vocabulary_path(WORD_VOCABULARY), path, EOS_TOKEN_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, ranked by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(
        vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def quality_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference: those labelled good versus the whole corpus."""
    labels = read_corpus_table(spark, data_dir, "labels")
    positive_labels = (
        labels.where("quality = 1")
        .select("doc_id", F.lit(True).alias("is_good"))
        .distinct()
    )
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    # Avoid a broadcast join: labels grow with the corpus and are larger than their files suggest.
    labelled = documents.join(positive_labels.hint("merge"), "doc_id", "left")
    return cross_entropy_difference(labelled, F.col("is_good"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, appear in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(read_documents(spark, data_dir), benchmark)
