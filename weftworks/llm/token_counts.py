"""Per-document token counts, computed without materializing each document's token ids.

Each distinct pre-token in the corpus is tokenized once. A document's token count is the sum of
frequency times piece count over its pre-tokens. The most frequent pre-tokens would skew that join,
so they are sent to the tasks as a lookup table; the rest go through a shuffle join.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.frames import doc_id, checkpoint_to_disk, text_or_empty
from weftworks.llm.piece_model import SentencePieceModel
from weftworks.llm.pre_tokens import PreTokenizingTokenizer

MAX_COMMON_PRE_TOKENS = 200_000

_COMMON_MAX_BYTES = 64
_FREQUENCIES_SCHEMA = """
    doc_id bigint, n_bytes bigint, common_tokens bigint,
    rare array<struct<pre_token string, frequency bigint>>"""

_TokenizerLoader = Callable[[], PreTokenizingTokenizer | SentencePieceModel]


def count_pieces_per_pre_token(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its number of ``occurrences`` and ``pieces``."""
    load = _make_tokenizer_loader(tokenizer_path)
    counts_schema = "pre_token string, occurrences bigint"
    return (
        documents.select(text_or_empty())
        .mapInArrow(partial(_count_pre_tokens, load), counts_schema)
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(partial(_count_pieces, load), f"{counts_schema}, pieces int")
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_common_pre_tokens: int = MAX_COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Counts match ``sentencepiece`` for a ``.model`` file and ``tokenizers`` otherwise. No special
    tokens are added and nothing is truncated. Null text is treated as empty. ``doc_id`` is passed
    through, so rows with null or duplicate ids are preserved. ``max_common_pre_tokens`` caps the
    lookup table sent to the tasks (up to 64 bytes per pre-token) and only affects the query plan.
    """
    load = _make_tokenizer_loader(tokenizer_path)
    vocabulary = checkpoint_to_disk(
        count_pieces_per_pre_token(documents, tokenizer_path)
    )
    compute_frequencies = partial(
        _compute_frequencies,
        load,
        _collect_common_pre_tokens(vocabulary, max_common_pre_tokens),
    )
    doc_counts = documents.select(doc_id(), text_or_empty()).mapInArrow(
        compute_frequencies, _FREQUENCIES_SCHEMA
    )
    doc_counts = checkpoint_to_disk(
        doc_counts.withColumn("row", F.monotonically_increasing_id())
    )

    rare_token_counts = (
        doc_counts.select("row", F.inline("rare"))
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = (F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias(
        "n_tokens"
    )
    return doc_counts.join(rare_token_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens
    )


def _make_tokenizer_loader(path: str) -> _TokenizerLoader:
    """Read the tokenizer file on the driver and return a loader that needs no file access."""
    if Path(path).suffix == ".model":
        model = SentencePieceModel(path)
        return lambda: model
    return partial(PreTokenizingTokenizer, Path(path).read_text(encoding="utf-8"))


def _collect_common_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens, in whole frequency buckets."""
    short_pre_tokens = vocabulary.where(
        F.octet_length("pre_token") <= _COMMON_MAX_BYTES
    )
    frequency_bucket = F.floor(4 * F.log2("occurrences"))
    bucket_counts = sorted(
        short_pre_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    within_limit = np.cumsum([size for _, size in bucket_counts]) <= limit
    top_buckets = [
        bucket for (bucket, _), fits in zip(bucket_counts, within_limit) if fits
    ]
    return (
        short_pre_tokens.where(frequency_bucket.isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_pre_tokens(
    load: _TokenizerLoader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load()
    for batch in arrays.slices(batches, "text"):
        distinct, indices = tokenizer.pre_tokens(batch["text"])
        occurrences = np.bincount(indices.flatten().to_numpy(), minlength=len(distinct))
        yield pa.record_batch({"pre_token": distinct, "occurrences": occurrences})


def _count_pieces(
    load: _TokenizerLoader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load()
    for batch in arrays.slices(batches, "pre_token"):
        pieces = tokenizer.pieces(batch["pre_token"].to_numpy(zero_copy_only=False))
        yield batch.append_column("pieces", pieces.value_lengths())


def _compute_frequencies(
    load: _TokenizerLoader, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from common pre-tokens and the frequencies of rare ones."""
    tokenizer = load()
    for batch in arrays.slices(batches, "text"):
        distinct, indices = tokenizer.pre_tokens(batch["text"])
        pairs = (
            arrays.lengths_to_parent_indices(arrays.list_lengths(indices)) << 32
            | indices.flatten().to_numpy()
        )
        pairs, frequency = np.unique(pairs, return_counts=True)
        row_indices = pairs >> 32
        pre_token_indices = pairs & 0xFFFFFFFF

        common_piece_counts = common["pieces"].take(
            pc.index_in(distinct, common["pre_token"])
        )
        piece_counts = common_piece_counts.fill_null(-1).to_numpy()[pre_token_indices]
        is_rare = piece_counts < 0
        common_token_counts = np.bincount(
            row_indices, frequency * piece_counts * ~is_rare, len(batch)
        )
        rare_frequencies = pa.StructArray.from_arrays(
            [distinct.take(pre_token_indices[is_rare]), frequency[is_rare]],
            ["pre_token", "frequency"],
        )
        rare_offsets = arrays.lengths_to_offsets(
            np.bincount(row_indices[is_rare], minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": arrays.byte_lengths(batch["text"]),
                "common_tokens": common_token_counts.astype(np.int64),
                "rare": arrays.build_list_array(rare_offsets, rare_frequencies),
            }
        )
