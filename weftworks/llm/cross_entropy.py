"""Score documents by comparing their loss under a target and a background language model.

This is the cross-entropy difference of Moore and Lewis ("Intelligent Selection of Language Model
Training Data", ACL 2010). The target model counts n-grams in the target documents, and the
background model counts them in all documents. Both use the same order, smoothing and vocabulary
(every word in the corpus). No n-grams are pruned.

The models grow with the corpus, so they stay distributed. Documents are stored in *chunks* of a
few megabytes, and n-grams are partitioned into *shards* by their 64-bit hash. Each chunk's counts
are shuffled to the shards and summed, and the totals are shuffled back to score its documents.
Counts are pre-aggregated, so a chunk emits each n-gram once regardless of its frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.frames import doc_id, checkpoint_to_disk, text_or_empty
from weftworks.llm.words import extend_hashes, hash_words, tokenize_texts

_START, _END = np.uint64(1), np.uint64(2)
_COUNT_OVERFLOW_MARKER = 255
_CHUNKS_SCHEMA = """
    doc_ids array<bigint>, is_target array<boolean>, lengths array<bigint>, words binary,
    tokens binary, target_tokens bigint, all_tokens bigint, target_texts bigint, all_texts bigint"""
_COUNTS_SCHEMA = (
    "chunk bigint, n bigint, shard bigint, small binary, large binary, keys binary"
)
_TOTALS_SCHEMA = "chunk bigint, n bigint, shard bigint, small binary, large binary, distinct_keys bigint"
_LOSSES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Unigram probabilities interpolate relative frequency with a uniform distribution over the
    vocabulary, weighted by ``uniform_share``. Each higher order is smoothed towards the next lower
    one with ``prior_tokens`` pseudo-counts (a Dirichlet prior).

    The other settings only affect execution. A shard receives at most about ``shard_tokens``
    counts. Shards are aggregated in ``passes`` groups to reduce peak shuffle disk usage.
    """

    order: int = 2
    uniform_share: float = 0.05
    prior_tokens: float = 500.0
    chunk_bytes: int = arrays.SLICE_BYTES
    shard_tokens: int = 1_000_000
    passes: int = 2


def cross_entropy_difference(
    documents_df: DataFrame, is_target: Column, models: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token. The score is target loss minus background loss, so lower means
    more similar to the target. Scoring is leave-one-out: a row's own counts are excluded from both
    models, so belonging to the target set gives it no advantage.

    Tokens are lowercased words without punctuation, plus an end token. A null or empty text has
    only the end token. Duplicate rows are counted and scored once per occurrence; IDs are only
    passed through. A null ``is_target`` is false, and a model with no training text is uniform.
    """
    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    texts_df = documents_df.select(doc_id(), text_or_empty(), target_flag)
    chunks_df = texts_df.mapInArrow(partial(_build_chunks, models), _CHUNKS_SCHEMA)
    chunks_df = checkpoint_to_disk(
        chunks_df.withColumn("chunk", F.monotonically_increasing_id())
    )
    corpus_sizes = _sum_columns(
        chunks_df, "target_tokens", "all_tokens", "target_texts", "all_texts"
    )

    totals_df = _compute_corpus_totals(
        chunks_df, models, shards=1 + corpus_sizes[1] // models.shard_tokens
    )
    (vocab_size,) = _sum_columns(totals_df.where("n = 1"), "distinct_keys")
    score_fn = partial(
        _score_chunk,
        models,
        _CorpusStats(corpus_sizes[:2], corpus_sizes[2:], vocab_size),
    )
    losses_df = (
        chunks_df.groupBy("chunk")
        .cogroup(totals_df.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, chunk_totals: score_fn(chunk, chunk_totals), _LOSSES_SCHEMA
        )
    )
    return losses_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus size statistics. All count pairs in this module are ordered (target, background)."""

    tokens: list[int]
    texts: list[int]
    vocabulary: int


class _Chunk:
    """A deserialized chunk, with its documents concatenated into one token array."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, index: int):
        self.doc_ids = rows["doc_ids"][index].values
        self.lengths = rows["lengths"][index].values.to_numpy()
        self.firsts = arrays.lengths_to_offsets(self.lengths)[:-1]
        self.owners = arrays.lengths_to_parent_indices(self.lengths)
        is_target = rows["is_target"][index].values.to_numpy(zero_copy_only=False)
        self.in_models = np.stack([is_target, np.ones_like(is_target)], 1).repeat(
            self.lengths, 0
        )
        word_hashes = np.frombuffer(rows["words"][index].as_buffer(), "<u8")
        self._tokens = word_hashes[
            np.frombuffer(rows["tokens"][index].as_buffer(), "<i4")
        ]

    def ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n, its sorted unique n-grams and the index of the one ending at each token."""
        contexts = np.full(len(self._tokens), _START)
        for n in range(1, order + 1):
            keys = extend_hashes(contexts, self._tokens)
            yield n, *np.unique(keys, return_inverse=True)
            contexts = self.of_previous_token(keys, _START)

    def of_previous_token(
        self, values: np.ndarray, fill_value: np.ndarray
    ) -> np.ndarray:
        previous = np.roll(values, 1, axis=0)
        previous[self.firsts] = fill_value
        return previous

    def own_counts(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return each document's contribution to the counts of the n-gram ending at each token."""
        doc_ngram_ids, _ = pd.factorize(self.owners * len(ngram_ids) + ngram_ids)
        return np.bincount(doc_ngram_ids)[doc_ngram_ids, None] * self.in_models


def _sum_columns(rows: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in rows.agg(*map(F.sum, columns)).first()]


def _build_chunks(
    models: NgramSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text", models.chunk_bytes):
        hashes, word_counts = hash_words(tokenize_texts(batch["text"]))
        token_ids, word_hashes = pd.factorize(
            np.insert(hashes, np.cumsum(word_counts), _END)
        )
        lengths = word_counts + 1
        offsets = np.array([0, len(batch)])
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": arrays.build_list_array(offsets, batch["doc_id"]),
                "is_target": arrays.build_list_array(offsets, is_target),
                "lengths": arrays.build_list_array(offsets, lengths),
                "words": [word_hashes.astype("<u8").tobytes()],
                "tokens": [token_ids.astype("<i4").tobytes()],
                "target_tokens": [lengths[is_target].sum()],
                "all_tokens": [lengths.sum()],
                "target_texts": [is_target.sum()],
                "all_texts": [len(batch)],
            }
        )


def _compute_corpus_totals(
    chunks_df: DataFrame, models: NgramSettings, shards: int
) -> DataFrame:
    """Compute corpus-wide counts for the n-grams of each (chunk, shard) pair."""
    totals_dfs = []
    for pass_index in range(min(models.passes, shards)):
        counts_df = chunks_df.mapInArrow(
            partial(_count_chunk_ngrams, models, shards, pass_index), _COUNTS_SCHEMA
        )
        totals_dfs.append(
            checkpoint_to_disk(
                counts_df.groupBy("n", "shard").applyInArrow(_sum_shard, _TOTALS_SCHEMA)
            )
        )
    return reduce(DataFrame.union, totals_dfs)


def _count_chunk_ngrams(
    models: NgramSettings, shards: int, turn: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys_per_shard = np.uint64(math.ceil(2**63 / shards))
    for batch in batches:
        for index, chunk_id in enumerate(batch["chunk"].to_pylist()):
            chunk = _Chunk(batch, index)
            for n, keys, ngram_ids in chunk.ngrams(models.order):
                shard_ids = ((keys >> 1) // keys_per_shard).astype(np.int64)
                shard_starts = arrays.find_run_starts(shard_ids)
                offsets = np.append(shard_starts, len(keys))
                columns = {
                    "chunk": np.full(len(shard_starts), chunk_id),
                    "n": np.full(len(shard_starts), n),
                    "shard": shard_ids[shard_starts],
                    **_pack_counts(offsets, _sum_by_slot(ngram_ids, chunk.in_models)),
                    "keys": arrays.pack_binary(offsets, keys.astype("<u8")),
                }
                yield pa.record_batch(columns).filter(
                    shard_ids[shard_starts] % models.passes == turn
                )


def _sum_shard(rows: pa.Table) -> pa.Table:
    ngram_ids, keys = pd.factorize(arrays.unpack_binary(rows["keys"], "<u8"))
    totals = _sum_by_slot(ngram_ids, _unpack_counts(rows))
    offsets = arrays.lengths_to_offsets(arrays.byte_lengths(rows["keys"]) // 8)
    result_columns = {
        **_pack_counts(offsets, totals.take(ngram_ids, axis=0)),
        "distinct_keys": np.where(np.arange(len(rows)) == 0, len(keys), 0),
    }
    return pa.table(
        {name: rows[name] for name in ("chunk", "n", "shard")} | result_columns
    )


def _sum_by_slot(ngram_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(ngram_ids, weights) for weights in counts.T], axis=1)


def _pack_counts(offsets: np.ndarray, counts: np.ndarray) -> dict[str, pa.BinaryArray]:
    """Pack counts into one byte each, storing the few that overflow in a second column."""
    is_large = counts >= _COUNT_OVERFLOW_MARKER
    large_offsets = arrays.lengths_to_offsets(is_large.ravel())[2 * offsets]
    return {
        "small": arrays.pack_binary(
            offsets, np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8)
        ),
        "large": arrays.pack_binary(large_offsets, counts[is_large].astype("<i8")),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = arrays.unpack_binary(rows["small"], np.uint8).astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = arrays.unpack_binary(
        rows["large"], "<i8"
    )
    return counts.reshape(-1, 2)


def _score_chunk(
    models: NgramSettings, corpus: _CorpusStats, stored: pa.Table, totals: pa.Table
) -> pa.Table:
    chunk = _Chunk(stored, 0)
    # Shards are key ranges, so this sort aligns the totals with the chunk's sorted n-grams.
    sorted_totals = totals.sort_by([("n", "ascending"), ("shard", "ascending")])
    remaining = _unpack_counts(sorted_totals)

    context_counts = (
        np.array(corpus.tokens) - chunk.lengths[chunk.owners, None] * chunk.in_models
    )
    other_doc_counts = np.array(corpus.texts) - chunk.in_models[chunk.firsts]
    probs = 1 / corpus.vocabulary
    for n, keys, ngram_ids in chunk.ngrams(models.order):
        counts = remaining.take(ngram_ids, axis=0) - chunk.own_counts(ngram_ids)
        remaining = remaining[len(keys) :]
        if n == 1:
            frequency = np.where(
                context_counts > 0, counts / np.maximum(context_counts, 1), probs
            )
            probs = (
                1 - models.uniform_share
            ) * frequency + models.uniform_share * probs
        else:
            probs = (counts + models.prior_tokens * probs) / (
                context_counts + models.prior_tokens
            )
        context_counts = chunk.of_previous_token(counts, other_doc_counts)

    target_loss, background_loss = (
        np.add.reduceat(-np.log2(probs), chunk.firsts).T / chunk.lengths
    )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_tokens": chunk.lengths,
            "target_loss": target_loss,
            "background_loss": background_loss,
        }
    )
