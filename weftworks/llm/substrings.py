"""Substring deduplication across documents, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period (Burkhardt and Karkkainen, "Fast
Lightweight Suffix Array Construction and Checking", CPM 2003). Two equal windows therefore share a
short *anchor* at the same offset, even though only anchors at cover positions are hashed.

1. Find anchors that occur in more than one document.
2. Extend each anchor left and right to the windows that contain it. A window is a duplicate if it
   also occurs in a document with a smaller id. Windows are matched by 96-bit hash, never pairwise.
3. Remove the words covered by duplicate windows.

In both searches, each task first resolves matches among its own documents, then shuffles one row
per sequence by its hash key: the earliest document containing it, with all its positions. This
avoids hot keys, even for a passage found in a third of all documents or a highly repetitive text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.frames import (
    doc_id,
    checkpoint_to_disk,
    unique_column_name,
    text_or_empty,
)
from weftworks.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    extend_hashes,
    hash_words,
    encode_utf8,
)

_OCCURRENCE_SCHEMA = (
    "doc_id bigint, digest int, position int, more array<int>, key bigint"
)
_KEY_SEED, _CHECK_SEED = 1, 2


@dataclass(frozen=True)
class AnchorSettings:
    """The window length in words, and the difference cover that determines anchor positions."""

    window: int = 13
    period: int = 7
    cover: tuple[int, ...] = (0, 1, 3)

    def __post_init__(self):
        residues = set(range(self.period))
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if differences != residues or not residues.issuperset(self.cover):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}."
            )
        if self.period > self.window:
            raise ValueError("The period must not be longer than the window.")

    @property
    def anchor(self) -> int:
        """The maximum anchor length, in words, that fits a window at any offset below the period."""
        return self.window - self.period + 1


def find_repeated_spans(
    documents: DataFrame, anchoring: AnchorSettings = AnchorSettings()
) -> DataFrame:
    """Find the spans of each document that also occur in an earlier document.

    Returns ``doc_id``, ``digest`` and ``spans`` for each distinct document with a match. Spans are
    zero-based, half-open word ranges ``(start, stop)``, sorted and neither overlapping nor
    adjacent. The digest distinguishes different texts with the same id.
    """
    texts = documents.select(doc_id(), _text_digest(), text_or_empty()).where(
        "doc_id IS NOT NULL"
    )

    anchors = texts.mapInArrow(partial(_emit_anchors, anchoring), _OCCURRENCE_SCHEMA)
    by_anchor = Window.partitionBy("key")
    is_shared = F.min("doc_id").over(by_anchor) < F.max("doc_id").over(by_anchor)
    shared_anchors = checkpoint_to_disk(_collect_matching_positions(anchors, is_shared))

    candidates = texts.join(shared_anchors, ["doc_id", "digest"])
    windows = candidates.mapInArrow(
        partial(_extend_anchors, anchoring), f"{_OCCURRENCE_SCHEMA}, check int"
    )
    is_duplicate = F.min("doc_id").over(Window.partitionBy("key", "check")) < F.col(
        "doc_id"
    )
    spans = _merge_spans(F.col("positions"), anchoring.window).alias("spans")
    return checkpoint_to_disk(
        _collect_matching_positions(windows, is_duplicate).select(
            "doc_id", "digest", spans
        )
    )


def cut_repeated_passages(
    documents: DataFrame, anchoring: AnchorSettings = AnchorSettings()
) -> DataFrame:
    """Remove duplicate passages and report what was removed from each row.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` and the removed ``spans``.

    A word is removed if it lies in a window that also occurs in a document with a smaller id.
    Windows are matched against the original input. Remaining words keep their trailing whitespace,
    and text with nothing to remove, such as null, empty or short text, is unchanged. Rows with the
    same id are not matched against each other, and rows with a null id are excluded from matching.
    """
    with_spans = _with_spans(
        documents.select(doc_id(), F.col("text").cast("string")), "spans", anchoring
    )
    spans = F.col("spans")
    return with_spans.select(
        "doc_id",
        _word_count().alias("n_words"),
        _count_covered_words(spans).alias("n_removed"),
        _remove_spans(spans).alias("text"),
        F.coalesce(spans, F.array()).alias("spans"),
    )


def drop_repeated_passages(
    documents: DataFrame,
    anchoring: AnchorSettings = AnchorSettings(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove duplicate passages as in :func:`cut_repeated_passages`, preserving all columns.

    Documents whose words are all removed are dropped. If ``length_column`` is present, it is
    updated to the new character count for modified rows.
    """
    spans_col = unique_column_name(documents, "spans")
    spans = F.col(spans_col)
    deduplicated = (
        _with_spans(documents, spans_col, anchoring)
        .where(spans.isNull() | (_count_covered_words(spans) < _word_count()))
        .withColumn("text", _remove_spans(spans))
    )
    if length_column in documents.columns:
        length = F.when(spans.isNull(), F.col(length_column)).otherwise(
            F.length("text")
        )
        deduplicated = deduplicated.withColumn(length_column, length)
    return deduplicated.drop(spans_col)


def _text_digest() -> Column:
    return F.hash(text_or_empty()).alias("digest")


def _with_spans(
    documents: DataFrame, spans_col: str, anchoring: AnchorSettings
) -> DataFrame:
    matches = find_repeated_spans(documents, anchoring).select(
        F.struct("*").alias(spans_col)
    )
    match = F.col(spans_col)
    join_condition = (doc_id() == match["doc_id"]) & (_text_digest() == match["digest"])
    return documents.join(matches, join_condition, "left").withColumn(
        spans_col, match["spans"]
    )


def _collect_matching_positions(occurrences: DataFrame, condition: Column) -> DataFrame:
    """Collect each document's sorted positions that matched locally or satisfy ``condition``."""
    positions = F.array_union(
        F.collect_list("position"), F.flatten(F.collect_list("more"))
    )
    return (
        occurrences.withColumn("chosen", F.col("position").isNull() | condition)
        .where("chosen")
        .groupBy("doc_id", "digest")
        .agg(F.sort_array(positions).alias("positions"))
    )


def _merge_spans(starts: Column, window_size: int) -> Column:
    def has_gap(start: Column, neighbour_index: Column) -> Column:
        return F.coalesce(
            F.abs(F.get(starts, neighbour_index) - start) > window_size, F.lit(True)
        )

    return F.zip_with(
        F.filter(starts, lambda start, index: has_gap(start, index - 1)),
        F.filter(starts, lambda start, index: has_gap(start, index + 1)),
        lambda first, last: F.struct(
            first.alias("start"), (last + window_size).alias("stop")
        ),
    )


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def _count_covered_words(spans: Column) -> Column:
    word_count = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return F.coalesce(word_count, F.lit(0)).cast("bigint")


def _remove_spans(spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        segments = F.zip_with(
            F.concat(F.array(F.lit(0)), spans["stop"]),
            F.concat(spans["start"], F.array(F.size(words))),
            lambda start, stop: F.slice(words, start + 1, stop - start),
        )
        return F.array_join(F.flatten(segments), "")

    text = F.col("text").cast("string")
    # Wrap the words in a one-element array so they are extracted once, not once per segment.
    words = F.array(
        F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
    )
    return F.when(spans.isNull(), text).otherwise(
        F.transform(words, join_remaining_words)[0]
    )


def _emit_anchors(
    anchoring: AnchorSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit anchors at cover positions, resolving matches between documents in a batch locally."""
    for texts in map(_DocumentBatch, arrays.slices(batches, "text")):
        is_in_cover = np.isin(texts.position % anchoring.period, anchoring.cover)
        starts = np.flatnonzero(is_in_cover & (texts.words_left >= anchoring.anchor))
        keys = texts.hashes(starts, anchoring.anchor, _KEY_SEED)
        anchors = _HashedSequences(texts, starts, key=keys)
        yield anchors.earliest()
        yield anchors.settled(anchors.holder("min") < anchors.holder("max"))


def _extend_anchors(
    anchoring: AnchorSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the windows around shared anchors.

    Windows that also occur in an earlier document of the same batch are resolved locally.
    """
    for texts in map(_DocumentBatch, arrays.slices(batches, "text")):
        anchors = texts.word_indices(texts.rows["positions"])
        is_candidate = np.zeros(len(texts.position), bool)
        for offset in range(anchoring.period):
            is_candidate[anchors[texts.position[anchors] >= offset] - offset] = True
        starts = np.flatnonzero(is_candidate & (texts.words_left >= anchoring.window))
        keys = texts.hashes(starts, anchoring.window, _KEY_SEED)
        check_hashes = texts.hashes(starts, anchoring.window, _CHECK_SEED).astype(
            np.int32
        )
        windows = _HashedSequences(texts, starts, key=keys, check=check_hashes)
        yield windows.earliest()
        yield windows.settled(windows.holder("min") < windows.doc_id)


class _DocumentBatch:
    """The distinct documents of a batch, flattened into parallel arrays with one entry per word."""

    def __init__(self, batch: pa.RecordBatch):
        is_duplicate = batch.select(["doc_id", "digest"]).to_pandas().duplicated()
        self.rows = batch.filter(pa.array(~is_duplicate))
        self._words, counts = hash_words(
            text.split() for text in encode_utf8(self.rows["text"])
        )
        self._offsets = arrays.lengths_to_offsets(counts)
        self.row = arrays.lengths_to_parent_indices(counts)
        self.position = arrays.concat_ranges(0, counts)
        self.words_left = np.repeat(counts, counts) - self.position

    def word_indices(self, positions: pa.ListArray) -> np.ndarray:
        doc_offsets = np.repeat(self._offsets[:-1], arrays.list_lengths(positions))
        return doc_offsets + positions.flatten().to_numpy()

    def hashes(self, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
        hashes = np.full(len(starts), seed, np.uint64)
        for offset in range(length):
            hashes = extend_hashes(hashes, self._words[offset:][starts])
        return hashes.view(np.int64)


class _HashedSequences:
    """The hashed word sequences of a batch, with methods to pre-aggregate them for the shuffle."""

    def __init__(self, texts: _DocumentBatch, starts: np.ndarray, **hashes: np.ndarray):
        self._documents = texts.rows.select(["doc_id", "digest"])
        self._hashes = hashes
        self._row = texts.row[starts]
        self._position = texts.position[starts].astype(np.int32)
        self.doc_id = texts.rows["doc_id"].to_numpy()[self._row]
        self._equal = pd.Series(self.doc_id).groupby(list(hashes.values()), sort=False)

    def holder(self, agg_func: str) -> np.ndarray:
        """Return the ``min`` or ``max`` id of the batch's documents containing each sequence."""
        return self._equal.transform(agg_func).to_numpy()

    def earliest(self) -> pa.RecordBatch:
        """Return one row per distinct sequence, for the earliest document that contains it.

        ``position`` is the first occurrence in that document, and ``more`` lists any others.
        """
        group_ids = self._equal.ngroup().to_numpy()
        indices = np.flatnonzero(self.doc_id == self.holder("min"))
        indices = indices[np.argsort(group_ids[indices], kind="stable")]
        run_starts = arrays.find_run_starts(group_ids[indices], self._row[indices])
        first_indices = indices[run_starts]
        repeat_counts = np.diff(run_starts, append=len(indices)) - 1
        extra_positions = self._position_lists(
            np.delete(indices, run_starts), repeat_counts
        )
        hashes = [values[first_indices] for values in self._hashes.values()]
        return self._occurrences(
            self._row[first_indices],
            self._position[first_indices],
            extra_positions,
            *hashes,
        )

    def settled(self, is_local_match: np.ndarray) -> pa.RecordBatch:
        """Return one row per document, with local matches in ``more`` and a null ``position``.

        The hash columns are derived from the document's id and digest, so that these rows are not
        grouped with any others in the shuffle.
        """
        row_indices, counts = np.unique(self._row[is_local_match], return_counts=True)
        positions = self._position_lists(np.flatnonzero(is_local_match), counts)
        ids, digests = (
            column.to_numpy() for column in self._documents.take(row_indices).columns
        )
        keys = extend_hashes(ids.view(np.uint64), digests.astype(np.uint64)).view(
            np.int64
        )
        hashes = (keys, digests)[: len(self._hashes)]
        return self._occurrences(
            row_indices, pa.nulls(len(row_indices), pa.int32()), positions, *hashes
        )

    def _position_lists(
        self, sequence_indices: np.ndarray, counts: np.ndarray
    ) -> pa.ListArray:
        """Build lists of positions, storing empty lists as null to reduce shuffle size."""
        offsets = pa.array(arrays.lengths_to_offsets(counts), pa.int32())
        positions = self._position[sequence_indices]
        return pa.ListArray.from_arrays(offsets, positions, mask=pa.array(counts == 0))

    def _occurrences(
        self, row_indices: np.ndarray, *columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        names = ["doc_id", "digest", "position", "more", *self._hashes]
        return pa.record_batch(
            [*self._documents.take(row_indices).columns, *columns], names
        )
