"""Detects documents that contain benchmark items, including partial and approximate matches.

Each item is split into overlapping passages. A document is contaminated if any of its substrings is
within a passage's maximum edit distance. Case and whitespace are normalized before matching.

The corpus is not shuffled: each task searches it with a local q-gram index of the passages. A
benchmark that is too large for one index is searched in several partitions of bounded size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.frames import (
    document_key,
    map_text_batches,
    text_or_empty,
    exclude_documents,
)
from weftworks.llm.qgram_filter import PassageIndex, Q
from weftworks.runtime import measured

_TEXT_BYTES_PER_BATCH = 1 << 20
_MATCHES_SCHEMA = (
    "document struct<doc_id bigint, digest bigint>, passage string, edits int"
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching documents against benchmark items.

    Passages have ``passage_chars`` characters and overlap by half, so an excerpt of 1.5 times that
    length always contains a full passage. A shorter item forms a single passage, and an item below
    ``min_chars`` is skipped as too generic. ``index_passages`` is the approximate maximum number of
    passages indexed per task; it affects the query plan but not the result.
    """

    passage_chars: int = 100
    min_chars: int = 24
    edit_percent: int = 10
    index_passages: int = 10_000

    def __post_init__(self):
        if (
            not Q <= self.min_chars <= self.passage_chars
            or not 0 <= Q * self.edit_percent < 100
        ):
            raise ValueError(
                f"A passage needs {Q} characters, and more than {Q} for each edit."
            )

    def passages(self, item: str) -> list[str]:
        text = normalized(item)
        last_start = max(len(text) - self.passage_chars, 0)
        starts = [*range(0, last_start, self.passage_chars // 2), last_start]
        passages = [text[start : start + self.passage_chars] for start in starts]
        return passages if len(text) >= self.min_chars else []

    def budget(self, passage: str) -> int:
        """Return the maximum edit distance, capped so that at least one q-gram stays intact."""
        return min(len(passage) * self.edit_percent // 100, len(passage) // Q - 1)


def normalized(text: str) -> str:
    """Lowercase the text and collapse its whitespace for matching."""
    return " ".join(text.lower().split())


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and ``fewest_edits`` for each row.

    The benchmark must have ``item_id`` and ``text``. Null and empty texts on either side never
    match. Each row is evaluated on its own text, even if its ID is null or duplicated. An item with
    a null ID still counts as contamination, but is omitted from ``item_ids``.
    """
    passages = _extract_passages(benchmark, rules)
    # Aggregate per document first, so that only distinct matches are joined to a passage's items.
    matches = _find_matches(
        documents, _iter_passage_partitions(passages, rules), rules
    ).groupBy("document", "passage")
    item_matches = matches.agg(F.min("edits").alias("edits")).join(passages, "passage")
    contaminated_docs = item_matches.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )
    return (
        documents.select(document_key().alias("document"))
        .join(measured(contaminated_docs), "document", "left")
        .select(
            "document.doc_id",
            F.col("fewest_edits").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "fewest_edits",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the documents that :func:`contamination_report` flags, preserving all columns.

    The first benchmark partition is applied as a map-side filter. Only the remaining partitions
    need a join. Persist the result if it is read more than once.
    """
    partitions = _iter_passage_partitions(_extract_passages(benchmark, rules), rules)
    if not (first_partition := next(partitions, None)):
        return documents
    contaminated_keys = measured(
        _find_matches(documents, partitions, rules).select("document").distinct()
    )
    has_match = map_text_batches(
        partial(_flag_contaminated, first_partition, rules),
        "boolean",
        _TEXT_BYTES_PER_BATCH,
    )
    return exclude_documents(documents, contaminated_keys).where(~has_match)


def _extract_passages(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("bigint"), text_or_empty())
    split_items = items.mapInArrow(
        partial(_split_item_batches, rules), "item_id bigint, passages array<string>"
    )
    return measured(
        split_items.select("item_id", F.explode("passages").alias("passage")).distinct()
    )


def _split_item_batches(
    rules: ContaminationRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text"):
        passages = pa.array(
            map(rules.passages, batch["text"].to_pylist()), pa.list_(pa.string())
        )
        yield pa.record_batch({"item_id": batch["item_id"], "passages": passages})


def _iter_passage_partitions(
    passages: DataFrame, rules: ContaminationRules
) -> Iterator[list[str]]:
    num_partitions = 1 + passages.count() // rules.index_passages
    for partition_id in range(num_partitions):
        partition_df = passages.where(
            F.pmod(F.xxhash64("passage"), num_partitions) == partition_id
        ).select("passage")
        if partition_passages := [
            row.passage for row in partition_df.distinct().collect()
        ]:
            yield partition_passages


def _find_matches(
    documents: DataFrame, partitions: Iterable[list[str]], rules: ContaminationRules
) -> DataFrame:
    texts = documents.select(document_key().alias("document"), text_or_empty())
    empty_df = documents.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)
    match_dfs = (
        measured(texts.mapInArrow(partial(_search_batches, p, rules), _MATCHES_SCHEMA))
        for p in partitions
    )
    return reduce(DataFrame.union, match_dfs, empty_df)


def _build_passage_index(
    passages: list[str], rules: ContaminationRules
) -> PassageIndex:
    return PassageIndex(passages, [rules.budget(passage) for passage in passages])


def _flag_contaminated(
    passages: list[str], rules: ContaminationRules, slices: Iterator[pa.Array]
) -> Iterator[np.ndarray]:
    index = _build_passage_index(passages, rules)
    for texts in slices:
        text_indices, _, _ = index.find(
            [normalized(text) for text in texts.to_pylist()]
        )
        yield np.isin(np.arange(len(texts)), text_indices)


def _search_batches(
    passages: list[str], rules: ContaminationRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = _build_passage_index(passages, rules)
    passage_array = pa.array(passages)
    for batch in arrays.slices(batches, "text", _TEXT_BYTES_PER_BATCH):
        text_indices, passage_indices, edits = index.find(
            [normalized(text) for text in batch["text"].to_pylist()]
        )
        yield pa.record_batch(
            {
                "document": batch["document"].take(text_indices),
                "passage": passage_array.take(passage_indices),
                "edits": pa.array(edits, pa.int32()),
            }
        )
