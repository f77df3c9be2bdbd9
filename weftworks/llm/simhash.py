"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002).

Documents are deduplicated to one row per fingerprint before the search. A trie self-join finds
edges between similar fingerprints, and each connected component is a near-duplicate group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.frames import document_key, unique_column_name, text_or_empty
from weftworks.llm.hamming_trie import MAX_TASK_ROWS, find_hamming_edges
from weftworks.llm.words import encode_utf8
from weftworks.operators.components import connected_components
from weftworks.runtime import measured

_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. ``task_rows`` only affects the query plan."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    task_rows: int = MAX_TASK_ROWS

    def fingerprint(self, text: bytes) -> int:
        """Return the bits that are set in over half of the XXH64 hashes of the word shingles.

        Only ASCII letters are lowercased. Text shorter than a shingle counts as one shingle, and
        text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )


def find_near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the group. Null and empty texts have fingerprint zero and
    are matched like any other. Duplicate rows are preserved. Rows with a null id are also matched;
    a group containing only such rows has a null ``component_id``.
    """
    fingerprints = _compute_fingerprints(documents, simhash)
    return fingerprints.join(
        _select_representatives(fingerprints, simhash), "fingerprint"
    ).select(
        "document.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row per group of :func:`find_near_duplicate_groups`, with all its columns.

    The row with the minimum id is kept, with nulls ordered last. Ties between rows with the same
    id are broken by hashes of the other columns.
    """
    key_col = unique_column_name(documents, "keeper")
    rank_col = unique_column_name(documents, "copy")
    groups = _select_representatives(_compute_fingerprints(documents, simhash), simhash)
    representatives = groups.where("holds_keeper").select(
        F.col("keeper").alias(key_col)
    )

    non_text_fields = F.struct("*").dropFields("text")
    # Spark also applies the top-1 filter before the shuffle, reducing skew from duplicate rows.
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        documents.withColumns(
            {
                key_col: document_key(),
                rank_col: F.xxhash64(non_text_fields.cast("string")),
            }
        )
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .where(F.col(rank_col) == 1)
        .join(representatives, key_col)
        .drop(key_col, rank_col)
    )


def _compute_fingerprints(documents: DataFrame, simhash: SimHash) -> DataFrame:
    texts = documents.select(document_key().alias("document"), text_or_empty())
    schema = "document struct<doc_id bigint, digest bigint>, fingerprint bigint"
    return measured(texts.mapInArrow(partial(_fingerprint_batches, simhash), schema))


def _fingerprint_batches(
    simhash: SimHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text"):
        fingerprints = pa.array(
            map(simhash.fingerprint, encode_utf8(batch["text"])), pa.int64()
        )
        yield pa.record_batch(
            {"document": batch["document"], "fingerprint": fingerprints}
        )


def _select_representatives(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Map each distinct fingerprint to its group's representative document, ``keeper``.

    ``holds_keeper`` is true for the representative's own fingerprint.
    """
    sort_key = F.struct(
        F.col("document.doc_id").isNull().alias("has_no_id"), "document"
    )
    distinct = measured(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_hamming_edges(distinct, simhash.max_distance, simhash.task_rows)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = measured(
        with_roots.groupBy("root").agg(F.min("first")["document"].alias("keeper"))
    )
    is_representative = (F.col("keeper") == F.col("first.document")).alias(
        "holds_keeper"
    )
    return measured(
        with_roots.join(representatives, "root").select(
            "fingerprint", "keeper", is_representative
        )
    )
