"""SentencePiece encoding and decoding of documents, without a shuffle.

Token ids match those of the ``sentencepiece`` library. Each input row produces one output row and
``doc_id`` is passed through, so null and duplicate document ids need no special handling.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.frames import doc_id, text_or_empty
from weftworks.llm.piece_model import SentencePieceModel

# Encoding uses about thirty times as much memory as the input text.
_TEXT_BYTES_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 20


def encode_documents(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``ids``, ``n_pieces`` and ``round_trips``.

    Null text is treated as empty and produces no ids. ``round_trips`` is true if the ids decode to
    exactly the input text. It is false when encoding is lossy due to normalization, unknown
    characters without byte fallback, or U+2581 being read as a space.
    """
    schema = "doc_id bigint, ids array<int>, n_pieces bigint, round_trips boolean"
    return documents.select(doc_id(), text_or_empty()).mapInArrow(
        partial(_encode, model), schema
    )


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Control ids, null ids and null lists produce no text. An out-of-range id raises an error.
    """
    token_ids = encoded.select(doc_id(), F.col("ids").cast("array<int>"))
    return token_ids.mapInArrow(
        partial(_decode_batches, model), "doc_id bigint, text string"
    )


def _encode(
    model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text", _TEXT_BYTES_PER_BATCH):
        ids = model.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_pieces": ids.value_lengths().cast(pa.int64()),
                "round_trips": pc.equal(model.decode(ids), batch["text"]),
            }
        )


def _decode_batches(
    model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in arrays.bounded_ranges(
            arrays.list_lengths(batch["ids"]), _IDS_PER_BATCH
        ):
            chunk = batch[start:stop]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
            )
