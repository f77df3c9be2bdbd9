"""Store a tokenized corpus as compressed, checksummed blocks that can be decoded in parallel.

A token directory contains three tables. Parquet is used only as a container, because Spark commits
it safely on any file system, even when tasks are retried.

``frequencies``
    ``id``, ``frequency``: the shared frequency table used to encode all blocks.
``blocks``
    Whole documents in ascending id order. ``shard`` and ``offset`` locate a block in the corpus,
    ``doc_ids`` and ``lengths`` index it, ``checkpoint`` and ``stream`` hold its rANS encoding, and
    ``checksum`` is the CRC-32 of its lengths and token ids as little-endian 32-bit integers.
``shards``
    ``shard``, ``start``: the global token offset of each shard. This table is written last and
    marks the directory as complete.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.frames import doc_id, checkpoint_to_disk, text_or_empty
from weftworks.llm.memo import EncodingCache
from weftworks.llm.pre_tokens import PreTokenizingTokenizer
from weftworks.llm.rans import CorruptBlockError, RansCoder, scale_frequencies

IDS_PER_BLOCK = 1 << 20

_SCHEMAS = {
    "frequencies": "id bigint, frequency bigint",
    "blocks": """
        shard bigint, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>,
        checkpoint binary, stream binary, checksum bigint""",
    "shards": "shard bigint, start bigint",
}


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each document, append ``end_id`` and write a new token directory.

    Null text is treated as empty and produces only ``end_id``. Every row is written: rows with
    the same document id are ordered by token hash, and rows with a null id come last. A block
    ends with the document that brings its token count to at least ``block_ids``.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(PreTokenizingTokenizer(definition).vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1).newbyteorder("<")

    tokenize = partial(_tokenize, definition, end_id, id_type)
    texts = documents.select(doc_id(), text_or_empty())
    tokenized = texts.mapInArrow(tokenize, "doc_id bigint, ids binary")
    # The row id lets heavily duplicated rows spread across shards, which avoids skew.
    tiebreakers = {"digest": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    tokenized = checkpoint_to_disk(tokenized.withColumns(tiebreakers))

    counts = tokenized.select("ids").mapInArrow(
        partial(_count_ids, id_type), _SCHEMAS["frequencies"]
    )
    counts = counts.groupBy("id").agg(F.sum("frequency").alias("frequency"))
    frequencies = scale_frequencies(_to_frequency_array(counts))
    frequency_table = pa.table(
        {"id": np.arange(len(frequencies)), "frequency": frequencies}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
    (
        tokenized.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids", F.spark_partition_id().alias("shard"))
        .mapInArrow(
            partial(_encode_shard, frequencies, id_type, block_ids), _SCHEMAS["blocks"]
        )
        .write.parquet(f"{path}/blocks", compression="none")
    )

    shard_sizes = (
        _read_token_table(spark, path, "blocks")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_sizes = shard_sizes.toArrow().sort_by("shard")
    shard_starts = arrays.lengths_to_offsets(shard_sizes["n_ids"].to_numpy())[:-1]
    shards = spark.createDataFrame(
        pa.table({"shard": shard_sizes["shard"], "start": shard_starts})
    )
    shards.coalesce(1).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in a token directory.

    ``start`` is the document's global token offset. ``ids`` is binary: little-endian unsigned
    32-bit integers. A corrupt block fails the read with :class:`CorruptBlockError`.
    """
    decode = partial(
        _decode_blocks,
        _to_frequency_array(_read_token_table(spark, path, "frequencies")),
        dict(_read_token_table(spark, path, "shards").collect()),
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_token_table(spark, path, "blocks").mapInArrow(decode, schema)


def _read_token_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table_name]).parquet(f"{path}/{table_name}")


def _to_frequency_array(frequencies: DataFrame) -> np.ndarray:
    """Collect frequencies into an array indexed by token id, bounded by the vocabulary size."""
    table = frequencies.toArrow()
    ids = table["id"].to_numpy()
    frequency_by_id = np.zeros(ids.max(initial=0) + 1, np.int64)
    frequency_by_id[ids] = table["frequency"].to_numpy()
    return frequency_by_id


def _tokenize(
    definition: str, end_id: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = PreTokenizingTokenizer(definition)
    cache = EncodingCache(tokenizer.pieces)
    for batch in arrays.slices(batches, "text"):
        unique_pre_tokens, pre_token_indices = tokenizer.pre_tokens(batch["text"])
        encoded = arrays.expand_indices(
            pre_token_indices, cache.ids_of(unique_pre_tokens)
        )
        lengths = arrays.list_lengths(encoded)
        ids = np.insert(
            encoded.flatten().to_numpy().astype(id_type), np.cumsum(lengths), end_id
        )
        packed_ids = arrays.pack_binary(arrays.lengths_to_offsets(lengths + 1), ids)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})


def _count_ids(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "ids"):
        counts = np.bincount(arrays.unpack_binary(batch["ids"], id_type))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )


def _encode_shard(
    frequencies: np.ndarray,
    id_type: np.dtype,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder, offset = RansCoder(frequencies), 0
    for block in arrays.slices(batches, "ids", block_ids * id_type.itemsize):
        ids = arrays.unpack_binary(block["ids"], id_type)
        lengths = arrays.byte_lengths(block["ids"]) // id_type.itemsize
        checkpoint, stream = coder.encode(ids)
        list_offsets = np.array([0, len(block)])
        yield pa.record_batch(
            {
                "shard": [block["shard"][0].as_py()],
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": arrays.build_list_array(list_offsets, block["doc_id"]),
                "lengths": arrays.build_list_array(list_offsets, lengths),
                "checkpoint": [checkpoint],
                "stream": [stream],
                "checksum": [_checksum(lengths, ids)],
            }
        )
        offset += len(ids)


def _decode_blocks(
    frequencies: np.ndarray,
    shard_starts: dict[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for batch in arrays.slices(batches, "stream"):
        for block in batch.to_pylist():
            start = shard_starts[block["shard"]] + block["offset"]
            lengths = np.array(block["lengths"], np.int64)
            ids = coder.decode(block["checkpoint"], block["stream"], block["n_ids"])
            if _checksum(lengths, ids) != block["checksum"]:
                raise CorruptBlockError(
                    f"The block at id {start} does not match its checksum."
                )
            offsets = arrays.lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": arrays.pack_binary(offsets, ids),
                }
            )


def _checksum(lengths: np.ndarray, ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False), zlib.crc32(lengths.astype("<u4")))
