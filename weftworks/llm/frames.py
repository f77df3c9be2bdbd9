"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.runtime import measured, create_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's bitmaps have 32,768 bits each, so the filter takes 1 MB regardless of the number of IDs.
_BITMAPS, _BITMAP_BITS = 256, 32_768


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a join key of ID and text hash that tolerates duplicate and null IDs.

    Null struct fields compare equal in joins, so joining on this key drops no documents. The fields
    are nullable to match the stored schema; otherwise a join would cast the key and shuffle again.
    """
    return F.struct(doc_id(), F.xxhash64(text_or_empty())).cast(
        "struct<doc_id bigint, digest bigint>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents against a single-column DataFrame of :func:`document_key` values."""
    key_name = unique_column_name(documents, "unwanted")
    return documents.join(
        excluded_keys.toDF(key_name), document_key() == F.col(key_name), "left_anti"
    )


def prefilter_by_doc_id(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` may be in ``target_ids``, without shuffling any text.

    The IDs are hashed into a fixed-size bitmap. There are no false negatives, but the false
    positive rate grows as the bitmap fills.
    """
    bitmap_name = unique_column_name(documents, "bitmap")
    id_hash = F.xxhash64(doc_id())
    bucket = F.pmod(F.shiftright(id_hash, 32), _BITMAPS)
    bit = F.pmod(id_hash, _BITMAP_BITS)
    bitmaps = target_ids.groupBy(bucket.alias("number")).agg(
        F.bitmap_construct_agg(bit).alias("bits")
    )
    bitmaps = measured(bitmaps).select(F.struct("*").alias(bitmap_name))
    bitmap_col = F.col(bitmap_name)
    byte = F.conv(
        F.hex(F.substring(bitmap_col["bits"], F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = (bucket == bitmap_col["number"]) & (F.bit_get(byte, bit % 8) == 1)
    return documents.join(F.broadcast(bitmaps), is_set, "left_semi")


def map_text_batches(
    batch_fn: Callable[[Iterator[pa.Array]], Iterator[np.ndarray]],
    result_type: str,
    slice_bytes: int = arrays.SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to slices of :func:`text_or_empty` as an Arrow UDF.

    ``batch_fn`` receives no other columns and must produce one value per text.
    """

    def apply_batch_fn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        slices = (
            batch["text"]
            for batch in arrays.slices(record_batches, "text", slice_bytes)
        )
        yield from map(pa.array, batch_fn(slices))

    return F.arrow_udf(apply_batch_fn, result_type)(text_or_empty())


def checkpoint_to_disk(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch directory, clean up its shuffle files and read it back.

    A job with several wide transformations then needs shuffle space for only one at a time, and
    losing an executor does not force completed steps to be recomputed.
    """
    spark = df.sparkSession
    path = f"{directory or create_scratch_dir(spark)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
