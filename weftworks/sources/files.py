"""Read directories of input files, identifying each file by its relative ``file_path``.

Large numbers of small files are cheaper to store packed together, so a location ending in
``.parquet`` is read as a table with one row per file: ``file_path`` and ``content``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.sources.filesystem import HadoopPath, list_input_files

OK = "ok"

WHOLE_FILE_BYTES = 4 * 2**20
BLOCK_LINES = 5000


@dataclass(frozen=True)
class IngestResult:
    """Successfully ingested rows, plus quarantined input with a ``reason`` column."""

    rows: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class TextFiles:
    """File ``text``, read ``whole`` for small files and in line-aligned ``blocks`` for large ones.

    The ``block`` column orders the blocks within a file.
    """

    whole: DataFrame
    blocks: DataFrame


def read_files(spark: SparkSession, location: str, extension: str) -> DataFrame:
    """Recursively read the binary ``content`` and ``length`` of files with the given extension."""
    if _is_parquet_path(location):
        files = spark.read.parquet(location)
        return files.select(
            "file_path", "content", F.octet_length("content").alias("length")
        )

    scan = _scan(spark, location, extension, "binaryFile").select(
        "path", "content", "length"
    )
    files = scan.unionByName(_find_empty_files(scan, extension))
    return files.select(
        _relative_file_path(spark, location, F.col("path")), "content", "length"
    )


def read_text_files(
    spark: SparkSession,
    location: str,
    extension: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> TextFiles:
    """Read UTF-8 files of any size. Large files in a directory are split across tasks."""
    files = read_files(spark, location, extension)
    is_small = F.col("length") <= whole_file_bytes
    # Match Spark's text source: strip the byte order mark and treat the last line as terminated.
    text = F.concat(
        F.ltrim(F.col("content").cast("string"), F.lit("\N{BOM}")), F.lit("\n")
    )
    small_files = files.where(is_small).select("file_path", text.alias("text"))
    if _is_parquet_path(location):
        block_texts = F.regexp_extract_all(
            text, F.lit(rf"(?:[^\n]*+\n?+){{1,{block_lines}}}+"), 0
        )
        blocks = F.posexplode(block_texts).alias("block", "text")
        return TextFiles(
            small_files, files.where(~is_small).select("file_path", blocks)
        )

    # Within a split, the generated IDs follow line order, even when a task is retried.
    line_no = F.col("line_no")
    split_offset = F.col("_metadata.file_block_start")
    sorted_lines = F.sort_array(F.collect_list(F.struct(line_no, "value")))["value"]
    blocks = (
        _scan(spark, location, extension, "text", lineSep="\n")
        .where(F.col("_metadata.file_size") > whole_file_bytes)
        .withColumn("line_no", F.monotonically_increasing_id())
        .groupBy(
            F.col("_metadata.file_path").alias("url"),
            F.struct(split_offset, F.floor(line_no / block_lines).alias("piece")).alias(
                "block"
            ),
        )
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text"))
        .select(
            _relative_file_path(spark, location, _decode_url("url")), "block", "text"
        )
    )
    return TextFiles(small_files, blocks)


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _scan(
    spark: SparkSession,
    directory: str,
    extension: str,
    file_format: str,
    **extra_options: str,
) -> DataFrame:
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{extension}",
        **extra_options,
    }
    return spark.read.load(directory, file_format, **options)


def _relative_file_path(spark: SparkSession, base_path: str, path: Column) -> Column:
    root = HadoopPath(spark, base_path).qualified()
    # The base path may point to a single file.
    single_file_name = F.when(path == root, F.substring_index(path, "/", -1))
    return single_file_name.otherwise(
        F.substr(path, F.lit(len(root.rstrip("/")) + 2))
    ).alias("file_path")


def _decode_url(url_col: str) -> Column:
    path = F.url_decode(F.replace(url_col, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, r"^(\w+):///", "$1:/")


def _find_empty_files(scan: DataFrame, extension: str) -> DataFrame:
    """Find zero-byte files so they can be reported. Spark lists them but returns no rows."""
    urls = list_input_files(scan)
    unread_files = urls.select(_decode_url("url").alias("path")).join(
        scan, "path", "left_anti"
    )
    empty_files = unread_files.where(F.col("path").endswith(extension))
    return empty_files.withColumns({"content": F.lit(b""), "length": F.lit(0)})
