"""Splits comma-separated text into numbered records and fields, with built-in functions.

A quoted field can hold line breaks, so a block of lines from a large file may begin in the middle
of a record. Each block therefore reports how it would end in either case. A window over those two
flags settles which is true, and the rest of an unfinished record moves to the block that began it.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weftworks.runtime import (
    materialize,
    measured,
    repartition_small_scan,
    get_task_count,
)
from weftworks.sources.files import TextFiles

# Possessive quantifiers keep matching linear and free of recursion, however long a field is.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_ALL_QUOTES_CLOSED = rf'\A(?:(?:{_QUOTED}|(?!"))[^,\n]*+[,\n]?+)*+\z'
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'
_FIRST_RECORD = rf"\A(?:{_CLOSED_FIELD},)*+{_CLOSED_FIELD}\n"

# A quote that stays open for more than this beyond its block is taken to be a stray one.
QUOTED_FIELD_BYTES = 16 * 2**20

_BLOCK_KEYS = ["file_path", "block"]


def parse_record_batches(files: TextFiles) -> DataFrame:
    """Arrays of consecutive ``records``, with the fields of their file's ``header``.

    ``first_no`` is the number of a batch's first record; the header is record 0. Empty lines are
    no records. A file without records has one empty batch and a null header.
    """
    batches = _split_records(repartition_small_scan(files.whole)).withColumns(
        {"first_no": F.lit(0).cast("bigint"), "header": F.get("records", 0)}
    )
    if not files.blocks.isEmpty():
        batches = batches.unionByName(
            _add_record_numbers_and_header(
                _split_records(_align_blocks_to_records(files.blocks))
            )
        )
    return batches.withColumn("header", fields(F.col("header")))


def fields(record: Column) -> Column:
    """The array of a record's fields, without their quoting."""
    quoted = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(quoted, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    """Whether a field of the record starts with a quote that never closes."""
    return record.contains('"') & ~record.rlike(_ALL_QUOTES_CLOSED)


def _unquote(field: Column) -> Column:
    inside = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inside, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def _split_records(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "records", F.regexp_extract_all("text", F.lit(_RECORD), 1)
    ).drop("text")


def _align_blocks_to_records(blocks: DataFrame) -> DataFrame:
    """Recut blocks so that none ends inside a record, and number the results from 0."""
    tasks = get_task_count(blocks.sparkSession)
    blocks = materialize(blocks.repartition(tasks, *_BLOCK_KEYS))
    text, carried = F.col("text"), F.col("carried")
    pieces = F.array(
        F.struct(
            F.col("joined").alias("to"),
            F.substr(text, F.lit(1), carried).alias("piece"),
        ),
        F.struct(
            (F.col("joined") + 1).alias("to"),
            F.substr(text, carried + 1).alias("piece"),
        ),
    )
    in_order = F.sort_array(F.collect_list(F.struct("block", "piece")))["piece"]
    return (
        blocks.join(measured(_compute_block_carryover(blocks)), _BLOCK_KEYS)
        .select(*_BLOCK_KEYS, F.inline(pieces))
        .where(F.col("to") >= 0)
        .repartition(tasks, "file_path", "to")
        .groupBy("file_path", F.col("to").alias("block"))
        .agg(F.array_join(in_order, "").alias("text"))
    )


def _compute_block_carryover(blocks: DataFrame) -> DataFrame:
    """How many characters of each block are ``carried`` back, and to which ``joined`` block."""
    as_if_open = F.concat(F.lit('"'), "text")
    length = F.length("text")
    rest_of_record = F.length(F.regexp_extract(as_if_open, _FIRST_RECORD, 0)) - 1
    facts = blocks.select(
        *_BLOCK_KEYS,
        length.alias("length"),
        F.octet_length("text").alias("bytes"),
        F.when(rest_of_record >= 0, rest_of_record).alias("rest_of_record"),
        as_if_open.rlike(rf"\A{_QUOTED}").alias("closes_a_quote"),
        (~F.col("text").rlike(_ALL_QUOTES_CLOSED)).alias("if_begun_closed"),
        (~as_if_open.rlike(_ALL_QUOTES_CLOSED)).alias("if_begun_open"),
    )
    begins_open = F.col("begins_open")
    begins_a_record = ~begins_open | F.isnotnull("rest_of_record")
    earlier = _file_block_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        _flag_unclosed_quotes(facts)
        .withColumn(
            "begins_open", F.lag("ends_open", default=False).over(_file_block_window())
        )
        .select(
            *_BLOCK_KEYS,
            (begins_open.cast("int") * F.coalesce("rest_of_record", "length")).alias(
                "carried"
            ),
            (F.count_if(begins_a_record).over(earlier) - 1).alias("joined"),
        )
    )


def _flag_unclosed_quotes(facts: DataFrame) -> DataFrame:
    """Add whether each block ``ends_open``: inside a quoted field that a later block closes."""
    backwards = Window.partitionBy("file_path").orderBy(F.desc("block"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    closing_from = F.min(
        F.when(F.col("closes_a_quote"), F.col("end") - F.col("bytes"))
    ).over(later)
    will_close = F.coalesce(
        closing_from - F.col("end") <= QUOTED_FIELD_BYTES, F.lit(False)
    )
    cases = ("if_begun_closed", "if_begun_open")

    # A block whose end depends on its start either keeps or flips the state. Any other block
    # decides the state alone, as if the flips before it had not happened.
    flip = F.col("if_begun_closed")
    flips = F.col("flips")
    overruled = F.when(flip == F.col("if_begun_open"), flips - flip).otherwise(0)
    return (
        facts.withColumn("end", F.sum("bytes").over(_file_block_window()))
        .withColumns({case: (F.col(case) & will_close).cast("int") for case in cases})
        .withColumn("flips", F.sum(flip).over(_file_block_window()))
        .withColumn(
            "ends_open", (flips - F.max(overruled).over(_file_block_window())) % 2 == 1
        )
    )


def _add_record_numbers_and_header(blocks: DataFrame) -> DataFrame:
    """Give blocks of records their ``first_no`` and their file's ``header``."""
    blocks = materialize(blocks)
    in_order = _file_block_window()
    count = F.size("records")
    whole_file = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes = blocks.select(
        *_BLOCK_KEYS, count.alias("count"), F.get("records", 0).alias("first")
    )
    starts = sizes.select(
        *_BLOCK_KEYS,
        (F.sum("count").over(in_order) - F.col("count")).alias("first_no"),
        F.first("first", ignorenulls=True).over(whole_file).alias("header"),
    )
    is_needed = (count > 0) | (F.isnull("header") & (F.col("block") == 0))
    return blocks.join(measured(starts), _BLOCK_KEYS).where(is_needed).drop("block")


def _file_block_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("block")
