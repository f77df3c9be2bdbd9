"""Reads CSV files whose headers differ from file to file.

Spark's CSV source matches columns by position and cannot number records, so it is only used for
files that share a schema (``sinks.read_csv``).
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import is_integer_string, plain_number
from weftworks.sources.csv_records import (
    fields,
    has_unclosed_quote,
    parse_record_batches,
)
from weftworks.sources.files import OK, TextFiles

# Ordered from narrowest to widest; a column gets the widest type that any of its values requires.
_TYPES = ["empty", "integer", "decimal", "text"]


def scan_csv_files(
    files: TextFiles, headers: Mapping[str, str], required: Collection[str]
) -> DataFrame:
    """Return one row per record, with a string column per ``headers`` entry (name to header).

    ``record_no`` starts at 1 after the header. Empty lines are skipped and empty fields are null.
    ``status`` is ``ok``, or ``open_quote`` or ``wrong_field_count`` with the raw text in
    ``record``. An invalid file yields a single row numbered 0, with status ``empty_file``, or
    ``missing_column`` if the header of a ``required`` column is missing.
    """
    header = F.col("header")
    is_valid_file = F.isnull("problem")
    missing_headers = F.array_except(
        F.lit([headers[name] for name in required]), header
    )
    positions = F.transform(
        F.lit(list(headers.values())), lambda x: F.array_position(header, x)
    )
    batches = parse_record_batches(files).withColumns(
        {
            "width": F.size(header),
            "places": positions.cast("array<int>"),
            "problem": F.when(header.isNull(), "empty_file").when(
                F.size(missing_headers) > 0, "missing_column"
            ),
        }
    )
    selected = F.when(is_valid_file, F.col("records")).otherwise(
        F.array(F.get("records", 0))
    )
    records = _explode_records(batches, selected).where(
        (F.col("record_no") > 0) == is_valid_file
    )

    is_malformed = F.size("fields") != F.col("width")
    quote_error = F.when(has_unclosed_quote(F.col("record")), "open_quote")
    error = F.coalesce("problem", quote_error.when(is_malformed, "wrong_field_count"))
    return records.select(
        "file_path",
        "record_no",
        F.coalesce(error, F.lit(OK)).alias("status"),
        F.when(error.isNotNull(), F.col("record")).alias("record"),
        *(
            F.nullif(F.get("fields", F.col("places")[i] - 1), F.lit("")).alias(name)
            for i, name in enumerate(headers)
        ),
    )


def infer_column_types(files: TextFiles) -> DataFrame:
    """Infer the narrowest type that fits all well-formed records, per file and column."""
    field = F.col("field")
    is_data = F.col("record_no") > 0
    valid_fields = F.when(F.size("fields") == F.size("header"), F.col("fields"))
    cells = _explode_records(parse_record_batches(files), F.col("records")).select(
        "*", F.posexplode(valid_fields).alias("place", "field")
    )
    type_index = (
        F.when(~is_data | (field == ""), _TYPES.index("empty"))
        .when(is_integer_string(field), _TYPES.index("integer"))
        .when(plain_number(field).isNotNull(), _TYPES.index("decimal"))
        .otherwise(_TYPES.index("text"))
    )
    return cells.groupBy(
        "file_path",
        (F.col("place").cast("bigint") + 1).alias("position"),
        F.get("header", "place").alias("column_name"),
    ).agg(
        F.count_if(is_data).alias("record_count"),
        F.count_if(is_data & (field != "")).alias("filled_count"),
        F.get(F.lit(_TYPES), F.max(type_index)).alias("inferred_type"),
    )


def _explode_records(batches: DataFrame, records: Column) -> DataFrame:
    # With a non-outer explode, Spark would infer a filter that splits each text a second time.
    exploded = batches.select(
        "*", F.posexplode_outer(records).alias("in_batch", "record")
    )
    return exploded.withColumns(
        {
            "record_no": F.col("first_no") + F.col("in_batch"),
            "fields": fields(F.col("record")),
        }
    )
