"""Reads one sheet from workbooks whose schema is not known in advance."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weftworks.sources.files import IngestResult
from weftworks.sources.workbooks import Field, Sheet, WorkbookScan
from weftworks.sources.xlsx import CORRUPT_FILE_ERRORS, Workbook

LINEAGE_COLUMNS = ("file_path", "sheet_row")

_MAX_COLUMNS = 16_384
_HEADER_SCHEMA = pa.schema(
    {"header": pa.string(), "repeat": pa.int32(), "place": pa.int64()}
)


def read_workbooks_with_merged_schema(
    files: DataFrame, tab: str | int = 0, header_row: int = 1
) -> IngestResult:
    """Read rows with ``LINEAGE_COLUMNS`` and a string column for every header found in any file.

    Columns missing from a file are null. Duplicate names get a numeric suffix, as in ``Note_2``.
    """
    headers = (
        files.select("content")
        .mapInArrow(
            partial(_extract_headers, tab, header_row),
            from_arrow_schema(_HEADER_SCHEMA),
        )
        .groupBy("header", "repeat")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "header")
        .take(_MAX_COLUMNS + 1)
    )
    if not 0 < len(headers) <= _MAX_COLUMNS:
        raise ValueError(
            f"Row {header_row} of sheet {tab!r} has no usable set of headers."
        )

    used_names, fields = set(LINEAGE_COLUMNS), []
    for header, *_ in headers:
        name = header.replace(".", "_").replace("`", "_")
        suffix = 1
        while (
            unique_name := name if suffix == 1 else f"{name}_{suffix}"
        ).lower() in used_names:
            suffix += 1
        used_names.add(unique_name.lower())
        fields.append(Field(unique_name, header, required=False))
    sheet = Sheet(tab, tuple(fields), header_row)
    return WorkbookScan(files, [sheet]).intake(sheet)


def _extract_headers(
    tab: str | int, header_row: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for content in batch["content"]:
            header_counts = Counter()
            for position, header in _read_header_cells(
                content.as_py(), tab, header_row
            ):
                header_counts[header] += 1
                records.append(
                    {
                        "header": header,
                        "repeat": header_counts[header],
                        "place": position,
                    }
                )
        yield pa.RecordBatch.from_pylist(records, _HEADER_SCHEMA)


def _read_header_cells(
    content: bytes, tab: str | int, header_row: int
) -> list[tuple[int, str]]:
    """Return the header row as sorted (position, text) pairs.

    An unreadable file returns an empty list and is reported later by the row scan.
    """
    with suppress(*CORRUPT_FILE_ERRORS):
        workbook = Workbook(content)
        for row_no, cells in workbook.rows(workbook.tabs[tab]):
            if row_no == header_row:
                return sorted((position, text) for position, (text, _) in cells.items())
    return []
