"""Parse workbooks in parallel into typed rows, using the given sheet layouts.

A workbook is a single compressed archive with at most 1,048,576 rows per sheet, so files are the
unit of parallelism. Python tasks only extract the requested cells; Spark parses numbers and dates.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weftworks.functions.dates import day_first_time, serial_time
from weftworks.functions.numbers import plain_number
from weftworks.runtime import materialize, repartition_small_scan
from weftworks.sources.files import OK, IngestResult
from weftworks.sources.xlsx import CORRUPT_FILE_ERRORS, Cell, Workbook, column_number

_BATCH_ROWS = 10_000
_EMPTY_CELL = (None, False)

_CELLS = pa.struct(
    [("texts", pa.list_(pa.string())), ("is_number", pa.list_(pa.bool_()))]
)


def as_number(text: Column, is_number: Column) -> Column:
    """Parse a numeric or text cell as a plain number."""
    return plain_number(text)


def as_day_first_time(text: Column, is_number: Column) -> Column:
    """Parse a numeric cell as an Excel serial date, or a text cell as a day-first timestamp."""
    return F.when(is_number, serial_time(plain_number(text))).otherwise(
        day_first_time(text)
    )


def as_time_text(text: Column, is_number: Column) -> Column:
    """Format an Excel serial date as ``yyyy-MM-dd HH:mm:ss``, leaving text cells unchanged."""
    return F.when(is_number, serial_time(plain_number(text)).cast("string")).otherwise(
        text
    )


@dataclass(frozen=True)
class Field:
    """A column to extract. Values are strings unless ``reader`` converts them.

    If ``letter`` is set, the header must be in that column. Otherwise it may be in any column, and
    fields with the same header match its occurrences from left to right. A field that is not
    ``required`` is null in files where it is missing.
    """

    name: str
    header: str
    reader: Callable[[Column, Column], Column] | None = None
    letter: str | None = None
    required: bool = True


@dataclass(frozen=True)
class Sheet:
    """A sheet to extract, identified by name or zero-based tab index."""

    tab: str | int
    fields: tuple[Field, ...]
    header_row: int = 1

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


class WorkbookScan:
    """A materialized, typed scan of each file's given sheets. A corrupt file affects no others."""

    def __init__(self, files: DataFrame, sheets: Sequence[Sheet]):
        self._names = {sheet: f"sheet_{i}" for i, sheet in enumerate(sheets)}
        # The scan has one status row per file, plus one row of cells per sheet data row.
        schema = pa.schema(
            {
                "file_path": pa.string(),
                "status": pa.string(),
                "error": pa.string(),
                "row_counts": pa.list_(pa.int64()),
                "sheet_row": pa.int64(),
                **dict.fromkeys(self._names.values(), _CELLS),
            }
        )
        layouts = [
            replace(
                sheet,
                fields=tuple(replace(field, reader=None) for field in sheet.fields),
            )
            for sheet in sheets
        ]
        raw_df = repartition_small_scan(
            files.select("file_path", "content")
        ).mapInArrow(
            lambda batches: _parse_workbooks(batches, layouts, schema),
            from_arrow_schema(schema),
        )
        typed_cols = {
            name: _parse_cells(F.col(name), sheet)
            for sheet, name in self._names.items()
        }
        self._scan = materialize(raw_df.withColumns(typed_cols))

    def statuses(self) -> DataFrame:
        """Return each file's ``status`` and, for ``ok`` files, the ``row_counts`` per sheet.

        Failure statuses are ``missing_sheet``, ``missing_column`` and ``unreadable``. Unreadable
        files also have an ``error``.
        """
        files = self._scan.where(F.isnotnull("status"))
        return files.select("file_path", "status", "error", "row_counts")

    def intake(self, sheet: Sheet) -> IngestResult:
        """Return a sheet's :meth:`rows`, quarantining files whose status is not ``ok``."""
        invalid_files = self.statuses().where(F.col("status") != OK).drop("row_counts")
        return IngestResult(
            self.rows(sheet), invalid_files.withColumnRenamed("status", "reason")
        )

    def rows(self, sheet: Sheet) -> DataFrame:
        """Return the typed, non-blank rows below a sheet's header from all ``ok`` files."""
        name = self._names[sheet]
        return self._scan.where(f"{name}.is_row").select(
            "file_path", "sheet_row", f"{name}.row.*"
        )


def _parse_cells(cells: Column, sheet: Sheet) -> Column:
    texts = cells["texts"]
    is_number = cells["is_number"]
    values = (
        (field.reader(texts[i], is_number[i]) if field.reader else texts[i]).alias(
            field.name
        )
        for i, field in enumerate(sheet.fields)
    )
    return F.struct(cells.isNotNull().alias("is_row"), F.struct(*values).alias("row"))


def _parse_workbooks(
    batches: Iterable[pa.RecordBatch], sheets: Sequence[Sheet], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for path, content in zip(batch["file_path"], batch["content"])
        for row in _parse_workbook(path.as_py(), content.as_py(), sheets)
    )
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _parse_workbook(
    path: str, content: bytes, sheets: Sequence[Sheet]
) -> Iterator[tuple]:
    try:
        workbook = Workbook(content)
        sheet_data = [
            _extract_data_rows(workbook.rows(workbook.tabs[s.tab]), s)
            for s in sheets
            if s.tab in workbook.tabs
        ]
    except CORRUPT_FILE_ERRORS as exc:
        status, error = "unreadable", ascii(exc)
    else:
        error = None
        if len(sheet_data) < len(sheets):
            status = "missing_sheet"
        else:
            status = "missing_column" if None in sheet_data else OK

    null_cells = [None] * len(sheets)
    if status != OK:
        yield path, status, error, None, None, *null_cells
        return
    yield path, OK, None, [len(rows) for rows in sheet_data], None, *null_cells
    for i, rows in enumerate(sheet_data):
        leading_nulls = null_cells[:i]
        trailing_nulls = null_cells[i + 1 :]
        for row_no, cells in rows:
            yield path, None, None, None, row_no, *leading_nulls, cells, *trailing_nulls


def _extract_data_rows(
    rows: Iterable[tuple[int, dict[int, Cell]]], sheet: Sheet
) -> list[tuple] | None:
    """Extract the requested cells, skipping rows where they are all empty.

    Return None if a required field is missing from the header.
    """
    columns, data = None, []
    for row_no, cells in rows:
        if row_no == sheet.header_row:
            columns = _find_column_indices(sheet.fields, cells)
        elif columns and not cells.keys().isdisjoint(columns):
            texts, is_number = zip(
                *[cells.get(column, _EMPTY_CELL) for column in columns]
            )
            data.append((row_no, (texts, is_number)))
    return data if columns else None


def _find_column_indices(
    fields: Sequence[Field], header: dict[int, Cell]
) -> list[int] | None:
    columns = []
    for field in fields:
        candidates = {
            column for column, (text, _) in header.items() if text == field.header
        }
        candidates -= set(columns)
        if field.letter:
            candidates &= {column_number(field.letter)}
        if field.required and not candidates:
            return None
        columns.append(min(candidates, default=0))
    return columns
