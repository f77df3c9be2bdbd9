"""Ingests sales export workbooks as raw sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.sources.files import IngestResult
from weftworks.sources.workbooks import (
    Field,
    Sheet,
    WorkbookScan,
    as_number,
    as_time_text,
)

# Layout of the export's first sheet: three title rows followed by the header row.
EXPORT_SHEET = Sheet(
    tab=0,
    header_row=4,
    fields=(
        Field("period_raw", "Период", as_time_text, letter="A"),
        Field("sku", "Номенклатура", letter="B"),
        Field("collection", "Коллекция", letter="D"),
        Field("design", "Дизайн", letter="F"),
        Field("size", "Размер", letter="G"),
        Field("metres_raw", "Количество метров", letter="H"),
        Field("pieces", "Количество штук", as_number, letter="I"),
        Field("area_raw", "Количество, м2", letter="J"),
        Field("amount_raw", "Сумма", letter="L"),
        Field("cost_raw", "Себестоимость", letter="P"),
        Field("amount_usd_raw", "Сумма, USD", letter="Q"),
    ),
)


def ingest_sales(files: DataFrame) -> IngestResult:
    """Read sales lines from all export workbooks, keyed by ``file_path`` and ``sheet_row``."""
    return WorkbookScan(files, [EXPORT_SHEET]).intake(EXPORT_SHEET)


def with_row_id(lines: DataFrame) -> DataFrame:
    """Add the ``row_id`` column that downstream steps use to order ingested lines."""
    return lines.withColumn("row_id", F.struct("file_path", "sheet_row"))
