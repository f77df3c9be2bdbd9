"""Parse planning workbooks into typed program and queue rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.operators.filters import where_parsed
from weftworks.plans.looms.snapshots import FILE_PREFIX, site, snapshot_date
from weftworks.sources.files import OK
from weftworks.sources.workbooks import (
    Field,
    Sheet,
    WorkbookScan,
    as_day_first_time,
    as_number,
)

# Schemas of the two planning workbook sheets, mapping column names to their source headers.
PROGRAMS_SHEET = Sheet(
    "Programs",
    (
        Field("machine", "Станок"),
        Field("program", "Program"),
        Field("hours", "Время, ч", as_number),
        Field("cloth_cm", "Полотно, см", as_number),
        Field("length_cm", "Длина, см", as_number),
        Field("loom_width_cm", "Ширина станка", as_number),
        Field("lane_path", "Path definition"),
        Field("lane1_cm", "Длина см", as_number),
        Field("lane2_cm", "Длина см", as_number),
        Field("lane3_cm", "Длина см", as_number),
    ),
)
QUEUE_SHEET = Sheet(
    "Dashboard-1",
    (
        Field("machine", "Станок"),
        Field("queue_end", "Очередь окончание ткания", as_day_first_time),
    ),
)
SHEETS = {sheet.tab: sheet for sheet in (PROGRAMS_SHEET, QUEUE_SHEET)}


class PlanWorkbooks:
    """A set of planning workbooks, unpacked once. Errors are isolated per file."""

    def __init__(self, files: DataFrame, file_prefix: str = FILE_PREFIX):
        self._snapshot_date = snapshot_date(prefix=file_prefix)
        self._scan = WorkbookScan(files, [PROGRAMS_SHEET, QUEUE_SHEET])

    def check(self) -> DataFrame:
        """Return each file's validation ``status``, with per-sheet row counts for valid files.

        In addition to the generic workbook statuses, ``no_date`` flags a path with no valid date.
        """
        status = F.col("status")
        is_undated = (status == OK) & F.isnull("snapshot_date")
        row_counts = F.when(status == OK, F.col("row_counts"))
        return (
            self._scan.statuses()
            .withColumn("snapshot_date", self._snapshot_date)
            .withColumn("status", F.when(is_undated, "no_date").otherwise(status))
            .select(
                "file_path",
                site().alias("site"),
                "snapshot_date",
                status,
                row_counts[0].alias("program_rows"),
                row_counts[1].alias("queue_rows"),
                "error",
            )
        )

    def usable_files(self) -> DataFrame:
        """Return the ``file_path`` and ``site`` of every file with status ``ok``."""
        return self.check().where(F.col("status") == OK).select("file_path", "site")

    def quarantine(self) -> DataFrame:
        """Return invalid files with their status as ``reason``, and the ``error`` if unreadable."""
        status = F.col("status")
        return (
            self.check()
            .where(status != OK)
            .select("file_path", status.alias("reason"), "error")
        )

    def rows(self, sheet: Sheet) -> DataFrame:
        """Return the typed rows of ``sheet`` from all valid files."""
        dated_rows = self._scan.rows(sheet).withColumn(
            "snapshot_date", self._snapshot_date
        )
        return where_parsed(dated_rows, F.isnotnull("snapshot_date")).select(
            "file_path", "sheet_row", "snapshot_date", *sheet.columns
        )
