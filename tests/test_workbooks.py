"""Tests for workbook ingestion, using synthetic valid and corrupt files."""

from datetime import date, datetime

import pytest

from tests.builders import ERROR_CELL, RawCell, build_workbook, write_folder
from tests.compare import assert_same_rows, collect_sorted_rows
from weftworks.plans.looms.ingest import PROGRAMS_SHEET, QUEUE_SHEET, PlanWorkbooks
from weftworks.plans.sales.ingest import EXPORT_SHEET
from weftworks.plans.sales.jobs import run_sales_ingest
from weftworks.sources.files import read_files
from weftworks.sources.xlsx import CORRUPT_FILE_ERRORS, Workbook

PROGRAM_HEADER = [field.header for field in PROGRAMS_SHEET.fields]
QUEUE_HEADER = [field.header for field in QUEUE_SHEET.fields]
DAY = date(2025, 5, 23)


def make_dated_path(site):
    return f"{site}/LoomAllocation202505230900_.xlsx"


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    # Columns are in reverse order, with an unknown column first and a duplicate column last.
    programs = [
        ["Note", *reversed(PROGRAM_HEADER), "Program"],
        ["x", 1, 2, "3", 400, 500, " 1e3 ", ERROR_CELL, "1,5", 12.5, " T01", "ignored"],
        ["only a note"],
        [],
        [None, "", ERROR_CELL],
        [*[None] * 9, "P"],
    ]
    queue = [
        QUEUE_HEADER,
        ["T01", 45800.375],
        ["T01", "23.5.2025 9:30"],
        [7, "45800"],
        [None, "?"],
    ]
    empty_sheets = {"Programs": [PROGRAM_HEADER], "Dashboard-1": [QUEUE_HEADER]}
    valid_workbook = build_workbook(
        {"Other": [], "Dashboard-1": queue, "Programs": programs}
    )
    files = {
        make_dated_path("good"): valid_workbook,
        make_dated_path("no rows +%20ж"): build_workbook(
            empty_sheets, shared_strings=False
        ),
        make_dated_path("cut"): valid_workbook[:-40],
        make_dated_path("flipped"): valid_workbook.replace(b"45800.375", b"45800.376"),
        make_dated_path("empty +%20ж"): b"",
        make_dated_path("one_sheet"): build_workbook(
            {"Programs": [PROGRAM_HEADER[1:]]}
        ),
        make_dated_path("two_lanes"): build_workbook(
            {**empty_sheets, "Programs": [PROGRAM_HEADER[:-1]]}
        ),
        make_dated_path("low_header"): build_workbook(
            {**empty_sheets, "Dashboard-1": [[], QUEUE_HEADER]}
        ),
        "undated/LoomAllocation_draft.xlsx": valid_workbook,
        "good/readme.txt": b"",
    }
    folder = write_folder(tmp_path_factory.mktemp("in"), files)
    return PlanWorkbooks(read_files(spark, folder, ".xlsx"))


def test_each_file_gets_first_matching_status(books):
    assert_same_rows(
        books.check().select("site", "status", "program_rows", "queue_rows"),
        [
            ("good", "ok", 2, 4),
            ("no rows +%20ж", "ok", 0, 0),
            ("cut", "unreadable", None, None),
            ("flipped", "unreadable", None, None),
            ("empty +%20ж", "unreadable", None, None),
            ("one_sheet", "missing_sheet", None, None),
            ("two_lanes", "missing_column", None, None),
            ("low_header", "missing_column", None, None),
            ("undated", "no_date", None, None),
        ],
    )


def test_program_columns_are_resolved_by_header(books):
    assert collect_sorted_rows(books.rows(PROGRAMS_SHEET)) == [
        (
            make_dated_path("good"),
            2,
            DAY,
            " T01",
            "12.5",
            None,
            None,
            1000.0,
            500.0,
            "400",
            1.0,
            2.0,
            3.0,
        ),
        (make_dated_path("good"), 6, DAY, None, "P", *[None] * 8),
    ]


def test_queue_end_is_parsed_from_serial_date_or_day_first_text(books):
    assert collect_sorted_rows(
        books.rows(QUEUE_SHEET), "sheet_row", "machine", "queue_end"
    ) == [
        (2, "T01", datetime(2025, 5, 23, 9)),
        (3, "T01", datetime(2025, 5, 23, 9, 30)),
        (4, "7", None),
        (5, None, None),
    ]


def test_sales_exports_are_read_by_position_from_first_sheet(spark, tmp_path):
    def build_export_row(values):
        row = ["other"] * 17
        for field, value in zip(EXPORT_SHEET.fields, values):
            row[ord(field.letter) - ord("A")] = value
        return row

    header = build_export_row(field.header for field in EXPORT_SHEET.fields)
    sheet = [
        ["Title"],
        [],
        [],
        header,
        build_export_row(
            [
                45292.5,
                " sku ",
                "ORA",
                7,
                "2X3",
                "1,5",
                "2",
                6.25,
                "1 000",
                ERROR_CELL,
                "-",
            ]
        ),
        build_export_row([None] * 11),
        build_export_row(["Итого", *[None] * 5, 2, *[None] * 4]),
    ]
    files = {
        "a/good.xlsx": build_workbook({"Lines": sheet, "More": [["x"]]}),
        "a/second_tab.xlsx": build_workbook({"More": [["x"]], "Lines": sheet}),
        "b/shifted.xlsx": build_workbook({"Lines": [[None, *row] for row in sheet]}),
        "b/text.xlsx": b"not a workbook",
    }
    lines_df = run_sales_ingest(
        spark, write_folder(tmp_path / "in", files), f"{tmp_path}/out"
    )

    expected_sale = ("2024-01-01 12:00:00", " sku ", "ORA", "7", "2X3")
    expected_sale += ("1,5", 2.0, "6.25", "1 000", None, "-")
    assert collect_sorted_rows(lines_df) == [
        ("a/good.xlsx", 5, *expected_sale),
        ("a/good.xlsx", 7, "Итого", *[None] * 5, 2.0, *[None] * 4),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("a/second_tab.xlsx", "missing_column", None),
        ("b/shifted.xlsx", "missing_column", None),
        ("b/text.xlsx", "unreadable", "BadZipFile('File is not a zip file')"),
    ]


def test_reads_rich_text_escaped_and_formula_cells():
    cells = [
        RawCell(
            't="inlineStr"><is><r><t>Wo</t></r><r><t>ol</t></r><rPh><t>hint</t></rPh></is>'
        ),
        "line_x000D_end _xD83E__xDDF6_ _x005F_x000D_",
        RawCell('t="str"><f>A1</f><v>Wool</v>'),
        RawCell("><f>1+1</f><v>2</v>"),
        RawCell('s="1">'),
    ]
    ((_, parsed_cells),) = Workbook(build_workbook({"S": [cells]})).rows("S")
    assert list(parsed_cells.values()) == [
        ("Wool", False),
        ("line\rend 🧶 _x000D_", False),
        ("Wool", False),
        ("2", True),
    ]


def test_single_byte_corruption_is_harmless_or_detected():
    original = build_workbook({"S": [["a", 1]]})
    for offset in range(len(original)):
        corrupted = (
            original[:offset]
            + bytes([original[offset] ^ 0xFF])
            + original[offset + 1 :]
        )
        try:
            rows = list(Workbook(corrupted).rows("S"))
        except CORRUPT_FILE_ERRORS:
            continue
        assert rows == [(1, {1: ("a", False), 2: ("1", True)})]
