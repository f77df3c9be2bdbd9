"""Helpers for building small tables, workbooks and directories in tests."""

import io
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weftworks.sources.tables import SCHEMAS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell, from its attributes up to but excluding the closing tag."""


ERROR_CELL = RawCell('t="e"><v>#N/A</v>')


def create_df(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(spark, name: str, rows):
    """Create the named input table from dicts, assigning sequential row IDs."""
    return create_df(
        spark, SCHEMAS[name], [{"row_id": i, **row} for i, row in enumerate(rows)]
    )


def read_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_folder(target_dir: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        path = target_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(target_dir)


def unpack_table(data_dir: str, name: str, target_dir: Path) -> str:
    """Extract the files stored in a table to a directory and return its path."""
    files = {row["file_path"]: row["content"] for row in read_rows(data_dir, name)}
    return write_folder(target_dir, files)


def build_workbook(sheets: dict[str, list[list]], shared_strings: bool = True) -> bytes:
    """Build an ``.xlsx`` file, omitting None cells. Sheet files are numbered in reverse tab order."""
    string_ids = {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        return f'<c r="{address}" t="s"><v>{string_ids.setdefault(text, len(string_ids))}</v></c>'

    def render_row(number: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(65 + i)}{number}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    members = {}
    sheets_xml = ""
    relationships = {"text": ("sharedStrings", "/xl/sharedStrings.xml")}
    for i, (name, rows) in enumerate(sheets.items()):
        member = f"worksheets/sheet{len(sheets) - i}.xml"
        rows_xml = "".join(
            render_row(number, values)
            for number, values in enumerate(rows, 1)
            if values
        )
        members[f"xl/{member}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="tab{i}"/>'
        relationships[f"tab{i}"] = ("worksheet", member)
    strings_xml = "".join(f"<si>{text}</si>" for text in string_ids)
    members |= {
        "_rels/.rels": _build_relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>",
    }

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_relationships_xml(relationships: dict[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'
