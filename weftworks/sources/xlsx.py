"""Extract the cells of one ``.xlsx`` file inside a task. Type conversion is left to Spark."""

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree

# A cell's raw text and whether the cell is numeric.
Cell = tuple[str, bool]

# Exceptions raised when reading a truncated, encrypted or otherwise corrupt file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_CHUNK_BYTES = 16_384
_MAX_ROW_NUMBER = 2**31
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def column_number(letters: str) -> int:
    """Convert column letters to a one-based index: ``A`` is 1, ``Z`` is 26 and ``AA`` is 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """An open workbook. ``sheets`` maps sheet names, in tab order, to archive members.

    ``tabs`` maps both sheet names and zero-based tab indices to sheet names.
    """

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        if (member := self._archive.testzip()) is not None:
            raise zipfile.BadZipFile(f"{member} is damaged")

        workbook_path = dict(self._links("").values())["officeDocument"]
        relationships = self._links(workbook_path)
        self.sheets = {}
        for sheet in ElementTree.fromstring(self._archive.read(workbook_path)).iterfind(
            ".//{*}sheet"
        ):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets[attributes["name"]] = relationships[attributes["id"]][1]
        self.tabs = dict(enumerate(self.sheets)) | {name: name for name in self.sheets}

        strings_path = dict(relationships.values()).get("sharedStrings")
        self._strings = (
            [_extract_text(item) for item in self._children(strings_path, "*")]
            if strings_path
            else []
        )

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its non-empty cells, keyed by column number."""
        row_no = 0
        cached_column_number = cache(column_number)
        for row in self._children(self.sheets[sheet_name], "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no <= _MAX_ROW_NUMBER:
                raise ValueError(f"No sheet has a row {row_no}")
            cells, column = {}, 0
            for cell in row:
                address = cell.get("r")
                column = (
                    cached_column_number(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                cell_type = cell.get("t", "n")
                if text := self._value(cell, cell_type):
                    cells[column] = (text, cell_type == "n")
            yield row_no, cells

    def _value(self, cell: ElementTree.Element, cell_type: str) -> str | None:
        for child in cell:
            if child.tag.endswith("}v") and child.text and cell_type != "e":
                return (
                    self._strings[int(child.text)] if cell_type == "s" else child.text
                )
            if child.tag.endswith("}is"):
                return _extract_text(child)
        return None

    def _children(self, member: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Stream the XML children of ``parent_path``, keeping only a few in memory at a time."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(member) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    # The last child may still be incomplete.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")

    def _links(self, member: str) -> dict[str, tuple[str, str]]:
        """Return an archive member's relationships as (type, target path) pairs, keyed by ID."""
        directory, name = posixpath.split(member)
        rels_xml = self._archive.read(
            posixpath.join(directory, "_rels", f"{name}.rels")
        )
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in ElementTree.fromstring(rels_xml)
        }


def _extract_text(element: ElementTree.Element) -> str:
    """Return a string element's plain text, joining rich text runs and skipping phonetic hints."""
    text = ""
    for child in element:
        if child.tag.endswith("}r"):
            text += _extract_text(child)
        elif child.tag.endswith("}t") and child.text:
            text += _unescape(child.text) if "_x" in child.text else child.text
    return text


def _unescape(text: str) -> str:
    """Decode UTF-16 escapes such as ``_x000D_``, used for characters that XML cannot represent."""
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
