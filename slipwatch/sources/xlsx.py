"""Extracts the raw cell text of one sheet from .xlsx bytes, inside a Spark task.

Type conversion and validation are left to Spark. The format limits a sheet to about a million rows,
which bounds a task's memory use.
"""

import io
import lzma
import posixpath
import string
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

UNREADABLE_FILE = "unreadable_file"
MISSING_SHEET = "missing_sheet"

RECORD_FIELDS = pa.schema(
    {
        "failure": pa.string(),
        "sheet_index": pa.int64(),
        "date1904": pa.bool_(),
        "row_pos": pa.int64(),
        "texts": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
    }
)

_RECORDS_PER_BATCH = 10_000
_CHUNK_BYTES = 16_384
_BLANK_CELL = (None, False)

# Exceptions that the ZIP and XML readers raise on corrupt input.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def scan_batches(
    batches: Iterable[pa.RecordBatch], sheet: int | str, headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Explode each file's ``content`` into sheet records, repeating its other columns."""
    for batch in batches:
        file_indices, records = [], []
        for index, content in enumerate(batch["content"]):
            file_records = read_sheet_records(content.as_py(), sheet, headers)
            file_indices += [index] * len(file_records)
            records += file_records
            if len(records) >= _RECORDS_PER_BATCH or index == len(batch) - 1:
                result = batch.drop_columns(["content"]).take(file_indices)
                for field, values in zip(RECORD_FIELDS, zip(*records)):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result
                file_indices, records = [], []


def read_sheet_records(
    content: bytes | None, sheet: int | str, headers: Sequence[str]
) -> list[tuple]:
    """Return a header record at ``row_pos`` 0, followed by one record per non-blank data row.

    Each record holds the cells under ``headers``. A file that fails returns only the header
    record, with the failure reason.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            sheets, date1904, shared_strings = _open_workbook(archive)
            for index, (name, part) in enumerate(sheets):
                if sheet in (index, name):
                    rows = _select_header_columns(
                        _iter_sheet_rows(archive, part, shared_strings), headers
                    )
                    return [(None, index, date1904, *row) for row in rows]
            failure = MISSING_SHEET
    except _CORRUPT_FILE_ERRORS:
        failure = UNREADABLE_FILE
    return [(failure, None, None, 0, None, None)]


def _open_workbook(
    archive: zipfile.ZipFile,
) -> tuple[list[tuple[str, str]], bool, list[str]]:
    """Return each sheet's name and archive path in order, the 1904 date flag and shared strings."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    rels = _read_relationships(archive, workbook_part)
    sheets = []
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        sheets.append(
            (attributes["name"], archive.getinfo(rels[attributes["id"]][1]).filename)
        )
    if not sheets or archive.testzip():
        raise ValueError("not a whole workbook")
    date1904 = any(
        node.get("date1904") in ("1", "true")
        for node in workbook.iterfind("{*}workbookPr")
    )
    strings_part = dict(rels.values()).get("sharedStrings")
    items = _iter_children(archive, strings_part, "*") if strings_part else ()
    return sheets, date1904, [_parse_rich_text(item) for item in items]


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its type and target path in the archive."""
    directory, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            rel.attrib["Type"].rpartition("/")[2],
            posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of an element in ``part``, keeping one XML chunk in memory at a time.

    Removing completed children as the tree is built avoids the per-cell events of ``iterparse``.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as member:
        while chunk := member.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _parse_rich_text(item: Element) -> str:
    """Concatenate the text runs of a shared or inline string, excluding phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    runs = (item, *item.findall(f"{namespace}r"))
    return "".join([run.findtext(f"{namespace}t", "") for run in runs])


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple]:
    """Yield each row's number and non-blank cells as ``{column letters: (text, is_number)}``."""
    row_no = 0
    for row in _iter_children(archive, part, "*/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        column = ""
        cells = {}
        if not 0 < row_no < 2**31:
            raise ValueError("impossible row number")
        value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("v", "is")
        )
        for cell in row:
            cell_ref = cell.get("r")
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            column = (
                cell_ref.rstrip(string.digits)
                if cell_ref
                else _next_column_letters(column)
            )
            if cell_type == "inlineStr":
                text = "".join(map(_parse_rich_text, cell.findall(inline_tag)))
            elif cell_type == "s" and text:
                text = shared_strings[int(text)]
            if text:
                cells[column] = (text, cell_type == "n")
        yield row_no, cells


def _next_column_letters(letters: str) -> str:
    if letters.endswith("Z"):
        return _next_column_letters(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1) if letters else "A"


def _select_header_columns(
    rows: Iterable[tuple], headers: Sequence[str]
) -> list[tuple]:
    """Select the leftmost column for each header in row 1. The header row is always returned."""
    columns = [None] * len(headers)
    projected_rows = {0: [_BLANK_CELL] * len(headers)}
    for row_no, cells in rows:
        if row_no == 1:
            column_by_header = {
                text: column for column, (text, _) in reversed(cells.items())
            }
            columns = [column_by_header.get(header) for header in headers]
        if cells:
            projected_rows[row_no - 1] = [
                cells.get(column, _BLANK_CELL) for column in columns
            ]
    return [(row_pos, *zip(*cells)) for row_pos, cells in projected_rows.items()]
