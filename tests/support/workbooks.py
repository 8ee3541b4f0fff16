"""Test helpers that write and parse .xlsx files independently of the code under test."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

from slipwatch.schema import FIELDS

HEADERS = ["OEB01", "OEB03", "OEB15", "OEB16", "OEA02", "OEA14", "TC_SFA104"]

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_EXCEL_EPOCHS = {False: datetime(1899, 12, 30), True: datetime(1904, 1, 1)}


def sheet(lines, headers=HEADERS):
    """Return a header row followed by one row per line. Unknown columns get a placeholder value."""
    field_by_header = dict(zip(HEADERS, FIELDS))
    return [
        headers,
        *(
            [row.get(field_by_header.get(name), "x") for name in headers]
            for row in lines
        ),
    ]


def make_workbook(sheets, date1904=False, shared=True):
    """Build a workbook as bytes. ``sheets`` maps each name to rows of cells or raw row XML.

    Worksheet files are numbered in reverse sheet order, so readers must resolve the relationships.
    """
    shared_strings = [] if shared else None
    members = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")])
    }
    targets = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    for target, rows in zip(targets, sheets.values()):
        body = (
            rows if isinstance(rows, str) else _rows_xml(rows, date1904, shared_strings)
        )
        members[f"xl/{target}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )
    relationships = [("worksheet", target) for target in targets]
    if shared:
        relationships.append(("sharedStrings", "/xl/sharedStrings.xml"))
        items = "".join(
            f"<si><t>{_escape_xml(text)}</t></si>" for text in shared_strings
        )
        members["xl/sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{items}</sst>"
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="rId{i}"/>' for i, name in enumerate(sheets)
    )
    members["xl/_rels/workbook.xml.rels"] = _relationships_xml(relationships)
    members["xl/workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    return make_zip_archive(members)


def make_zip_archive(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook_file_row(file_id, day, content, **overrides):
    """Build a row for the ``workbook_files`` table."""
    return {
        "file_id": file_id,
        "file_name": f"受訂 {file_id}.xlsx",
        "snapshot_date": day,
        "arrived_at": datetime(day.year, day.month, day.day, 6),
        "content": content,
    } | overrides


def brute_force_read(content, sheet_name_or_index=0):
    """Parse a simple workbook with regular expressions and return ``(sheet_index, lines, errors)``.

    Each line is ``(row_pos, *fields)``; each error is ``(row_pos, column_name, error, cell_text)``.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            members = {name: archive.read(name).decode() for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None, [], [(None, None, "unreadable_file", None)]
    sheets = re.findall(
        r'<sheet name="(.*?)".*?r:id="(.*?)"', members["xl/workbook.xml"]
    )
    index = next(
        (i for i, (name, _) in enumerate(sheets) if sheet_name_or_index in (i, name)),
        None,
    )
    if index is None:
        return None, [], [(None, None, "missing_sheet", None)]
    relationships_xml = members["xl/_rels/workbook.xml.rels"]
    target_match = re.search(
        f'Id="{sheets[index][1]}".*?Target="(.*?)"', relationships_xml
    )
    grid = _parse_grid(
        members[f"xl/{target_match[1]}"], members.get("xl/sharedStrings.xml", "")
    )
    epoch = _EXCEL_EPOCHS['date1904="1"' in members["xl/workbook.xml"]]
    header_row = grid.pop(1, {})
    columns = [
        next((c for c, (text, _) in header_row.items() if text == h), None)
        for h in HEADERS
    ]
    errors = [
        (None, h, "missing_column", None) for h, c in zip(HEADERS, columns) if not c
    ]
    lines = []
    for row_no, cells in grid.items():
        values = []
        for field, header, column in zip(FIELDS, HEADERS, columns):
            text, is_number = cells.get(column, (None, False))
            values.append(_parse_cell_value(field, text, is_number, epoch))
            if text and values[-1] is None:
                errors.append((row_no - 1, header, "bad_cell", text))
        lines.append((row_no - 1, *values))
    return index, lines, errors


def _parse_grid(sheet_xml, strings_xml):
    def extract_text(markup):
        return html.unescape(re.sub("<.*?>", "", markup))

    shared_strings = [
        extract_text(item) for item in re.findall("<si>(.*?)</si>", strings_xml, re.S)
    ]
    grid = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    for column, row_no, attributes, body in re.findall(cell_pattern, sheet_xml, re.S):
        text = (
            shared_strings[int(extract_text(body))]
            if 't="s"' in attributes
            else extract_text(body)
        )
        if text:
            grid.setdefault(int(row_no), {})[column] = (text, " t=" not in attributes)
    return grid


def _parse_cell_value(field, text, is_number, epoch):
    if field in ("order_no", "sales_id"):
        return text
    if not is_number:
        return None
    if field == "line_no":
        return int(float(text)) if float(text).is_integer() else None
    timestamp = epoch + timedelta(seconds=round(float(text) * 86_400))
    # Excel's 1900 date system counts a nonexistent 29 February 1900, so earlier dates are a day off.
    return timestamp + timedelta(days=timestamp < datetime(1900, 2, 28))


def _escape_xml(text):
    return html.escape(text).replace("\r", "&#13;")


def _relationships_xml(relationships):
    entries = "".join(
        f'<Relationship Id="rId{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'


def _rows_xml(rows, date1904, shared_strings):
    def render_cell(address, value):
        if value is None:
            return ""
        if isinstance(value, datetime):
            value = (value - _EXCEL_EPOCHS[date1904]) / timedelta(days=1)
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings is None:
            return f'<c r="{address}" t="inlineStr"><is><t>{_escape_xml(value)}</t></is></c>'
        shared_strings.append(value)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no, values):
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_no}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return "".join(
        render_row(row_no, values) for row_no, values in enumerate(rows, start=1)
    )
