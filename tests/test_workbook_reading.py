"""Tests for reading workbook cells, sheets and folders. All corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import datetime

import pytest

from slipwatch.schema import FIELDS
from slipwatch.sources import xlsx
from slipwatch.sources.folders import read_workbook_folder
from slipwatch.sources.tables import read_table
from slipwatch.sources.workbooks import load_workbooks
from tests.support.checks import assert_same_rows
from tests.support.tables import line, march, write_tables
from tests.support.workbooks import (
    HEADERS,
    make_zip_archive,
    sheet,
    make_workbook,
    make_workbook_file_row,
)

LINES = [line(1), line(None, 0.5, None, order_no=" <R&D> 急 ", sales_id="0042")]


def write_and_load_workbooks(spark, base_dir, *contents, tab=0):
    files = [
        make_workbook_file_row(i, march(1), content)
        for i, content in enumerate(contents)
    ]
    data_dir = write_tables(base_dir, workbook_files=files)
    return load_workbooks(read_table(spark, data_dir, "workbook_files"), tab)


def read_zip_members(content):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def get_read_failure(content):
    return xlsx.read_sheet_records(content, 0, HEADERS)[0][0]


def test_result_is_independent_of_layout_date_system_and_string_storage(
    spark, tmp_path
):
    contents = [
        make_workbook({"orders": sheet(LINES, headers)}, date1904, shared_strings)
        for headers in (HEADERS, ["備註", *reversed(HEADERS)])
        for date1904 in (False, True)
        for shared_strings in (False, True)
    ]
    loaded = write_and_load_workbooks(spark, tmp_path, *contents)
    assert_same_rows(
        loaded.lines.select(*FIELDS), [tuple(row.values()) for row in LINES] * 8
    )
    assert loaded.errors.isEmpty()


def test_parses_excel_date_serials(spark, tmp_path):
    serials = {
        44336: datetime(2021, 5, 20),
        44336.5: datetime(2021, 5, 20, 12),
        44336.999999: datetime(2021, 5, 21),
        45361.104166666664: datetime(2024, 3, 10, 2, 30),
        1: datetime(1900, 1, 1),
        61: datetime(1900, 3, 1),
        2958465: datetime(9999, 12, 31),
        2958465.9999999: None,
        1e300: None,
        -1e300: None,
        float("nan"): None,
        "44336": None,
    }
    loaded = write_and_load_workbooks(
        spark, tmp_path, make_workbook({"a": [["OEB15"], *zip(serials)]})
    )
    dates_df = loaded.lines.select("row_pos", "promised_date")
    assert_same_rows(dates_df, enumerate(serials.values(), start=1))
    assert loaded.errors.filter("error = 'bad_cell'").count() == 5


def test_line_numbers_require_integer_numeric_cells(spark, tmp_path):
    cases = [
        (1, 1),
        (1.0, 1),
        (-2, -2),
        (1e16, 10**16),
        (1.5, None),
        (1e19, None),
        ("1", None),
    ]
    content = make_workbook(
        {"a": [["OEB03"], *([cell_value] for cell_value, _ in cases)]}
    )
    lines = (
        write_and_load_workbooks(spark, tmp_path, content)
        .lines.orderBy("row_pos")
        .collect()
    )
    assert [row.line_no for row in lines] == [expected for _, expected in cases]


def test_parses_rich_text_formulas_blanks_and_cells_without_references():
    rows_xml = """
        <row><c t="str"><f>A9</f><v>OEB01</v></c><c/><c t="str"><v>OEA14</v></c>
             <c r="AA1" t="str"><v>OEB03</v></c><c t="str"><v>OEB01</v></c></row>
        <row><c t="inlineStr"><is><r><t>SO</t></r><r><t>7</t></r><rPh><t>hint</t></rPh></is></c>
             <c r="C2"><v>42</v></c><c r="AA2" t="b"><v>1</v></c><c t="str"><v>copy</v></c></row>
        <row r="3"><c r="A3" s="1"/><c r="B3" t="inlineStr"><is><t/></is></c></row>
        <row r="9"><c r="B9"><v>0</v></c></row>"""
    records = xlsx.read_sheet_records(
        make_workbook({"a": rows_xml}), 0, ["OEB01", "OEA14", "OEB03"]
    )
    assert [record[3:] for record in records[1:]] == [
        (1, ("SO7", "42", "1"), (False, True, False)),
        (8, (None, None, None), (False, False, False)),
    ]


def test_large_sheet_is_not_truncated(spark, tmp_path):
    lines = [line(i, i % 9, order_no=f"訂單{i}" * (i % 4 + 1)) for i in range(12_000)]
    loaded = write_and_load_workbooks(
        spark,
        tmp_path,
        make_workbook({"a": sheet(lines)}),
        make_workbook({"a": sheet(LINES)}),
    )
    assert_same_rows(
        loaded.lines.select(*FIELDS), [tuple(row.values()) for row in lines + LINES]
    )


def test_selects_sheet_by_index_or_exact_name(spark, tmp_path):
    two_sheet_workbook = make_workbook(
        {"notes": [["call back"]], "orders": sheet(LINES)}
    )
    wrong_case_workbook = make_workbook({"Orders": sheet(LINES)})
    for tab in (1, "orders"):
        loaded = write_and_load_workbooks(
            spark, tmp_path / str(tab), two_sheet_workbook, wrong_case_workbook, tab=tab
        )
        assert_same_rows(loaded.lines.select("file_id", "sheet_index"), [(0, 1)] * 2)
        assert_same_rows(
            loaded.errors.select("file_id", "error"), [(1, "missing_sheet")]
        )


def test_empty_sheet_reports_all_columns_missing(spark, tmp_path):
    errors_df = write_and_load_workbooks(
        spark, tmp_path, make_workbook({"a": []})
    ).errors
    expected = [(None, header, "missing_column") for header in HEADERS]
    assert_same_rows(errors_df.select("row_pos", "column_name", "error"), expected)


def test_workbook_with_missing_or_truncated_part_is_unreadable():
    members = read_zip_members(
        make_workbook({"orders": sheet(LINES), "notes": [["x"]]})
    )
    for name, content in members.items():
        remaining_members = {
            other: members[other] for other in members if other != name
        }
        assert (
            get_read_failure(make_zip_archive(remaining_members)) == "unreadable_file"
        )
        if name != "xl/worksheets/sheet1.xml":
            assert (
                get_read_failure(make_zip_archive(members | {name: content[:-9]}))
                == "unreadable_file"
            )


def test_random_corruption_does_not_raise():
    rng = random.Random(0)
    content = make_workbook({"orders": sheet(LINES)})
    members = read_zip_members(content)

    def corrupt_byte(original):
        offset = rng.randrange(len(original))
        return original[:offset] + rng.randbytes(1) + original[offset + 1 :]

    for name in rng.choices(list(members), k=1_500):
        for corrupted in (
            corrupt_byte(content),
            make_zip_archive(members | {name: corrupt_byte(members[name])}),
        ):
            assert get_read_failure(corrupted) in (None, "unreadable_file")


def test_folder_read_infers_dates_from_paths_and_includes_empty_files(spark, tmp_path):
    files = {
        "2024-03-04/受訂 明細+100%.xlsx": make_workbook({"orders": sheet(LINES)}),
        "2024-03-04/orders_2024-03-05.xlsx": make_workbook(
            {"orders": sheet(LINES[:1])}
        ),
        "2024-03-04/空 的+%.xlsx": b"",
        "2024-03-04/~$orders.xlsx": b"lock file",
        "2024-03-04/readme.txt": b"not a workbook",
    }
    (tmp_path / "2024-03-04").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    files_df = read_workbook_folder(spark, str(tmp_path))
    receipts_df = load_workbooks(files_df).receipts(files_df)
    assert_same_rows(
        receipts_df.select("file_name", "snapshot_date", "outcome", "row_count"),
        [
            ("受訂 明細+100%.xlsx", march(4), "done", 2),
            ("orders_2024-03-05.xlsx", march(5), "done", 1),
            ("空 的+%.xlsx", march(4), "failed", 0),
        ],
    )
    explicit_date_df = read_workbook_folder(spark, str(tmp_path), march(9))
    assert_same_rows(explicit_date_df.select("snapshot_date"), [[march(9)]] * 3)


def test_folder_read_includes_hidden_and_special_filenames_in_name_order(
    spark, tmp_path
):
    names = [
        ".dot.xlsx",
        "Site.Xlsx",
        "[a]{b}*.xlsx",
        "_old/a.xlsm",
        "_site.xlsx",
        "~old.xlsx",
    ]
    for day in (march(4), march(5)):
        (tmp_path / str(day) / "_old").mkdir(parents=True)
        for i, name in enumerate(names):
            (tmp_path / str(day) / name).write_bytes(
                make_workbook({"orders": sheet([line(i)])})
            )
    lines_df = load_workbooks(read_workbook_folder(spark, str(tmp_path))).lines
    assert [row.line_no for row in lines_df.orderBy("file_no").collect()] == [
        *range(len(names))
    ] * 2


def test_explicit_file_path_is_read_regardless_of_extension(spark, tmp_path):
    (tmp_path / "_today [1].bak").write_bytes(make_workbook({"orders": sheet(LINES)}))
    files_df = read_workbook_folder(spark, str(tmp_path / "_today [1].bak"))
    assert load_workbooks(files_df).lines.count() == len(LINES)
    with pytest.raises(FileNotFoundError):
        read_workbook_folder(spark, str(tmp_path / "absent.xlsx"))
