"""Test workbook and text sheet ingestion against a brute-force reference and across restarts."""

from collections import defaultdict
from itertools import pairwise

import pytest

from slipwatch.jobs.ingest import (
    conform_columns,
    ingest_errors,
    workbook_errors_table,
    workbook_ingest,
    workbook_named_sheet,
)
from slipwatch.jobs.named_pairs import compare_named_workbooks, create_path_pairs
from slipwatch.jobs.notices import NoticeStore
from slipwatch.jobs.resume import resume_pending_inputs
from slipwatch.jobs.resume_sql import PENDING_INPUTS_SQL
from slipwatch.jobs.workbook_runs import workbook_daily_runs
from slipwatch.plans.input_checks import workbook_scan
from slipwatch.schema import FIELDS
from tests.support import brute_force
from tests.support.checks import assert_same_rows, run_sql, stopped_after_writing
from tests.support.tables import line, march, read_rows, write_tables
from tests.support.workbooks import (
    HEADERS,
    brute_force_read,
    sheet,
    make_workbook,
    make_workbook_file_row,
)


def parse_workbooks(data_dir, tab=0):
    files = sorted(
        read_rows(data_dir, "workbook_files"), key=lambda file: file["file_id"]
    )
    return [(file, *brute_force_read(file["content"], tab)) for file in files]


def expected_errors(data_dir, tab=0):
    return [
        (file["file_id"], file["file_name"], *error)
        for file, _, _, errors in parse_workbooks(data_dir, tab)
        for error in errors
    ]


def expected_runs(data_dir):
    """Return the accepted dates, report rows and messages expected from the daily job."""
    exports = defaultdict(list)
    seen_files = set()
    rejected_days = set()
    for file, sheet_index, lines, _ in parse_workbooks(data_dir):
        day = file["snapshot_date"]
        if sheet_index is None:
            rejected_days.add(day)
        elif (day, file["content"]) not in seen_files:
            seen_files.add((day, file["content"]))
            exports[day] += [dict(zip(FIELDS, row[1:])) for row in lines]
    accepted_days = sorted(exports.keys() - rejected_days)
    report_rows = []
    messages = []
    for baseline, day in pairwise(accepted_days):
        report = brute_force.build_report(exports[baseline], exports[day])
        report_rows += [(day, baseline, *row) for row in report]
        messages += brute_force.build_messages(
            day, report, read_rows(data_dir, "mailing_lists")
        )
    return accepted_days, report_rows, messages


def assert_runs_are_complete(spark, data_dir, output_dir):
    accepted_days, report_rows, messages = expected_runs(data_dir)
    assert_same_rows(workbook_daily_runs(spark, data_dir, output_dir), report_rows)
    store = NoticeStore(spark, output_dir)
    assert_same_rows(brute_force.parse_outbox(store.outbox.read()), messages)
    assert store.snapshots.consumed_days() == accepted_days


def test_ingested_lines_match_reference(spark, data_dir):
    def build_line_key(order_no, line_no):
        return order_no and f"{order_no}_{'nan' if line_no is None else line_no}"

    expected = [
        (file["file_id"], file["snapshot_date"], *row, build_line_key(row[1], row[2]))
        for file, _, lines, _ in parse_workbooks(data_dir)
        for row in lines
    ]
    assert_same_rows(workbook_ingest(spark, data_dir), expected)


def test_ingest_errors_match_reference(spark, data_dir):
    assert_same_rows(ingest_errors(spark, data_dir), expected_errors(data_dir))


def test_named_sheet_lines_and_errors_match_reference(spark, data_dir, tmp_path):
    expected = [
        (file["file_id"], sheet_index, *row)
        for file, sheet_index, lines, _ in parse_workbooks(data_dir, "orders")
        for row in lines
    ]
    assert_same_rows(workbook_named_sheet(spark, data_dir, str(tmp_path)), expected)
    errors_df = workbook_errors_table(spark, str(tmp_path)).read().drop("snapshot_date")
    assert_same_rows(errors_df, expected_errors(data_dir, "orders"))


def test_scan_returns_raw_cell_values(spark, tmp_path):
    content = make_workbook({"a": [["OEB03", "OEB16", "OEB15"], [1.0, "TBD", 45400]]})
    data_dir = write_tables(
        tmp_path, workbook_files=[make_workbook_file_row(7, march(1), content)]
    )
    expected = (7, "受訂 7.xlsx", 1, None, "1.0", "45400", "TBD", None, None, None)
    assert_same_rows(workbook_scan(spark, data_dir), [expected])


def test_ingest_rerun_leaves_no_duplicate_or_stale_rows(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    valid_workbook = make_workbook({"a": sheet([line(1)])})
    for run, contents in enumerate(
        [(valid_workbook, valid_workbook, None), (valid_workbook, None, valid_workbook)]
    ):
        files = [
            make_workbook_file_row(i, march(i + 1), content)
            for i, content in enumerate(contents)
        ]
        workbook_ingest(
            spark, write_tables(tmp_path / str(run), workbook_files=files), output_dir
        )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/lines").select("file_id"), [[0], [2]]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/errors").select("file_id"), [[1]]
    )


def test_text_sheet_errors_are_written(spark, tmp_path):
    rows = [
        (1, 0, HEADERS[:-1]),
        (1, 1, ["SO1", " one ", "", "2024-02-30"]),
        (2, 1, ["SO2"]),
    ]
    sheet_rows = [dict(zip(("sheet_id", "row_pos", "cells"), row)) for row in rows * 2]
    conform_columns(
        spark, write_tables(tmp_path, sheet_rows=sheet_rows), str(tmp_path / "out")
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/sheet_errors/version=0"),
        [
            (1, None, "TC_SFA104", "missing_column", None),
            (1, 1, "OEB03", "bad_cell", "one"),
            (1, 1, "OEB16", "bad_cell", "2024-02-30"),
            *((2, None, header, "missing_column", None) for header in HEADERS),
        ],
    )


def test_daily_runs_match_reference(spark, data_dir, tmp_path):
    assert_runs_are_complete(spark, data_dir, str(tmp_path))


@pytest.mark.parametrize("table", ["outbox", "manifest"])
def test_daily_runs_resume_after_last_promoted_day(spark, messy_dir, tmp_path, table):
    output_dir = str(tmp_path / "out")
    files = read_rows(messy_dir, "workbook_files")
    second_day = expected_runs(messy_dir)[0][1]
    initial_dir = write_tables(
        tmp_path / "early",
        workbook_files=[file for file in files if file["snapshot_date"] <= second_day],
        mailing_lists=read_rows(messy_dir, "mailing_lists"),
    )
    workbook_daily_runs(spark, initial_dir, output_dir)
    with stopped_after_writing(table):
        workbook_daily_runs(spark, messy_dir, output_dir)
    assert NoticeStore(spark, output_dir).snapshots.baseline() == second_day

    assert_runs_are_complete(spark, messy_dir, output_dir)
    receipts_df = spark.read.parquet(f"{output_dir}/receipts").select("file_id")
    assert_same_rows(receipts_df, [[file["file_id"]] for file in files])


def test_late_arriving_file_is_recorded_without_changing_snapshot(spark, tmp_path):
    files = [
        make_workbook_file_row(i, march(1), make_workbook({"a": sheet([line(i)])}))
        for i in (1, 2)
    ]
    for file_count in (1, 2):
        data_dir = write_tables(
            tmp_path / str(file_count), workbook_files=files[:file_count]
        )
        workbook_daily_runs(spark, data_dir, f"{tmp_path}/out")
    for table, file_id in (("snapshots", 1), ("late_files", 2)):
        stored_df = spark.read.parquet(f"{tmp_path}/out/{table}")
        assert_same_rows(stored_df.select("file_id"), [[file_id]])


def test_only_pending_files_are_loaded(spark, data_dir):
    outcomes = {
        file["file_id"]: ("failed" if sheet_index is None else "done", len(lines))
        for file, sheet_index, lines, _ in parse_workbooks(data_dir)
    }
    pending_inputs = run_sql(data_dir, PENDING_INPUTS_SQL).fetchall()
    expected = [(*row, *outcomes[row[0]]) for row in pending_inputs]
    assert_same_rows(resume_pending_inputs(spark, data_dir), expected)


@pytest.mark.parametrize("table", ["lines", "load_log"])
def test_resumed_load_does_not_duplicate_lines(spark, messy_dir, tmp_path, table):
    with stopped_after_writing(table):
        resume_pending_inputs(spark, messy_dir, str(tmp_path))
    first_run, second_run = (
        resume_pending_inputs(spark, messy_dir, str(tmp_path)).collect() for _ in "12"
    )
    failed_ids = {row.file_id for row in first_run if row.outcome == "failed"}
    assert failed_ids and {row.file_id for row in second_run} == failed_ids

    pending_ids = {row.file_id for row in first_run}
    expected = [
        (file["file_id"], row[0])
        for file, _, lines, _ in parse_workbooks(messy_dir)
        if file["file_id"] in pending_ids
        for row in lines
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lines").select("file_id", "row_pos"), expected
    )


@pytest.mark.parametrize(
    "job, table", [(workbook_ingest, "lines"), (ingest_errors, "errors")]
)
def test_redated_file_is_stored_only_under_new_snapshot_date(
    spark, tmp_path, job, table
):
    content = make_workbook({"a": sheet([line(1)], HEADERS[:-1])})
    for day in (march(1), march(4)):
        files = [make_workbook_file_row(7, day, content)]
        job(
            spark,
            write_tables(tmp_path / str(day), workbook_files=files),
            f"{tmp_path}/out",
        )
    stored_df = spark.read.parquet(f"{tmp_path}/out/{table}")
    assert_same_rows(stored_df.select("file_id", "snapshot_date"), [(7, march(4))])


def test_day_rejected_on_restart_leaves_no_report_or_message(
    spark, messy_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    mailing_lists = read_rows(messy_dir, "mailing_lists")
    files = [
        make_workbook_file_row(n, march(n), make_workbook({"a": sheet([line(1, n)])}))
        for n in (1, 4, 5)
    ]
    valid_dir = write_tables(
        tmp_path / "whole", workbook_files=files, mailing_lists=mailing_lists
    )
    with stopped_after_writing("outbox"):
        workbook_daily_runs(spark, valid_dir, output_dir)
    # Simulate a corrupt file.
    files.append(make_workbook_file_row(9, march(4), b"cut off"))
    corrupt_dir = write_tables(
        tmp_path / "broken", workbook_files=files, mailing_lists=mailing_lists
    )
    assert expected_runs(corrupt_dir)[0] == [march(1), march(5)]
    assert_runs_are_complete(spark, corrupt_dir, output_dir)


def test_named_pair_status_is_reported_quiet_or_unreadable(
    spark, tmp_path, as_if_large
):
    contents = {
        "_old.Xlsx": make_workbook({"a": sheet([line(1), line(2), line(3)])}),
        "訂單 [1].bak": make_workbook({"a": sheet([line(3, 5), line(2), line(1, 5)])}),
        "~same": make_workbook({"a": sheet([line(1), line(2)])}),
        "empty.xlsx": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    pairs = [
        (f"{tmp_path}/_old.Xlsx", f"{tmp_path}/{name}")
        for name in [*contents, "absent.xlsx"]
    ]
    result_df = compare_named_workbooks(
        create_path_pairs(spark, pairs), f"{tmp_path}/out"
    )
    assert_same_rows(
        result_df.selectExpr(
            "substring_index(current_path, '/', -1)", "status", "row_no", "line_no"
        ),
        [
            ("_old.Xlsx", "quiet", None, None),
            ("訂單 [1].bak", "reported", 1, 3),
            ("訂單 [1].bak", "reported", 2, 1),
            ("~same", "quiet", None, None),
            ("empty.xlsx", "unreadable", None, None),
            ("absent.xlsx", "unreadable", None, None),
        ],
    )
    errors_df = spark.read.parquet(f"{tmp_path}/out/file_errors/version=0")
    actual_df = errors_df.selectExpr("substring_index(source_file, '/', -1)", "error")
    assert_same_rows(
        actual_df, zip(["empty.xlsx", "absent.xlsx"], ["unreadable_file"] * 2)
    )
    assert {name: (tmp_path / name).read_bytes() for name in contents} == contents
