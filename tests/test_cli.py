"""Tests for the CLI. The email addresses and the corrupt workbook are synthetic test data."""

import pytest

from slipwatch.cli import main
from slipwatch.jobs.notices import NoticeStore
from tests.support.checks import assert_same_rows
from tests.support.tables import make_export, line, march, write_tables
from tests.support.workbooks import sheet, make_workbook

pytestmark = pytest.mark.usefixtures("spark")

# Lines 1 to 8 cover every combination of schedule change, off-machine date change and risk status.
FIRST_DAY_LINES = [line(i, 0, -5 if i in (3, 7) else -20) for i in range(1, 9)]
SECOND_DAY_LINES = [
    line(i, 5 * (i <= 4), (-20, -5, -15, -5)[i % 4]) for i in range(1, 9)
]


def save(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(make_workbook({"orders": sheet(lines)}))
    return str(path)


def notice_options(base_dir):
    recipients = "a@example.com, b@example.com"
    return [
        "--output",
        f"{base_dir}/out",
        "--sender",
        "plan@example.com",
        "--recipients",
        recipients,
    ]


def test_list_describes_each_query(capsys):
    main(["list"])
    names = [row.split()[0] for row in capsys.readouterr().out.splitlines()]
    assert {"late_changes", "stream_line_state"} <= set(
        names
    ) and "read_table" not in names


def test_run_passes_parameters_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, current_export=make_export([line(1, 0, -12), line(2, 0, -14)])
    )
    command = [
        "run",
        "late_risk_lines",
        "--data",
        data_dir,
        "--save",
        f"{tmp_path}/saved",
    ]
    main([*command, "--set", "lead_days=13"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/saved").select("line_no"), [[1]])
    for setting in ("lead=13", "lead_days=soon"):
        with pytest.raises(SystemExit, match="lead_days"):
            main([*command, "--set", setting])


def test_compare_reports_rescheduled_at_risk_lines(spark, tmp_path, capsys):
    old_path = save(tmp_path / "昨天.xlsx", FIRST_DAY_LINES)
    new_path = save(tmp_path / "今天.xlsx", SECOND_DAY_LINES)
    main(
        [
            "compare",
            new_path,
            "--previous",
            old_path,
            "--date",
            "2024-03-04",
            *notice_options(tmp_path),
        ]
    )
    assert "03/04訂單交期更改通知" in capsys.readouterr().out
    store = NoticeStore(spark, f"{tmp_path}/out")
    assert_same_rows(store.reports.read().select("row_no", "line_no"), [(1, 1), (2, 3)])

    main(["compare", new_path, "--date", "2024-03-05", *notice_options(tmp_path)])
    assert (store.outbox.read().count(), store.snapshots.baseline()) == (1, march(5))

    (tmp_path / "今天.xlsx").write_bytes(b"cut off")
    with pytest.raises(SystemExit, match="unreadable"):
        main(["compare", new_path, "--date", "2024-03-06", *notice_options(tmp_path)])
    assert store.snapshots.baseline() == march(5)


def test_catch_up_processes_each_new_export_in_directory(spark, tmp_path):
    for day, lines in ((march(1), FIRST_DAY_LINES), (march(4), SECOND_DAY_LINES)):
        save(tmp_path / "inbox" / f"orders_{day}.xlsx", lines)
        main(["catch-up", f"{tmp_path}/inbox", *notice_options(tmp_path)])
    reports = NoticeStore(spark, f"{tmp_path}/out").reports.read()
    assert_same_rows(
        reports.select("baseline_date", "line_no"), [(march(1), 1), (march(1), 3)]
    )
