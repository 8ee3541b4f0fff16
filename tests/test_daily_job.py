"""Tests for the daily job, backfill and snapshot store, including failure recovery and reruns."""

from collections import defaultdict
from pathlib import Path

import pytest

from slipwatch.jobs.backfill import (
    history_late_changes,
    notification_outbox,
    snapshot_promote,
)
from slipwatch.jobs.backfill_sql import HISTORY_LATE_CHANGES_SQL
from slipwatch.jobs.notices import NoticeStore, daily_notice_run, run_daily_notice
from slipwatch.operators.messages import NoticeSettings
from slipwatch.operators.report import PageStyle
from slipwatch.plans.daily_report_sql import LATE_CHANGES_SQL
from slipwatch.sources.snapshots import SnapshotStore
from slipwatch.sources.tables import read_table
from slipwatch.streaming.notice_stream import incremental_late_changes
from tests.support import brute_force
from tests.support.checks import assert_same_rows, run_sql, stopped_after_writing
from tests.support.tables import (
    make_export,
    make_history,
    line,
    march,
    make_markers,
    read_rows,
    write_tables,
)

# The email addresses are synthetic test data.
MAILING_LISTS = [
    {"list_id": 1, "sender": "plan@example.com", "recipients_raw": "a@example.com"}
]


def write_export_pair(directory, previous, current):
    return write_tables(
        directory,
        previous_export=make_export(previous),
        current_export=make_export(current),
        mailing_lists=MAILING_LISTS,
    )


def write_export_history(directory, exports):
    return write_tables(
        directory,
        export_history=make_history(exports),
        export_markers=make_markers(exports),
        mailing_lists=MAILING_LISTS,
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_daily_run_queues_full_report_per_list_and_advances_baseline(
    spark, data_dir, tmp_path
):
    outbox = daily_notice_run(spark, data_dir, str(tmp_path))
    report = run_sql(data_dir, LATE_CHANGES_SQL).fetchall()
    expected = brute_force.build_messages(
        march(15), report, read_rows(data_dir, "mailing_lists")
    )
    assert_same_rows(brute_force.parse_outbox(outbox), expected)

    snapshots = NoticeStore(spark, str(tmp_path)).snapshots
    assert snapshots.baseline() == march(15)
    stored_df = snapshots.exports.read([march(15)]).drop("snapshot_date")
    assert_same_rows(stored_df, read_table(spark, data_dir, "current_export"))


@pytest.mark.parametrize("table", ["reports", "outbox", "snapshots", "manifest"])
def test_interrupted_run_preserves_baseline_and_rerun_notifies_once(
    spark, tmp_path, table
):
    output_dir = str(tmp_path / "out")
    unchanged_dir = write_export_pair(tmp_path / "quiet", [line(1)], [line(1)])
    assert daily_notice_run(spark, unchanged_dir, output_dir, march(14)).isEmpty()

    data_dir = write_export_pair(tmp_path / "in", [line(1)], [line(1, 5)])
    with stopped_after_writing(table):
        daily_notice_run(spark, data_dir, output_dir)
    store = NoticeStore(spark, output_dir)
    assert store.snapshots.baseline() == march(14)

    assert daily_notice_run(spark, data_dir, output_dir).count() == 1
    assert store.outbox.read().count() == 1
    assert store.snapshots.consumed_days() == [march(14), march(15)]


def test_rerun_skips_completed_day_and_leaves_inputs_unchanged(spark, tmp_path):
    data_dir = write_export_pair(tmp_path / "in", [line(1)], [line(1, 5)])
    input_mtimes = get_file_mtimes(data_dir)
    first_result = daily_notice_run(spark, data_dir, str(tmp_path / "out")).collect()
    output_mtimes = get_file_mtimes(tmp_path / "out")
    assert (
        daily_notice_run(spark, data_dir, str(tmp_path / "out")).collect()
        == first_result
    )
    assert (get_file_mtimes(data_dir), get_file_mtimes(tmp_path / "out")) == (
        input_mtimes,
        output_mtimes,
    )
    assert daily_notice_run(spark, data_dir).collect() == first_result


def test_missing_previous_export_falls_back_to_stored_baseline(spark, tmp_path):
    data_dir = write_export_pair(tmp_path / "in", [line(1, 0, -11)], [line(1, 5, -11)])
    mailing_lists = read_table(spark, data_dir, "mailing_lists")
    output_dir = str(tmp_path / "out")

    def run_job(table, day):
        lines = read_table(spark, data_dir, table).drop("sales_id")
        return run_daily_notice(
            None, lines, mailing_lists, day, output_dir, NoticeSettings(lead_days=12)
        )

    assert run_job("previous_export", march(1)).isEmpty()
    (message,) = run_job("current_export", march(4)).collect()
    assert message.subject.startswith("03/04") and "小於12天" in message.body_text
    assert NoticeStore(spark, output_dir).reports.read().first().baseline_date == march(
        1
    )


def test_backfill_builds_outbox_for_all_historical_runs(spark, data_dir):
    reports = defaultdict(list)
    for day, _, *row in run_sql(data_dir, HISTORY_LATE_CHANGES_SQL).fetchall():
        reports[day].append(row)
    mailing_lists = read_rows(data_dir, "mailing_lists")
    expected = [
        message
        for day, rows in reports.items()
        for message in brute_force.build_messages(day, rows, mailing_lists, size=7)
    ]
    settings = NoticeSettings(page_style=PageStyle(lines_per_page=7))
    outbox = notification_outbox(spark, data_dir, settings=settings)
    assert_same_rows(brute_force.parse_outbox(outbox), expected)


def test_backfill_rerun_overwrites_partitions_even_with_empty_results(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    exports = {march(1): [line(1, 0)], march(4): [line(1, 2)], march(5): [line(1, 4)]}
    data_dir = write_export_history(tmp_path / "first", exports)
    assert [
        notification_outbox(spark, data_dir, output_dir).count() for _ in range(2)
    ] == [2, 2]

    corrected_dir = write_export_history(
        tmp_path / "corrected", exports | {march(5): [line(1, 2)]}
    )
    history_late_changes(spark, corrected_dir, output_dir)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/reports").select("snapshot_date"),
        [[march(4)]],
    )


def test_incremental_job_resumes_from_backfill(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    exports = {march(1): [line(1, 0)], march(4): [line(1, 2)]}
    backfill_dir = write_export_history(tmp_path / "past", exports)
    notification_outbox(spark, backfill_dir, output_dir)
    snapshot_promote(spark, backfill_dir, output_dir)

    live_dir = write_export_history(tmp_path / "live", {march(5): [line(1, 4)]})
    reports = incremental_late_changes(spark, live_dir, output_dir).select(
        "snapshot_date", "baseline_date"
    )
    assert_same_rows(reports, [(march(4), march(1)), (march(5), march(4))])
    assert NoticeStore(spark, output_dir).outbox.read().count() == 2


def test_completed_exports_are_stored_unchanged_exactly_once(
    spark, messy_dir, tmp_path
):
    snapshot_promote(spark, messy_dir, str(tmp_path))
    completed_exports_sql = (
        "FROM export_history SEMI JOIN export_markers USING (snapshot_date)"
    )
    stored_df = SnapshotStore(spark, str(tmp_path)).exports.read()
    assert_same_rows(stored_df, run_sql(messy_dir, completed_exports_sql).fetchall())
    output_mtimes = get_file_mtimes(tmp_path)
    snapshot_promote(spark, messy_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == output_mtimes


def test_uncommitted_snapshot_is_overwritten(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    draft_dir = write_export_history(
        tmp_path / "draft", {march(1): [line(1), line(2)], march(4): [line(1)]}
    )
    with stopped_after_writing("snapshots"):
        snapshot_promote(spark, draft_dir, output_dir)
    assert SnapshotStore(spark, output_dir).baseline() is None

    final_dir = write_export_history(
        tmp_path / "final", {march(1): [line(3)], march(4): []}
    )
    manifest = snapshot_promote(spark, final_dir, output_dir)
    assert_same_rows(
        manifest.select("row_count", "is_baseline"), [(1, False), (0, True)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/snapshots").select("line_no"), [[3]]
    )


def test_export_older_than_baseline_is_recorded_without_notifying(spark, tmp_path):
    data_dir = write_export_pair(tmp_path / "in", [line(1)], [line(1, 5)])
    output_dir = str(tmp_path / "out")
    assert daily_notice_run(spark, data_dir, output_dir, march(5)).count() == 1
    assert daily_notice_run(spark, data_dir, output_dir, march(4)).isEmpty()
    store = NoticeStore(spark, output_dir)
    assert store.outbox.read().count() == 1 and store.snapshots.consumed_days() == [
        march(5)
    ]
    assert_same_rows(store.late_exports.read().select("snapshot_date"), [[march(4)]])
