"""Tests for complex queries using small inputs and hand-computed expected results."""

from datetime import datetime

from slipwatch.plans.export_checks import baseline_gate, window_turnover
from slipwatch.plans.line_history import (
    line_slip_summary,
    open_order_backlog,
    risk_episodes,
)
from slipwatch.plans.notice_history import late_export_restatement, notice_cooldown
from slipwatch.plans.rule_checks import change_case_counts, unreported_late_lines
from tests.support.checks import assert_same_rows
from tests.support.tables import (
    make_export,
    make_history,
    line,
    march,
    make_markers,
    near_promise,
    write_tables,
)


def write_export_pair(base_dir, previous, current):
    return write_tables(
        base_dir,
        previous_export=make_export(previous),
        current_export=make_export(current),
    )


def write_march_history(base_dir, exports, arrival_order=None, **tables):
    rows = make_history({march(day): lines for day, lines in exports.items()})
    markers = make_markers(map(march, arrival_order or exports))
    return write_tables(base_dir, export_history=rows, export_markers=markers, **tables)


def test_change_case_counts_covers_all_eight_cases(spark, tmp_path):
    # Lines 1-8 cover cases 1-8. Line 9 has no scheduled date in either export; line 10 is duplicated.
    old_offline = (-20, -20, -5, -20, -20, -20, -5, -20)
    new_offline = (-5, -15, -5, -20, -5, -15, -5, -20)
    previous = [line(line_no, 0, days) for line_no, days in enumerate(old_offline, 1)]
    current = [
        line(line_no, 5 * (line_no <= 4), days)
        for line_no, days in enumerate(new_offline, 1)
    ]
    previous += [line(9, None, -20), line(10)]
    current += [line(9, None, -5), line(10, 1), line(10, 2)]
    assert_same_rows(
        change_case_counts(spark, write_export_pair(tmp_path, previous, current)),
        [
            (1, True, True, True, 1, 1),
            (2, True, True, False, 1, 0),
            (3, True, False, True, 1, 1),
            (4, True, False, False, 1, 0),
            (5, False, True, True, 2, 1),
            (6, False, True, False, 1, 0),
            (7, False, False, True, 1, 0),
            (8, False, False, False, 1, 0),
        ],
    )


def test_unreported_late_lines_covers_all_reasons(spark, tmp_path):
    previous = [
        line(2),
        line(4, sales_id="S02"),
        line(5, 0, -10),
        line(6),
        line(7),
        line(8),
    ]
    current = [
        line(1, order_no=None),
        line(2),
        line(2),
        line(3),
        line(4, 5),
        line(5),
        line(6),
    ]
    current += [line(7, 5), line(8, 5, -10)]
    reasons = [
        "null_key",
        "repeated_key",
        "repeated_key",
        "new_line",
        "context_changed",
    ]
    assert_same_rows(
        unreported_late_lines(
            spark, write_export_pair(tmp_path, previous, current)
        ).select("row_pos", "reason"),
        enumerate([*reasons, "became_late", "still_late"], start=1),
    )


def test_baseline_gate_accepts_half_overlap_and_ignores_rejected_exports(
    spark, tmp_path
):
    aged_out_line = line(5, order_date=datetime(2024, 2, 3, 23, 59))
    exports = {
        1: [
            line(1),
            line(2),
            line(3),
            line(4),
            aged_out_line,
            line(6, order_date=None),
        ],
        4: [line(1), line(1), line(7), line(8), line(9)],
        5: [],
        6: [line(2), line(3)],
        7: [line(3)],
    }
    expected = [
        (march(1), None, 0, 0, True),
        (march(4), march(1), 4, 1, False),
        (march(5), march(1), 4, 0, False),
        (march(6), march(1), 4, 2, True),
        (march(7), march(6), 2, 1, True),
    ]
    assert_same_rows(
        baseline_gate(spark, write_march_history(tmp_path / "all", exports)), expected
    )
    accepted_dir = write_march_history(
        tmp_path / "accepted", {day: exports[day] for day in (1, 6, 7)}
    )
    assert_same_rows(
        baseline_gate(spark, accepted_dir), [row for row in expected if row[-1]]
    )


def test_cooldown_is_not_reset_by_suppressed_notices_or_affected_by_later_exports(
    spark, tmp_path
):
    exports = {day: [line(1, day)] for day in (1, 2, 5, 8, 9, 15, 20)}
    expected = [
        (march(2), "SO1", 1, "S01", near_promise(2), 1, 0),
        (march(9), "SO1", 1, "S01", near_promise(9), 2, 2),
        (march(20), "SO1", 1, "S01", near_promise(20), 3, 1),
    ]
    assert_same_rows(
        notice_cooldown(spark, write_march_history(tmp_path / "all", exports)), expected
    )
    del exports[20]
    earlier_dir = write_march_history(tmp_path / "earlier", exports)
    assert_same_rows(notice_cooldown(spark, earlier_dir), expected[:2])


def test_restatement_emits_corrections_only_for_out_of_order_exports(spark, tmp_path):
    exports = {
        1: [line(1), line(2)],
        4: [line(1, 2), line(2, 2)],
        5: [line(1, 2), line(2, 3)],
    }
    on_time, two_days_late, three_days_late = map(near_promise, (0, 2, 3))
    assert_same_rows(
        late_export_restatement(
            spark, write_march_history(tmp_path / "late", exports, [1, 5, 4])
        ),
        [
            (march(4), "SO1", 1, "missed", None, None, on_time, two_days_late),
            (march(4), "SO1", 2, "missed", None, None, on_time, two_days_late),
            (march(5), "SO1", 1, "surplus", on_time, two_days_late, None, None),
            (
                march(5),
                "SO1",
                2,
                "amended",
                on_time,
                three_days_late,
                two_days_late,
                three_days_late,
            ),
        ],
    )
    assert late_export_restatement(
        spark, write_march_history(tmp_path / "timely", exports)
    ).isEmpty()


def test_risk_episodes_covers_all_end_reasons(spark, tmp_path):
    exports = {
        1: [line(1), line(2), line(3)],
        4: [line(2, promised_date=near_promise(5)), line(3, 0, None)],
        5: [line(1, sales_id="S02"), line(3)],
        6: [line(1), line(1, 0, -10)],
    }
    assert_same_rows(
        risk_episodes(spark, write_march_history(tmp_path, exports)),
        [
            ("SO1", 1, march(1), march(5), 2, "S01", "caught_up"),
            ("SO1", 2, march(1), march(1), 1, "S01", "promise_moved"),
            ("SO1", 3, march(1), march(1), 1, "S01", "unknown"),
            ("SO1", 3, march(5), march(5), 1, "S01", "open"),
        ],
    )


def test_slip_summary_skips_null_dates_and_counts_intraday_changes(spark, tmp_path):
    schedule_offsets = {1: 0, 4: 3, 5: None, 6: 3, 7: 0, 8: 0.5, 11: -0.5}
    exports = {
        day: [line(1, offset_days)] for day, offset_days in schedule_offsets.items()
    }
    exports[11] = [line(1, 9), line(1, -0.5, sales_id=None), line(2, None)]
    assert_same_rows(
        line_slip_summary(spark, write_march_history(tmp_path, exports)),
        [
            ("SO1", 1, None, 7, march(1), march(11), 2, 2, 1, -1),
            ("SO1", 2, "S01", 1, march(11), march(11), 0, 0, 0, None),
        ],
    )


def test_march_31_window_starts_on_last_day_of_february(spark, tmp_path):
    removed_order_dates = [datetime(2024, 2, 28, 23, 59), datetime(2024, 2, 29), None]
    added_order_dates = [datetime(2024, 3, 29), datetime(2024, 3, 28, 23, 59), None]
    exports = {
        28: [
            line(0),
            *(
                line(line_no, order_date=ts)
                for line_no, ts in enumerate(removed_order_dates, 1)
            ),
        ],
        31: [
            line(0),
            line(None),
            *(
                line(line_no, order_date=ts)
                for line_no, ts in enumerate(added_order_dates, 4)
            ),
        ],
    }
    turnover_df = window_turnover(spark, write_march_history(tmp_path, exports))
    assert_same_rows(turnover_df, [(march(31), march(28), 1, 1, 2, 1, 2)])


def test_backlog_retains_open_lines_missing_from_later_exports(spark, tmp_path):
    due_date = datetime(2024, 3, 4)
    exports = {
        1: [line(1, promised_date=due_date), line(2)],
        4: [line(2, sales_id=None, promised_date=None)],
        5: [line(3)],
        6: [line(None)],
    }
    completion_events = [
        (2, datetime(2024, 3, 2)),
        (2, datetime(2024, 3, 5)),
        (3, due_date),
        (1, None),
        (99, due_date),
    ]
    completions = [
        line(line_no, completed_at=ts) for line_no, ts in completion_events * 2
    ]
    assert_same_rows(
        open_order_backlog(
            spark, write_march_history(tmp_path, exports, line_completions=completions)
        ),
        [
            (march(1), "S01", 2, 0, 0, 0, None),
            (march(4), "S01", 1, 1, 0, 0, None),
            (march(4), None, 1, 0, 0, 0, None),
            (march(5), "S01", 1, 1, 1, 1, due_date),
            (march(5), None, 1, 1, 0, 0, None),
            (march(6), "S01", 1, 1, 1, 1, due_date),
        ],
    )
