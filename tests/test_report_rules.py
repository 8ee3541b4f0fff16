"""Tests for the daily report's filtering rules and sort order."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipwatch.operators.diff import change_pairs, difference, union_exports
from slipwatch.operators.report import build_late_report
from slipwatch.schema import EXPORT_SCHEMA, FIELDS, ColumnRoles
from slipwatch.session import create_local_df
from tests.support import brute_force
from tests.support.checks import assert_same_rows
from tests.support.tables import make_export, line, near_promise

# Each case holds a line's previous and current (scheduled, off-machine) rows and the expected
# (old, new) schedule, or None if not reported. Values are day offsets from the promised date.
CASES = {
    "both dates moved, at risk": ([(0, -20)], [(5, -5)], (0, 5)),
    "both dates moved, safe": ([(0, -20)], [(5, -15)], None),
    "schedule moved, at risk": ([(0, -5)], [(5, -5)], (0, 5)),
    "schedule moved, safe": ([(0, -20)], [(5, -20)], None),
    "off-machine moved, at risk": ([(0, -20)], [(0, -5)], None),
    "off-machine moved, safe": ([(0, -20)], [(0, -15)], None),
    "unchanged, at risk": ([(0, -5)], [(0, -5)], None),
    "unchanged, safe": ([(0, -20)], [(0, -20)], None),
    "ready exactly on the promised date": ([(0, -20)], [(5, -10)], None),
    "ready six hours after it": ([(0, -9.75)], [(5, -9.75)], (0, 5)),
    "moved earlier but still late": ([(0, -9)], [(-3, -9)], (0, -3)),
    "changed and unscheduled on both days": ([(None, -20)], [(None, -5)], (None, None)),
    "unchanged and unscheduled": ([(None, -5)], [(None, -5)], None),
    "schedule filled in": ([(None, -5)], [(5, -5)], (None, 5)),
    "schedule cleared": ([(0, -5)], [(None, -5)], (0, None)),
    "no off-machine date": ([(0, -5)], [(5, None)], None),
    "removed": ([(0, -5)], [], None),
    "added": ([], [(5, -5)], None),
    "both versions in one export": ([(0, -5), (5, -5)], [], (0, 5)),
    "old copies cancel each other": ([(0, -5), (0, -5)], [(5, -5)], None),
    "first pairs with last": ([(0, -5)], [(3, -5), (5, -5)], (0, 5)),
    "one survivor looks added": ([(0, -5)], [(0, -5), (5, -5)], None),
}


def make_stacked_exports(spark, previous, current):
    def make_export_df(lines):
        rows = [
            [row[name] for name in ("row_pos", *FIELDS)] for row in make_export(lines)
        ]
        return create_local_df(spark, rows[::-1], EXPORT_SCHEMA)

    return union_exports(make_export_df(previous), make_export_df(current))


@pytest.fixture(scope="module")
def reported_cases(spark):
    previous, current = (
        [
            line(1, *offsets, order_no=name)
            for name, case in CASES.items()
            for offsets in case[side]
        ]
        for side in (0, 1)
    )
    report = build_late_report(make_stacked_exports(spark, previous, current)).collect()
    return {
        row.order_no: (row.scheduled_date_old, row.scheduled_date_new) for row in report
    }


@pytest.mark.parametrize("name", CASES)
def test_reports_expected_schedule_change(reported_cases, name):
    expected_offsets = CASES[name][2]
    assert reported_cases.get(name) == (
        expected_offsets and tuple(map(near_promise, expected_offsets))
    )


def test_changed_context_excludes_line_but_unchanged_null_does_not(spark):
    changes = [
        {"promised_date": near_promise(1)},
        {"order_date": None},
        {"sales_id": "S01 "},
    ]
    previous = [line(i) for i in range(3)] + [line(9, sales_id=None)]
    current = [line(i, 5, **change) for i, change in enumerate(changes)]
    report = build_late_report(
        make_stacked_exports(spark, previous, current + [line(9, 5, sales_id=None)])
    )
    assert [row.line_no for row in report.collect()] == [9]


def test_rows_with_null_order_number_share_one_key(spark):
    def count_reported_lines(line_numbers):
        previous = [line(line_no, 0, order_no=None) for line_no in line_numbers]
        current = [line(line_no, 5, order_no=None) for line_no in line_numbers]
        return build_late_report(make_stacked_exports(spark, previous, current)).count()

    assert (count_reported_lines([1]), count_reported_lines([1, 2])) == (1, 0)


def test_sorts_by_code_point_with_nulls_last_and_ties_in_export_order(
    spark, as_if_large
):
    sales_ids = [None, "𠮷", "Ｓ", "s", "S", "S", ""]
    previous = [line(i, 0, sales_id=sales_id) for i, sales_id in enumerate(sales_ids)]
    current = [row | {"scheduled_date": near_promise(5)} for row in reversed(previous)]
    report = (
        build_late_report(make_stacked_exports(spark, previous, current))
        .orderBy("row_no")
        .collect()
    )
    assert [(row.row_no, row.line_no) for row in report] == [
        (i + 1, 6 - i) for i in range(7)
    ]


def test_lead_days_controls_risk_threshold(spark):
    exports = make_stacked_exports(spark, [line(1, 0, -12)], [line(1, 5, -12)])
    assert [
        build_late_report(exports, lead_days=days).count() for days in (12, 13)
    ] == [0, 1]


def test_change_pairs_supports_custom_column_roles(spark):
    schema = "seq bigint, sku string, shop string, price double"
    previous = create_local_df(spark, [(1, "a", "x", 1.0), (2, "b", "x", 2.0)], schema)
    current = create_local_df(spark, [(1, "a", "x", 1.5), (2, "b", "y", 2.5)], schema)
    roles = ColumnRoles(
        key=("sku",), context=("shop",), tracked=("price",), position=("seq",)
    )
    pairs = change_pairs(union_exports(previous, current), roles=roles)
    assert_same_rows(pairs.select("sku", "price_old", "price_new"), [("a", 1.0, 1.5)])


_LINES_STRATEGY = st.lists(
    st.builds(
        line,
        st.sampled_from([1, 2, None]),
        st.sampled_from([0, 5, None]),
        st.sampled_from([-10, -10 + timedelta(seconds=1) / timedelta(1), -5, None]),
        order_no=st.sampled_from(["A", "A_1", None]),
        sales_id=st.sampled_from(["S1", "S1", None]),
    ),
    min_size=6,
    max_size=14,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(previous=_LINES_STRATEGY, current=_LINES_STRATEGY)
def test_random_exports_match_brute_force(spark, previous, current):
    report = build_late_report(make_stacked_exports(spark, previous, current))
    assert_same_rows(report, brute_force.build_report(previous, current))
    assert difference(make_stacked_exports(spark, current, current)).isEmpty()
