"""Tests for rendering the report as paginated HTML."""

from collections import defaultdict

import pytest

from slipwatch.operators.report import PageStyle
from slipwatch.plans.daily_report import html_report, salesperson_report_pages
from slipwatch.plans.daily_report_sql import LATE_CHANGES_SQL
from tests.support import brute_force
from tests.support.checks import assert_same_rows, run_sql
from tests.support.tables import make_export, line, write_tables

SHORT_PAGES = PageStyle(lines_per_page=3)


def collect_with_parsed_html(pages):
    return [
        (*row[:-1], brute_force.parse_html_table(row.html)) for row in pages.collect()
    ]


def write_rescheduled_lines(directory, count, **overrides):
    return write_tables(
        directory,
        previous_export=make_export(line(i, 0, **overrides) for i in range(count)),
        current_export=make_export(line(i, None, **overrides) for i in range(count)),
    )


def test_parsed_html_pages_match_report_rows(spark, data_dir):
    pages = brute_force.paginate(run_sql(data_dir, LATE_CHANGES_SQL).fetchall(), size=3)
    expected = [
        (page, rows[0][0], rows[-1][0], len(rows), brute_force.expected_cells(rows))
        for page, rows in pages.items()
    ]
    assert_same_rows(
        collect_with_parsed_html(html_report(spark, data_dir, style=SHORT_PAGES)),
        expected,
    )


def test_lines_are_grouped_and_renumbered_per_salesperson(spark, data_dir):
    lines_by_sales_id = defaultdict(list)
    for _, sales_id, *rest in sorted(run_sql(data_dir, LATE_CHANGES_SQL).fetchall()):
        lines_by_sales_id[sales_id].append(
            (len(lines_by_sales_id[sales_id]) + 1, sales_id, *rest)
        )
    expected = [
        (
            sales_id,
            page,
            len(rows),
            rows[0][3],
            rows[-1][3],
            brute_force.expected_cells(rows),
        )
        for sales_id, lines in lines_by_sales_id.items()
        for page, rows in brute_force.paginate(lines, size=3).items()
    ]
    pages = salesperson_report_pages(spark, data_dir, style=SHORT_PAGES)
    assert_same_rows(collect_with_parsed_html(pages), expected)


def test_default_page_size_is_1000_lines(spark, tmp_path, as_if_large):
    pages = html_report(spark, write_rescheduled_lines(tmp_path, 2_001)).drop("html")
    assert_same_rows(
        pages, [(1, 1, 1000, 1000), (2, 1001, 2000, 1000), (3, 2001, 2001, 1)]
    )


def test_cell_markup_is_escaped_unless_escaping_is_disabled(spark, tmp_path):
    data_dir = write_rescheduled_lines(tmp_path, 1, sales_id="<b>&amp;")
    escaped_html = html_report(spark, data_dir).first().html
    assert (
        "<td>&lt;b&gt;&amp;amp;</td>" in escaped_html
        and "text-align: center" in escaped_html
    )
    unescaped_df = html_report(
        spark, data_dir, style=PageStyle(date_pattern="d.M.", escape=False)
    )
    assert "<td><b>&amp;</td><td>1.3.</td>" in unescaped_df.first().html


def test_zero_page_size_is_rejected():
    with pytest.raises(ValueError):
        PageStyle(lines_per_page=0)
