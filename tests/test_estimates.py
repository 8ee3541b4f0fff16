"""Check that sketch-based estimates match the exact results within their error bounds."""

from itertools import combinations

import pytest

from slipwatch.operators.diff_sql import FIELDS
from slipwatch.operators.timeline_sql import LINE_ROWS_CTE, SCHEDULE_CHANGES_CTE
from slipwatch.plans.estimates import (
    approx_distinct_lines,
    approx_export_overlap,
    approx_slip_quantiles,
)
from tests.support.checks import assert_same_rows, run_sql
from tests.support.tables import (
    make_history,
    line,
    march,
    read_rows,
    write_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write exports with more distinct lines than a sketch can represent exactly."""
    initial = [line(i, 0, -5 - i % 9) for i in range(30_000)]
    rescheduled = [
        line(i, i % 3 * (i % 997) / 24, -5 - i % 9) for i in range(5_000, 40_000)
    ]
    exports = {
        march(1): initial,
        march(4): initial[::-1] + initial[:99],
        march(5): rescheduled,
    }
    return write_tables(
        tmp_path_factory.mktemp("large"), export_history=make_history(exports)
    )


@pytest.fixture(params=["sample", "messy", "empty", "large"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_line_estimates_are_within_tolerance(spark, data_dir):
    statement = f"""
        WITH {LINE_ROWS_CTE}
        SELECT date_trunc('month', snapshot_date)::DATE, sales_id, count(*),
               count(DISTINCT (order_no, line_no)),
               count(DISTINCT (order_no, line_no)) FILTER (at_risk)
        FROM line_rows GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in run_sql(data_dir, statement).fetchall()}
    estimates = {
        row[:3]: row[3:] for row in approx_distinct_lines(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimates[group] == pytest.approx(counts, rel=0.05)


def test_duplicates_and_file_layout_do_not_change_distinct_estimates(
    spark, large_dir, tmp_path
):
    rows = read_rows(large_dir, "export_history")
    for i, part in enumerate([rows[::-2], rows[-2::-2], rows[:20_000]]):
        write_rows(
            tmp_path / "export_history.parquet" / f"{i}.parquet", "export_history", part
        )
    expected, actual = (
        approx_distinct_lines(spark, str(path)) for path in (large_dir, tmp_path)
    )
    assert_same_rows(expected.drop("row_count"), actual.drop("row_count"))


def test_slip_quantiles_are_within_rank_error(spark, data_dir):
    statement = f"""
        WITH {SCHEDULE_CHANGES_CTE}
        SELECT sales_id, list((epoch_us(scheduled_date) - epoch_us(scheduled_date_old)) / 86400e6)
        FROM moves GROUP BY ALL"""
    slips_by_sales_id = dict(run_sql(data_dir, statement).fetchall())
    rows = approx_slip_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(sales_id, len(slips)) for sales_id, slips in slips_by_sales_id.items()],
    )
    for row in rows:
        slips = slips_by_sales_id[row.sales_id]
        assert min(slips) <= row.p50 <= row.p90 <= row.p99 <= max(slips)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert (
                sum(slip <= estimate for slip in slips) / len(slips) >= quantile - 0.005
            )
            assert (
                sum(slip < estimate for slip in slips) / len(slips) <= quantile + 0.005
            )


def test_export_overlap_approximates_jaccard_similarity(spark, data_dir):
    statement = (
        f"SELECT snapshot_date, list(({FIELDS})) FROM export_history GROUP BY ALL"
    )
    exports = {day: set(rows) for day, rows in run_sql(data_dir, statement).fetchall()}
    rows = approx_export_overlap(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], combinations(sorted(exports), 2))
    for date_a, date_b, similarity in rows:
        a, b = exports[date_a], exports[date_b]
        assert similarity == (
            1 if a == b else pytest.approx(len(a & b) / len(a | b), abs=0.05)
        )
