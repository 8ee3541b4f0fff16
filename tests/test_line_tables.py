"""Tests for the persisted order line tables: upserts, the change feed and version history."""

import pytest

from slipwatch.jobs.line_tables import (
    MERGED_LINES_SCHEMA,
    baseline_upsert,
    line_change_feed,
    line_versions,
    lines_as_of,
    update_versions,
    upsert_export,
)
from slipwatch.jobs.line_tables_sql import BASELINE_UPSERT_SQL, LINE_VERSIONS_SQL
from slipwatch.operators import diff_sql, timeline_sql
from slipwatch.schema import FIELDS
from slipwatch.sources.sinks import VersionedTable
from slipwatch.sources.tables import read_finished_days, read_history, read_table
from tests.support.checks import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    stopped_after_writing,
)
from tests.support.tables import (
    PROMISED_DATE,
    make_export,
    line,
    near_promise,
    write_tables,
)


def query_states_for_day(data_dir, day):
    statement = (
        f"WITH {timeline_sql.DAILY_STATES_CTE} SELECT {diff_sql.FIELDS} FROM states"
    )
    return run_sql(data_dir, f"{statement} WHERE snapshot_date = '{day}'").fetchall()


def test_interrupted_upsert_leaves_previous_version_readable(
    spark, messy_dir, tmp_path
):
    output_dir = str(tmp_path)
    current_df = read_table(spark, messy_dir, "current_export")
    previous_rows = upsert_export(
        read_table(spark, messy_dir, "previous_export"), 0, output_dir
    ).collect()
    with stopped_after_writing("lines"):
        upsert_export(current_df, 1, output_dir)
    assert_same_rows(
        VersionedTable(spark, f"{output_dir}/lines", MERGED_LINES_SCHEMA).read(),
        previous_rows,
    )

    merged_df = baseline_upsert(spark, messy_dir, output_dir)
    assert_matches_sql(merged_df, messy_dir, BASELINE_UPSERT_SQL)
    assert_same_rows(
        merged_df.select(*FIELDS),
        upsert_export(current_df, 2, output_dir).select(*FIELDS),
    )


def test_rows_with_null_key_columns_are_quarantined(spark, messy_dir, tmp_path):
    baseline_upsert(spark, messy_dir, str(tmp_path))
    null_key_sql = (
        "SELECT side, row_pos FROM stacked WHERE order_no IS NULL OR line_no IS NULL"
    )
    expected = run_sql(
        messy_dir, f"WITH {diff_sql.TODAY_CTES} {null_key_sql}"
    ).fetchall()
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(quarantine.select("export_no", "row_pos"), expected)


def test_change_feed_replay_rebuilds_every_snapshot(spark, messy_dir):
    feed = line_change_feed(spark, messy_dir).collect()
    lines_by_key = {}
    for day in read_finished_days(spark, messy_dir):
        for row in (row for row in feed if row.snapshot_date == day):
            key = (row.order_no, row.line_no)
            assert (lines_by_key.pop(key, None) is None) == (
                row.change_type == "insert"
            )
            if row.change_type != "delete":
                lines_by_key[key] = row[2:]
        assert_same_rows(lines_by_key.values(), query_states_for_day(messy_dir, day))


@pytest.mark.parametrize(
    "steps",
    [
        pytest.param([slice(end) for end in (6, 7, 8, 9, 10, None)], id="in order"),
        pytest.param(
            [slice(3, -2, 2), slice(8, 9), slice(None), slice(None)], id="late exports"
        ),
    ],
)
def test_incremental_version_updates_match_full_rebuild(
    spark, messy_dir, tmp_path, steps
):
    history = read_history(spark, messy_dir)
    days = read_finished_days(spark, messy_dir)
    merged_days = set()
    for step in steps:
        new_days = sorted(set(days[step]) - merged_days)
        batch_df = history.filter(history.snapshot_date.isin(new_days))
        versions = update_versions(batch_df, days[step], str(tmp_path))
        merged_days.update(new_days)
    assert_matches_sql(versions, messy_dir, LINE_VERSIONS_SQL)


def test_versions_recover_from_interruption_and_support_as_of_queries(
    spark, messy_dir, tmp_path
):
    with stopped_after_writing("versions"):
        line_versions(spark, messy_dir, str(tmp_path))
    versions = line_versions(spark, messy_dir, str(tmp_path))
    for day in read_finished_days(spark, messy_dir)[::3]:
        assert_same_rows(
            lines_as_of(versions, day), query_states_for_day(messy_dir, day)
        )


def test_daily_upserts_are_incremental_and_idempotent(spark, tmp_path):
    exports = [
        [line(1), line(2), line(None, 0)],
        [line(1, 5), line(3), line(None, 1)],
        [line(1, 5), line(3, 7), line(4), line(None, 2)],
    ]

    def run_upsert(old_idx, new_idx):
        tables = {
            "previous_export": make_export(exports[old_idx]),
            "current_export": make_export(exports[new_idx]),
        }
        data_dir = write_tables(tmp_path / f"{old_idx}-{new_idx}", **tables)
        merged_rows = baseline_upsert(spark, data_dir, f"{tmp_path}/out").collect()
        return sorted(
            (r.line_no, (r.scheduled_date - PROMISED_DATE).days, r.action)
            for r in merged_rows
        )

    assert run_upsert(0, 1) == [
        (1, 5, "updated"),
        (2, 0, "retained"),
        (3, 0, "inserted"),
    ]
    expected = [
        (1, 5, "unchanged"),
        (2, 0, "retained"),
        (3, 7, "updated"),
        (4, 0, "inserted"),
    ]
    assert run_upsert(1, 2) == run_upsert(1, 2) == run_upsert(0, 1) == expected
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
    expected_quarantine = [(i, near_promise(i)) for i in range(3)]
    assert_same_rows(
        quarantine.select("export_no", "scheduled_date"), expected_quarantine
    )
    assert run_upsert(2, 1)[2:] == [(3, 0, "updated"), (4, 0, "retained")]
