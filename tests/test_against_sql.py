"""Check that every query expressible in plain SQL matches its reference SQL on each dataset."""

import pytest

from slipwatch.jobs import (
    backfill,
    backfill_sql,
    ingest,
    ingest_sql,
    line_tables,
    line_tables_sql,
    resume,
    resume_sql,
)
from slipwatch.plans import (
    comparison,
    comparison_sql,
    daily_report,
    daily_report_sql,
    export_checks,
    export_checks_sql,
    input_checks,
    input_checks_sql,
    line_history,
    line_history_sql,
    notice_history,
    notice_history_sql,
    rule_checks,
    rule_checks_sql,
)
from slipwatch.streaming import (
    line_streams,
    line_streams_sql,
    notice_stream,
    notice_stream_sql,
    workbook_streams,
    workbook_streams_sql,
)
from tests.support.checks import assert_matches_sql

REFERENCE_SQL = {
    backfill.history_late_changes: backfill_sql.HISTORY_LATE_CHANGES_SQL,
    backfill.snapshot_promote: backfill_sql.SNAPSHOT_MANIFEST_SQL,
    comparison.added_removed_lines: comparison_sql.ADDED_REMOVED_LINES_SQL,
    comparison.change_images: comparison_sql.CHANGE_IMAGES_SQL,
    comparison.changed_lines: comparison_sql.CHANGED_LINES_SQL,
    comparison.column_profile: comparison_sql.COLUMN_PROFILE_SQL,
    comparison.pair_schedule_only: comparison_sql.PAIR_SCHEDULE_ONLY_SQL,
    comparison.rescheduled_lines: comparison_sql.RESCHEDULED_LINES_SQL,
    comparison.snapshot_pair_scan: comparison_sql.SNAPSHOT_PAIR_SCAN_SQL,
    comparison.symmetric_difference: comparison_sql.SYMMETRIC_DIFFERENCE_SQL,
    comparison.union_snapshots: comparison_sql.UNION_SNAPSHOTS_SQL,
    daily_report.late_changes: daily_report_sql.LATE_CHANGES_SQL,
    daily_report.late_changes_key_only: daily_report_sql.LATE_CHANGES_KEY_ONLY_SQL,
    daily_report.recipient_addresses: daily_report_sql.RECIPIENT_ADDRESSES_SQL,
    daily_report.report_labels: daily_report_sql.REPORT_LABELS_SQL,
    export_checks.baseline_gate: export_checks_sql.BASELINE_GATE_SQL,
    export_checks.drop_repeated_rows: export_checks_sql.DROP_REPEATED_ROWS_SQL,
    export_checks.export_quality_audit: export_checks_sql.EXPORT_QUALITY_AUDIT_SQL,
    export_checks.key_spelling_variants: export_checks_sql.KEY_SPELLING_VARIANTS_SQL,
    export_checks.key_violations: export_checks_sql.KEY_VIOLATIONS_SQL,
    export_checks.window_turnover: export_checks_sql.WINDOW_TURNOVER_SQL,
    ingest.conform_columns: ingest_sql.CONFORM_COLUMNS_SQL,
    input_checks.header_audit: input_checks_sql.HEADER_AUDIT_SQL,
    input_checks.resent_workbooks: input_checks_sql.RESENT_WORKBOOKS_SQL,
    line_history.dedup_keep_first: line_history_sql.DEDUP_KEEP_FIRST_SQL,
    line_history.dedup_keep_last: line_history_sql.DEDUP_KEEP_LAST_SQL,
    line_history.dedup_keep_none: line_history_sql.DEDUP_KEEP_NONE_SQL,
    line_history.field_change_log: line_history_sql.FIELD_CHANGE_LOG_SQL,
    line_history.line_gaps: line_history_sql.LINE_GAPS_SQL,
    line_history.line_slip_summary: line_history_sql.LINE_SLIP_SUMMARY_SQL,
    line_history.most_rescheduled_orders: line_history_sql.MOST_RESCHEDULED_ORDERS_SQL,
    line_history.open_order_backlog: line_history_sql.OPEN_ORDER_BACKLOG_SQL,
    line_history.risk_backlog_trend: line_history_sql.RISK_BACKLOG_TREND_SQL,
    line_history.risk_episodes: line_history_sql.RISK_EPISODES_SQL,
    line_streams.stream_line_state: line_streams_sql.LINE_STATE_SQL,
    line_streams.stream_reschedule_events: line_streams_sql.RESCHEDULE_EVENTS_SQL,
    line_streams.stream_weekly_risk: line_streams_sql.WEEKLY_RISK_SQL,
    line_tables.baseline_upsert: line_tables_sql.BASELINE_UPSERT_SQL,
    line_tables.line_change_feed: line_tables_sql.LINE_CHANGE_FEED_SQL,
    line_tables.line_versions: line_tables_sql.LINE_VERSIONS_SQL,
    notice_history.daily_run_funnel: notice_history_sql.DAILY_RUN_FUNNEL_SQL,
    notice_history.late_export_restatement: notice_history_sql.LATE_EXPORT_RESTATEMENT_SQL,
    notice_history.notice_backtest: notice_history_sql.NOTICE_BACKTEST_SQL,
    notice_history.notice_cooldown: notice_history_sql.NOTICE_COOLDOWN_SQL,
    notice_history.salesperson_notice_rollup: notice_history_sql.SALESPERSON_NOTICE_ROLLUP_SQL,
    notice_history.week_over_week_late_changes: notice_history_sql.WEEK_OVER_WEEK_LATE_CHANGES_SQL,
    notice_stream.incremental_late_changes: notice_stream_sql.INCREMENTAL_LATE_CHANGES_SQL,
    resume.pending_inputs: resume_sql.PENDING_INPUTS_SQL,
    rule_checks.change_case_counts: rule_checks_sql.CHANGE_CASE_COUNTS_SQL,
    rule_checks.late_risk_lines: rule_checks_sql.LATE_RISK_LINES_SQL,
    rule_checks.lead_days_sweep: rule_checks_sql.LEAD_DAYS_SWEEP_SQL,
    rule_checks.order_risk_summary: rule_checks_sql.ORDER_RISK_SUMMARY_SQL,
    rule_checks.unreported_late_lines: rule_checks_sql.UNREPORTED_LATE_LINES_SQL,
    workbook_streams.stream_overdue_loads: workbook_streams_sql.OVERDUE_LOADS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])
