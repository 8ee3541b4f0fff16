"""Backfill the daily job's tables from the full export history.

The three jobs can share one output directory, which the daily job can then resume from.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipwatch.functions.rules import LEAD_DAYS
from slipwatch.jobs.notices import NoticeStore
from slipwatch.operators.calendar import build_comparisons, get_first_arrivals
from slipwatch.operators.messages import NoticeSettings
from slipwatch.operators.report import dated_reports
from slipwatch.session import new_output_path
from slipwatch.sources.snapshots import SnapshotStore
from slipwatch.sources.tables import read_finished_days, read_history, read_table


def backfill_reports(
    history: DataFrame,
    days: Sequence[date],
    store: NoticeStore,
    lead_days: int = LEAD_DAYS,
) -> None:
    """Overwrite the report partition for each day after the first, even if the report is empty."""
    store.reports.replace(
        dated_reports(history, build_comparisons(days), lead_days=lead_days), days[1:]
    )


def history_late_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Backfill the daily reports from consecutive completed exports, partitioned by day.

    Weekends do not count as gaps, and an empty export still becomes the baseline. A line missing
    from one export is never matched between the exports before and after it.
    """
    store = NoticeStore(spark, output_dir or new_output_path(spark, "reports"))
    days = read_finished_days(spark, data_dir)
    backfill_reports(read_history(spark, data_dir), days, store, lead_days)
    return store.reports.read(days[1:])


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: NoticeSettings = NoticeSettings(),
) -> DataFrame:
    """Backfill the outbox with the messages for every past daily run and mailing list.

    Each list receives the full report, one message per page. Days with an empty report and lists
    without recipients produce no messages.
    """
    store = NoticeStore(spark, output_dir or new_output_path(spark, "outbox"))
    days = read_finished_days(spark, data_dir)
    backfill_reports(read_history(spark, data_dir), days, store, settings.lead_days)
    store.post_messages(
        days[1:], read_table(spark, data_dir, "mailing_lists"), settings
    )
    return store.outbox.read(days[1:])


def snapshot_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote every completed export to the snapshot store and return the numbered manifest."""
    store = SnapshotStore(spark, output_dir or new_output_path(spark, "snapshots"))
    markers = read_table(spark, data_dir, "export_markers")
    store.promote(read_history(spark, data_dir), get_first_arrivals(markers))
    return store.manifest.read()
