"""The daily job: compare an export with the baseline, notify, and make it the new baseline.

The write order makes the job safe to rerun after an interruption. Reports and messages are written
first and overwrite their date partition, so reruns are idempotent. The manifest is written last;
until it lists a day, the previous baseline remains in effect.
"""

import logging
from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slipwatch.operators.calendar import build_comparisons, filter_by_days
from slipwatch.operators.diff import union_exports
from slipwatch.operators.messages import OUTBOX_SCHEMA, NoticeSettings, compose_messages
from slipwatch.operators.report import (
    DATED_REPORT_SCHEMA,
    dated_reports,
    build_late_report,
)
from slipwatch.schema import LINE_SCHEMA, ORDER_LINE_ROLES, ColumnRoles
from slipwatch.session import create_local_df, new_output_path
from slipwatch.sources.sinks import PartitionedTable
from slipwatch.sources.snapshots import SnapshotStore
from slipwatch.sources.tables import conform_to_schema, read_table

_log = logging.getLogger(__name__)

LATE_EXPORTS_SCHEMA = "snapshot_date date, arrived_at timestamp_ntz, error string"


class NoticeStore:
    """The daily job's output folder: ``reports/``, ``outbox/`` and the export snapshot store."""

    def __init__(
        self, spark: SparkSession, folder: str, roles: ColumnRoles = ORDER_LINE_ROLES
    ):
        position_ddl = ", ".join(f"{name} bigint" for name in roles.position)
        self._spark, self._roles = spark, roles
        self.export_schema = f"{position_ddl}, {LINE_SCHEMA}"
        self.reports = PartitionedTable(spark, f"{folder}/reports", DATED_REPORT_SCHEMA)
        self.outbox = PartitionedTable(spark, f"{folder}/outbox", OUTBOX_SCHEMA)
        self.late_exports = PartitionedTable(
            spark, f"{folder}/late_exports", LATE_EXPORTS_SCHEMA
        )
        self.snapshots = SnapshotStore(
            spark, folder, f"snapshot_date date, {self.export_schema}"
        )

    def post_messages(
        self, days: Collection[date], mailing_lists: DataFrame, settings: NoticeSettings
    ) -> None:
        """Write messages for the stored reports of ``days`` to the outbox. No email is sent."""
        messages = compose_messages(self.reports.read(days), mailing_lists, settings)
        self.outbox.replace(messages, days)

    def messages_of(self, day: date) -> DataFrame:
        """Read one day's messages from the outbox."""
        return self.outbox.read([day]).drop("snapshot_date")

    def withdraw(self, days: Collection[date]) -> None:
        """Roll back an interrupted run's output for ``days`` that will not be promoted."""
        for table in (self.outbox, self.reports):
            table.replace(table.read([]), table.days().intersection(days))

    def record_late(self, arrivals: Mapping[date, datetime]) -> None:
        """Record each out-of-order export once, with its first arrival time."""
        days = sorted(arrivals.keys() - self.late_exports.days())
        for day in days:
            _log.warning("Skipping the export of %s: a newer one came first", day)
        errors = [(day, arrivals[day], "late_export") for day in days]
        self.late_exports.replace(
            create_local_df(self._spark, errors, LATE_EXPORTS_SCHEMA), days
        )

    def notify_and_promote(
        self,
        history: DataFrame,
        arrivals: Mapping[date, datetime],
        baseline: date | None,
        mailing_lists: DataFrame,
        settings: NoticeSettings,
    ) -> None:
        """Run the daily job for every export in ``arrivals``; all must be later than ``baseline``.

        A multi-day backlog takes the same small number of Spark jobs as a single day. If there is
        no baseline, the first export becomes the baseline without being compared.
        """
        days = sorted(arrivals)
        if not days:
            return
        baseline_days = [baseline] if baseline else []
        baseline_export = self.snapshots.exports.read(baseline_days)
        exports = baseline_export.unionByName(
            filter_by_days(history, days).select(*baseline_export.columns)
        )
        comparisons = build_comparisons([*baseline_days, *days])
        self.reports.replace(
            dated_reports(exports, comparisons, self._roles, settings.lead_days), days
        )
        self.post_messages(days, mailing_lists, settings)
        self.snapshots.promote(history, arrivals)


def run_daily_notice(
    previous: DataFrame | None,
    current: DataFrame,
    mailing_lists: DataFrame,
    run_date: date,
    output_dir: str,
    settings: NoticeSettings = NoticeSettings(),
    roles: ColumnRoles = ORDER_LINE_ROLES,
) -> DataFrame:
    """Run the daily job once for ``run_date`` and return that day's messages from the outbox.

    If ``previous`` is None, the current export is compared with the stored baseline. The manifest
    records the export as consumed, so rerunning a completed day is a no-op. An export older than
    the baseline produces no messages and is recorded in ``late_exports/``. Inputs are not modified.
    """
    store = NoticeStore(current.sparkSession, output_dir, roles)
    consumed_days = store.snapshots.consumed_days()
    if run_date in consumed_days:
        _log.info("The export of %s was consumed before; its messages stand", run_date)
        return store.messages_of(run_date)
    if consumed_days and run_date < consumed_days[-1]:
        store.withdraw([run_date])
        store.record_late({run_date: datetime.now()})
        return store.messages_of(run_date)

    baseline = None
    if previous is None:
        baseline = max(consumed_days, default=None)
        previous = store.snapshots.exports.read([baseline] if baseline else [])
    previous, current = (
        conform_to_schema(df, store.export_schema) for df in (previous, current)
    )
    report = build_late_report(
        union_exports(previous, current), roles=roles, lead_days=settings.lead_days
    )
    report = report.withColumn("baseline_date", lit(baseline).cast("date"))
    dated_export = current.withColumn("snapshot_date", lit(run_date))

    store.reports.replace_one(report, run_date)
    store.post_messages([run_date], mailing_lists, settings)
    store.snapshots.promote(dated_export, {run_date: datetime.now()})
    return store.messages_of(run_date)


def daily_notice_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2024, 3, 15),
) -> DataFrame:
    """Run the daily job on the previous and current exports and return the messages written.

    Neither table has a snapshot date, so pass the current export's date as ``run_date``.
    """
    return run_daily_notice(
        read_table(spark, data_dir, "previous_export"),
        read_table(spark, data_dir, "current_export"),
        read_table(spark, data_dir, "mailing_lists"),
        run_date,
        output_dir or new_output_path(spark, "daily-notice"),
    )
