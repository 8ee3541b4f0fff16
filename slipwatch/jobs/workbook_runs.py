"""The end-to-end daily pipeline, from raw workbooks to reports and outbox messages."""

import logging
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from slipwatch.jobs.ingest import workbook_errors_table
from slipwatch.jobs.notices import NoticeStore, run_daily_notice
from slipwatch.operators.calendar import collect_per_day, export_days
from slipwatch.operators.messages import NoticeSettings
from slipwatch.schema import ORDER_LINE_ROLES
from slipwatch.session import checkpoint, new_output_path
from slipwatch.sources.sinks import PartitionedTable
from slipwatch.sources.tables import read_table
from slipwatch.sources.workbooks import (
    RECEIPTS_SCHEMA,
    LoadedWorkbooks,
    compute_file_digests,
    load_workbooks,
    find_duplicate_files,
)

_log = logging.getLogger(__name__)

# A day's export is made of several files, so its rows are ordered by file first.
WORKBOOK_LINES = replace(ORDER_LINE_ROLES, position=("file_no", "file_id", "row_pos"))


class UnreadableExportError(Exception):
    """Raised when an export has no workbooks or one of them failed to load."""


def run_workbook_pair(
    previous: DataFrame | None,
    current: DataFrame,
    mailing_lists: DataFrame,
    run_date: date,
    output_dir: str,
    settings: NoticeSettings = NoticeSettings(),
    sheet: int | str = 0,
) -> DataFrame:
    """Run the daily job once on the current workbooks and return the day's messages.

    If ``previous`` is None, the stored baseline is used. Errors from both exports are recorded
    under ``run_date``. If a file is unreadable, nothing else is written.
    """

    def load_export(files: DataFrame) -> LoadedWorkbooks:
        files = files.withColumn("snapshot_date", lit(run_date))
        return load_workbooks(
            files, sheet, skip=find_duplicate_files(compute_file_digests(files))
        )

    old = None if previous is None else load_export(previous)
    new = load_export(current)
    exports = [old, new] if old else [new]
    errors = reduce(DataFrame.unionByName, (export.errors for export in exports))
    workbook_errors_table(current.sparkSession, output_dir).replace(errors, [run_date])
    if not all(export.is_whole() for export in exports):
        raise UnreadableExportError(
            f"A workbook is missing or unreadable; see {output_dir}/errors"
        )
    return run_daily_notice(
        old and old.lines,
        new.lines,
        mailing_lists,
        run_date,
        output_dir,
        settings,
        WORKBOOK_LINES,
    )


def run_workbook_days(
    files: DataFrame,
    mailing_lists: DataFrame,
    output_dir: str,
    settings: NoticeSettings = NoticeSettings(),
    sheet: int | str = 0,
) -> DataFrame:
    """Run the daily job for every day of ``files`` after the baseline; return all stored reports.

    A day's workbooks form its export, and files are deduplicated within each day. A day with an
    unreadable file is neither compared nor promoted, since its missing lines would also hide
    changes from the next run. No file is deleted: each gets a row in ``receipts/``, or in
    ``late_files/`` if the baseline had already reached its day when it arrived.
    """
    spark = files.sparkSession
    store = NoticeStore(spark, output_dir, WORKBOOK_LINES)
    receipts = PartitionedTable(spark, f"{output_dir}/receipts", RECEIPTS_SCHEMA)
    baseline = store.snapshots.baseline()
    if baseline:
        historical_files = files.filter(col("snapshot_date") <= baseline)
        _record_late_files(historical_files, receipts.read(), output_dir)
        files = files.filter(col("snapshot_date") > baseline)

    digests = compute_file_digests(files)
    # An interrupted run may have written output for days that no longer have any files.
    days = {
        *export_days(digests),
        *(day for day in receipts.days() if day > (baseline or date.min)),
    }
    loaded = load_workbooks(files, sheet, skip=find_duplicate_files(digests))
    workbook_errors_table(spark, output_dir).replace(loaded.errors, days)
    receipts.replace(loaded.receipts(digests), days)
    arrivals = _get_readable_day_arrivals(receipts.read(days))
    store.withdraw(days - arrivals.keys())
    store.notify_and_promote(loaded.lines, arrivals, baseline, mailing_lists, settings)
    return store.reports.read()


def workbook_daily_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily reports from raw workbooks. An unreadable export never becomes a baseline."""
    return run_workbook_days(
        read_table(spark, data_dir, "workbook_files"),
        read_table(spark, data_dir, "mailing_lists"),
        output_dir or new_output_path(spark, "workbook-runs"),
    )


def _get_readable_day_arrivals(receipts: DataFrame) -> dict[date, datetime]:
    """Return the latest file arrival time for each day with no failed files."""
    daily_stats = receipts.groupBy("snapshot_date").agg(
        F.max("arrived_at"), count_if(col("outcome") == "failed")
    )
    arrivals = {}
    for day, arrived_at, n_failed in collect_per_day(daily_stats):
        if n_failed:
            _log.warning(
                "Skipping the export of %s: %d unreadable workbook(s)", day, n_failed
            )
        else:
            arrivals[day] = arrived_at
    return arrivals


def _record_late_files(
    historical_files: DataFrame, receipts: DataFrame, output_dir: str
) -> None:
    late_files = checkpoint(
        historical_files.drop("content").join(receipts, "file_id", "left_anti")
    )
    table = PartitionedTable(
        late_files.sparkSession, f"{output_dir}/late_files", late_files.schema.toDDL()
    )
    table.replace(late_files, export_days(late_files))
