"""Streaming version of the daily job, triggered by export completion markers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slipwatch.jobs.notices import NoticeStore
from slipwatch.operators.calendar import get_first_arrivals, get_on_time_exports
from slipwatch.operators.messages import NoticeSettings
from slipwatch.session import new_output_path
from slipwatch.sources.tables import read_history, read_table, stream_table
from slipwatch.streaming.runner import StreamJob


class NoticeStream(StreamJob):
    """Compares each completed export with the baseline, notifies, and advances the baseline.

    Markers are streamed instead of rows because a micro-batch of rows may hold a partial export.
    ``history`` and ``mailing_lists`` are called for each batch to pick up new files.
    An export whose marker arrives after a newer one's is skipped and recorded in ``late_exports/``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        history: Callable[[], DataFrame],
        mailing_lists: Callable[[], DataFrame],
        settings: NoticeSettings = NoticeSettings(),
    ):
        super().__init__(output_dir)
        self.store = NoticeStore(spark, output_dir)
        self._history = history
        self._mailing_lists = mailing_lists
        self._settings = settings

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of markers. Progress is tracked by manifest, not by batch ID."""
        arrivals = get_first_arrivals(batch_df)
        consumed_days = self.store.snapshots.consumed_days()
        baseline_date = max(consumed_days, default=None)
        on_time_arrivals = {
            day: arrivals[day] for day in get_on_time_exports(arrivals, baseline_date)
        }
        late_days = arrivals.keys() - {*on_time_arrivals, *consumed_days}
        self.store.record_late({day: arrivals[day] for day in late_days})
        self.store.notify_and_promote(
            self._history(),
            on_time_arrivals,
            baseline_date,
            self._mailing_lists(),
            self._settings,
        )

    def result(self) -> DataFrame:
        """Return all reports generated so far."""
        return self.store.reports.read()


def incremental_late_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: NoticeSettings = NoticeSettings(),
) -> DataFrame:
    """Run the daily job for each newly completed export, tolerating restarts and late exports."""
    job = NoticeStream(
        spark,
        output_dir or new_output_path(spark, "notice-stream"),
        partial(read_history, spark, data_dir),
        partial(read_table, spark, data_dir, "mailing_lists"),
        settings,
    )
    return job.catch_up(stream_table(spark, data_dir, "export_markers"))
