"""Snapshot store for completed exports. Its manifest tracks the baseline for the next diff."""

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from slipwatch.operators.calendar import collect_per_day, filter_by_days
from slipwatch.schema import HISTORY_SCHEMA
from slipwatch.session import create_local_df
from slipwatch.sizing import small_shuffle_tasks
from slipwatch.sources.sinks import PartitionedTable, VersionedTable

_log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "snapshot_seq bigint, snapshot_date date, previous_date date, arrived_at timestamp_ntz, "
    "row_count bigint, is_baseline boolean"
)


class SnapshotStore:
    """Stores exports in ``snapshots/``, partitioned by date, and tracks them in ``manifest/``.

    An export is committed, and its input considered consumed, only once the manifest lists it.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str = HISTORY_SCHEMA):
        self._spark = spark
        self.exports = PartitionedTable(spark, f"{folder}/snapshots", schema)
        self.manifest = VersionedTable(spark, f"{folder}/manifest", MANIFEST_SCHEMA)
        self._version_read, self._entries_read = -1, {}

    def consumed_days(self) -> list[date]:
        """Return the dates of the committed exports in ascending order."""
        return sorted(self._entries())

    def baseline(self) -> date | None:
        """Return the date of the latest committed export, if any."""
        return max(self._entries(), default=None)

    def promote(
        self, history_df: DataFrame, arrival_times: Mapping[date, datetime]
    ) -> None:
        """Commit the exports in ``arrival_times``: write their rows, then update the manifest.

        Exports already in the manifest are skipped. Uncommitted rows left by an interrupted run
        are overwritten.
        """
        entries = self._entries()
        new_days = sorted(arrival_times.keys() - entries.keys())
        if not new_days:
            return
        new_df = filter_by_days(history_df, new_days)
        # Each write task sorts all its rows by date and writes one file per date. Rebalancing
        # bounds the rows and dates per task, and splits a large date across tasks.
        output_df = (
            new_df.hint("rebalance", "snapshot_date") if len(new_days) > 1 else new_df
        )
        with small_shuffle_tasks(new_df):
            self.exports.replace(output_df, new_days)
        row_counts = dict(
            collect_per_day(
                self.exports.read(new_days).groupBy("snapshot_date").count()
            )
        )
        self._write_manifest(
            entries
            | {day: (arrival_times[day], row_counts.get(day, 0)) for day in new_days}
        )

    def _entries(self) -> dict[date, tuple[datetime, int]]:
        """Return the manifest entries, cached by version since committed versions are immutable."""
        if (version := self.manifest.latest_version()) != self._version_read:
            rows = collect_per_day(self.manifest.read(version))
            entries = {
                row.snapshot_date: (row.arrived_at, row.row_count) for row in rows
            }
            self._version_read, self._entries_read = version, entries
        return self._entries_read

    def _write_manifest(self, entries: Mapping[date, tuple[datetime, int]]) -> None:
        days = sorted(entries)
        rows = [
            (snapshot_seq, day, previous_day, *entries[day], day == days[-1])
            for snapshot_seq, (day, previous_day) in enumerate(
                zip(days, [None, *days]), start=1
            )
        ]
        self.manifest.write(
            create_local_df(self._spark, rows, MANIFEST_SCHEMA).coalesce(1)
        )
        _log.info("The baseline is now the export of %s", days[-1])
