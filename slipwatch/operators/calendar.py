"""Helpers for listing export days and pairing them for comparison.

There is one export per day, so these lists scale with the date range, not the data volume. Passing
the dates as literals lets Spark prune the history to the days that a job needs.
"""

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from slipwatch.session import create_local_df

# A century of daily exports. More distinct dates than this indicates an invalid date column.
MAX_DAYS = 36_600

# The key columns that identify a comparison of two exports.
RUN_KEY = ("snapshot_date", "baseline_date")
RUN_SCHEMA = "snapshot_date date, baseline_date date"


class Comparison(NamedTuple):
    """An export day and the earlier baseline day it is compared against."""

    snapshot_date: date
    baseline_date: date


def collect_per_day(daily_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per day, raising if it exceeds ``MAX_DAYS`` rows."""
    rows = daily_df.limit(MAX_DAYS + 1).collect()
    if len(rows) > MAX_DAYS:
        raise ValueError(
            f"Found more than {MAX_DAYS} export days; check the snapshot_date column"
        )
    return rows


def export_days(df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        day for (day,) in collect_per_day(df.select("snapshot_date").distinct())
    )


def get_first_arrivals(markers: DataFrame) -> dict[date, datetime]:
    """Return the timestamp of each export's earliest completion marker."""
    return dict(
        collect_per_day(markers.groupBy("snapshot_date").agg(F.min("arrived_at")))
    )


def filter_by_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to the given export days. The predicate is pushed down to the scan."""
    return df.filter(col("snapshot_date").isin(sorted(set(days))))


def build_comparisons(days: Sequence[date], min_gap_days: int = 1) -> list[Comparison]:
    """Pair each of the ascending ``days`` with the latest one at least ``min_gap_days`` earlier."""
    if min_gap_days < 1:
        raise ValueError("An export must be compared with one of an earlier day")
    comparisons = []
    for day in days:
        n_earlier = bisect_right(
            days, day.toordinal() - min_gap_days, key=date.toordinal
        )
        if n_earlier:
            comparisons.append(Comparison(day, days[n_earlier - 1]))
    return comparisons


def get_on_time_exports(
    arrivals: Mapping[date, datetime], baseline: date | None = None
) -> list[date]:
    """Return the export days a live job processes, skipping any that arrive after a newer one."""
    accepted = []
    for day in sorted(arrivals, key=lambda day: (arrivals[day], day)):
        if baseline is None or day > baseline:
            accepted.append(day)
            baseline = day
    return accepted


def join_days(
    df: DataFrame,
    lookup_rows: Iterable[Sequence],
    schema: str,
    on: str | list[str] = "snapshot_date",
) -> DataFrame:
    """Join a per-day lookup table to ``df``.

    The lookup is broadcast: ``MAX_DAYS`` bounds it, and a shuffle would put each day in one task.
    """
    return df.join(broadcast(create_local_df(df.sparkSession, lookup_rows, schema)), on)


def with_calendar(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add each day's ``previous_export`` and ``next_export`` from the ascending ``days``."""
    calendar_rows = zip(days, [None, *days], [*days[1:], None])
    return join_days(
        df, calendar_rows, "snapshot_date date, previous_export date, next_export date"
    )
