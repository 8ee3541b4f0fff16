"""Arithmetic on ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, floor, substring_index

from slipwatch.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(20, 6)")


def interval_to_days(interval: Column) -> Column:
    """Convert a day-time interval to fractional 24-hour days."""
    return (_interval_to_seconds(interval) * _MICROS_PER_SECOND).cast("bigint") / (
        SECONDS_PER_DAY * _MICROS_PER_SECOND
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional 24-hour days."""
    return interval_to_days(as_column(end) - as_column(start))


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in calendar days, ignoring the time of day."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date")).cast(
        "bigint"
    )


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounded down."""
    return floor(_interval_to_seconds(as_column(end) - as_column(start))).cast("bigint")


def timestamp_text(moment: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which shifts times in a DST gap."""
    return substring_index(as_column(moment).cast("string"), ".", 1)
