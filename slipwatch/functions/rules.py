"""Business rules for identifying at-risk and rescheduled order lines."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, lit, make_dt_interval

from slipwatch.functions.columns import ColumnOrName, as_column
from slipwatch.functions.times import days_between

# Assumed lead time in days between a line coming off the machine and being ready for delivery.
LEAD_DAYS = 10


def completion_date(
    offline_date: ColumnOrName = "offline_date", lead_days: int = LEAD_DAYS
) -> Column:
    """Return the expected completion time: the off-machine time plus ``lead_days``."""
    return as_column(offline_date) + make_dt_interval(lit(lead_days))


def is_at_risk(
    offline_date: ColumnOrName = "offline_date",
    promised_date: ColumnOrName = "promised_date",
    lead_days: int = LEAD_DAYS,
) -> Column:
    """Return true if completion is strictly after the promised date; false if either is null."""
    offline_date = as_column(offline_date)
    promised_date = as_column(promised_date)
    has_both_dates = offline_date.isNotNull() & promised_date.isNotNull()
    return has_both_dates & (completion_date(offline_date, lead_days) > promised_date)


def days_late(
    offline_date: ColumnOrName = "offline_date",
    promised_date: ColumnOrName = "promised_date",
    lead_days: int = LEAD_DAYS,
) -> Column:
    """Return fractional days from the promised date to expected completion; negative if early."""
    return days_between(promised_date, completion_date(offline_date, lead_days))


def is_rescheduled(
    old_date: ColumnOrName = "scheduled_date_old",
    new_date: ColumnOrName = "scheduled_date_new",
) -> Column:
    """Return true unless both scheduled dates are non-null and equal.

    A changed line counts even if both dates are null, because its schedule cannot be verified.
    """
    return coalesce(as_column(old_date) != as_column(new_date), lit(True))


def in_export_window(
    order_date: ColumnOrName = "order_date",
    snapshot_date: ColumnOrName = "snapshot_date",
) -> Column:
    """Return true for orders the export should contain, given its one-calendar-month lookback."""
    window_start = add_months(snapshot_date, -1).cast("timestamp_ntz")
    return coalesce(as_column(order_date) >= window_start, lit(False))
