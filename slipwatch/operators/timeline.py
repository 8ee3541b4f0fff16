"""Order line state history across exports.

Rows are deduplicated to one state per line and day before any window function runs, so each
window partition holds at most one row per export day, even for heavily duplicated keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, last, lead, lit, struct, when

from slipwatch.functions.columns import ColumnOrName, is_distinct_from
from slipwatch.functions.keys import has_full_key
from slipwatch.functions.rules import in_export_window
from slipwatch.operators.calendar import filter_by_days, with_calendar
from slipwatch.operators.dedup import keep_last
from slipwatch.schema import KEY_FIELDS, VALUE_FIELDS

HISTORY_ORDER = ("snapshot_date", "row_pos")


def select_line_rows(
    history: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Select the key, ordering columns and ``fields`` from history rows with a complete key."""
    return history.filter(has_full_key()).select(*KEY_FIELDS, *HISTORY_ORDER, *fields)


def get_daily_states(
    history: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Return one state per line and day, taking ``fields`` from its last row in that export."""
    rows = select_line_rows(history, fields)
    return keep_last(rows, ["snapshot_date", *KEY_FIELDS], ["row_pos"]).drop("row_pos")


def line_window() -> WindowSpec:
    """Return a window partitioned by line key and ordered by snapshot date."""
    return Window.partitionBy(*KEY_FIELDS).orderBy("snapshot_date")


def lag_over_line(column: ColumnOrName) -> Column:
    """Return ``column`` from the line's previous state, regardless of gaps between dates."""
    return lag(column).over(line_window())


def lead_over_line(column: ColumnOrName) -> Column:
    """Return ``column`` from the line's next state."""
    return lead(column).over(line_window())


def last_non_null(column: ColumnOrName, include_current: bool = False) -> Column:
    """Return the line's last non-null ``column`` before, or optionally at, the current state."""
    window = line_window().rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    return last(column, ignorenulls=True).over(window)


def find_schedule_changes(history: DataFrame) -> DataFrame:
    """Return states whose scheduled date changed from one non-null value to another."""
    states = get_daily_states(history, ["scheduled_date", "sales_id"])
    with_previous = states.withColumn(
        "scheduled_date_old", lag_over_line("scheduled_date")
    )
    return with_previous.filter(col("scheduled_date") != col("scheduled_date_old"))


def transitions(
    history: DataFrame, days: Sequence[date], fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Build a change record for each line between consecutive export ``days``.

    ``change_type`` is ``insert``, ``update``, ``unchanged`` or ``delete``. ``fields`` hold the
    new state, or the last known state for a delete. For lines present on both days, ``before``
    holds their fields as of ``previous_export``.
    """
    state = struct(*fields)
    states = with_calendar(
        get_daily_states(filter_by_days(history, days), fields), days
    )
    in_previous_export = lag_over_line("snapshot_date") == col("previous_export")
    compared_states = states.withColumns(
        {
            "before": when(in_previous_export, lag_over_line(state)),
            "leaves": is_distinct_from(lead_over_line("snapshot_date"), "next_export"),
        }
    )
    change_type = (
        when(col("is_exit"), "delete")
        .when(col("before").isNull(), "insert")
        .when(is_distinct_from("before", state), "update")
        .otherwise("unchanged")
    )
    delete_flags = when(col("leaves"), lit([False, True])).otherwise(lit([False]))

    def shift_date_on_delete(name: str, next_name: str) -> Column:
        return when(col("is_exit"), col(next_name)).otherwise(col(name)).alias(name)

    return compared_states.withColumn("is_exit", explode(delete_flags)).select(
        shift_date_on_delete("snapshot_date", "next_export"),
        shift_date_on_delete("previous_export", "snapshot_date"),
        change_type.alias("change_type"),
        *KEY_FIELDS,
        *fields,
        when(~col("is_exit"), col("before")).alias("before"),
    )


def classify_turnover() -> Column:
    """Classify transitions by turnover reason. Requires an ``order_date`` column.

    ``aged_out`` and ``newly_ordered`` are expected with a rolling one-month export window.
    ``vanished`` and ``backdated`` are unexpected, and include lines with a null order date.
    """
    is_delete = col("change_type") == "delete"
    is_insert = col("change_type") == "insert"
    is_new_order = col("order_date").cast("date") > col("previous_export")
    return (
        when(
            is_delete & col("order_date").isNotNull() & ~in_export_window(), "aged_out"
        )
        .when(is_delete, "vanished")
        .when(is_insert & is_new_order, "newly_ordered")
        .when(is_insert, "backdated")
        .otherwise("kept")
    )


def get_completion_times(completions: DataFrame) -> DataFrame:
    """Return the completion time of each line's latest batch as ``finished_at``."""
    completed_batches = completions.filter(
        has_full_key() & col("completed_at").isNotNull()
    )
    return completed_batches.groupBy(*KEY_FIELDS).agg(
        F.max("completed_at").alias("finished_at")
    )
