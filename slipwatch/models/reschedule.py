"""Predict which lines will be rescheduled in the next export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    rint,
    row_number,
    when,
)

from slipwatch.functions.columns import clamp, is_distinct_from
from slipwatch.functions.times import calendar_days_between
from slipwatch.models.logistic import fit_probability
from slipwatch.operators.calendar import export_days, with_calendar
from slipwatch.operators.joins import skew_safe_join
from slipwatch.operators.timeline import (
    line_window,
    get_daily_states,
    lead_over_line,
    lag_over_line,
)
from slipwatch.schema import KEY_FIELDS
from slipwatch.session import checkpoint
from slipwatch.sources.tables import read_history

TRAIN_BEFORE = date(2024, 2, 19)

# Smoothing prior: at this many expected reschedules, a salesperson's own rate and the overall rate
# have equal weight.
_PRIOR_MOVES = 5


def reschedule_forecast(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict whether a line will be rescheduled, one day before the report would show it.

    Trains only on features and labels dated before ``train_before``, and scores every daily line
    state from that date on. Schedules tend to follow the off-machine date, so the main feature is
    a change to that date that the schedule does not yet reflect. Features never use future rows.
    """
    history = read_history(spark, data_dir)
    states = checkpoint(_build_labelled_states(history, export_days(history)))
    is_training = (col("next_export") < train_before) & col(
        "rescheduled_next"
    ).isNotNull()
    log_lifts = _salesperson_log_lift(states.filter(is_training))
    states = skew_safe_join(
        states, log_lifts, ["sales_id"], spread_by=KEY_FIELDS, how="left"
    )
    probability = fit_probability(
        states.filter(is_training), "rescheduled_next", _features()
    )
    return states.filter(col("snapshot_date") >= train_before).select(
        "snapshot_date",
        *KEY_FIELDS,
        "rescheduled_next",
        probability.alias("probability"),
    )


def _build_labelled_states(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return each daily line state with its label and point-in-time features."""
    scheduled = col("scheduled_date")
    offline = col("offline_date")
    states = get_daily_states(history, ["scheduled_date", "offline_date", "sales_id"])
    row_num = row_number().over(line_window())
    in_next_export = lead_over_line("snapshot_date") == col("next_export")
    transitions = with_calendar(states, days).withColumns(
        {
            "rescheduled_next": when(
                in_next_export, is_distinct_from(lead_over_line(scheduled), scheduled)
            ),
            "schedule_moved": (row_num > 1)
            & is_distinct_from(lag_over_line(scheduled), scheduled),
            "offline_moved": coalesce(lag_over_line(offline) != offline, lit(False)),
        }
    )
    only_offline_moved = col("offline_moved") & ~col("schedule_moved")
    return transitions.select(
        "snapshot_date",
        "next_export",
        *KEY_FIELDS,
        "sales_id",
        "rescheduled_next",
        "schedule_moved",
        "offline_moved",
        lag_over_line(only_offline_moved).alias("was_unanswered"),
        scheduled.isNull().alias("unscheduled"),
        (count_if("schedule_moved").over(line_window()) / (row_num + 5)).alias(
            "move_rate"
        ),
        calendar_days_between(offline, scheduled).alias("buffer_days"),
        calendar_days_between("snapshot_date", offline).alias("days_ahead"),
    )


def _salesperson_log_lift(train_df: DataFrame) -> DataFrame:
    """Return the smoothed log ratio of each salesperson's reschedule rate to the overall rate."""
    counts = checkpoint(
        train_df.groupBy("sales_id").agg(
            count("*").alias("states"), count_if("rescheduled_next").alias("moves")
        )
    )
    base_rate = counts.agg(F.sum("moves") / F.sum("states")).scalar()
    lift = (col("moves") + _PRIOR_MOVES) / (col("states") * base_rate + _PRIOR_MOVES)
    return counts.select("sales_id", (rint(log(lift) * 10) / 10).alias("habit"))


def _features() -> dict[str, Column]:
    schedule_moved = col("schedule_moved")
    offline_moved = col("offline_moved")
    return {
        "unanswered": offline_moved & ~schedule_moved,
        "still_unanswered": col("was_unanswered") & ~schedule_moved & ~offline_moved,
        "just_moved": schedule_moved,
        "both_moved": schedule_moved & offline_moved,
        "no_schedule": col("unscheduled"),
        "just_cleared": col("unscheduled") & schedule_moved,
        "restlessness": rint(clamp(col("move_rate"), 0, 0.2) * 20) / 4,
        "tight_buffer": ceil(clamp(9 - col("buffer_days"), 0, 9) / 3),
        "fortnights_ahead": floor(clamp(col("days_ahead"), 0, 56) / 14),
        "salesperson_habit": col("habit"),
    }
