"""Queries on order line change history and its impact per salesperson.

A line's daily state is its last row in that day's export.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from slipwatch.functions.columns import is_distinct_from, conditional_array
from slipwatch.functions.keys import line_key
from slipwatch.functions.rules import LEAD_DAYS, is_at_risk
from slipwatch.functions.times import calendar_days_between, timestamp_text
from slipwatch.operators.calendar import export_days, join_days, filter_by_days
from slipwatch.operators.dedup import keep_first, keep_last, keep_unique
from slipwatch.operators.timeline import (
    HISTORY_ORDER,
    line_window,
    get_daily_states,
    get_completion_times,
    lead_over_line,
    last_non_null,
    lag_over_line,
    find_schedule_changes,
)
from slipwatch.schema import FIELD_TYPES, FIELDS, KEY_FIELDS, VALUE_FIELDS
from slipwatch.sources.tables import read_history, read_table

_RISK_FIELDS = ("promised_date", "offline_date", "sales_id")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record for each line. Rows with a null order number share one key."""
    return keep_first(_read_keyed_history(spark, data_dir), ["pk"], HISTORY_ORDER)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each line. Rows with a null order number share one key."""
    return keep_last(_read_keyed_history(spark, data_dir), ["pk"], HISTORY_ORDER)


def dedup_keep_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose key occurs once and cannot be paired: new, withdrawn or mistyped lines."""
    return keep_unique(_read_keyed_history(spark, data_dir), ["pk"])


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of all field changes, including those excluded from the report.

    Returns one row per line, day and changed field, with the old and new values as strings. Each
    state is compared with the line's previous state, regardless of the gap between them.
    """

    def build_change_entry(field: str) -> tuple[Column, Column]:
        old, new = col("before")[field], col(field)
        as_text = timestamp_text if FIELD_TYPES[field] == "timestamp_ntz" else lit
        entry = struct(
            lit(field).alias("column_name"),
            as_text(old).alias("old_value"),
            as_text(new).alias("new_value"),
        )
        return is_distinct_from(old, new), entry

    states_df = get_daily_states(read_history(spark, data_dir)).withColumns(
        {
            "previous_date": lag_over_line("snapshot_date"),
            "before": lag_over_line(struct(*VALUE_FIELDS)),
        }
    )
    changes = conditional_array(map(build_change_entry, VALUE_FIELDS))
    changed_df = states_df.filter(col("before") != struct(*VALUE_FIELDS))
    return changed_df.select(
        *KEY_FIELDS, "snapshot_date", "previous_date", inline(changes)
    )


def line_gaps(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Find gaps in each line's export history, which can hide changes from the daily diff.

    Returns one row per gap. ``hidden_late_change`` flags a line that reappeared rescheduled and at
    risk, a change that was never reported.
    """
    history_df = read_history(spark, data_dir)
    states_df = get_daily_states(
        history_df, ["promised_date", "scheduled_date", "offline_date"]
    )
    schedule_changed = is_distinct_from(
        lag_over_line("scheduled_date"), "scheduled_date"
    )
    indexed_days = enumerate(export_days(history_df))
    gaps_df = join_days(
        states_df, indexed_days, "export_no bigint, snapshot_date date"
    ).select(
        *KEY_FIELDS,
        lag_over_line("snapshot_date").alias("last_seen"),
        col("snapshot_date").alias("returned_on"),
        (col("export_no") - lag_over_line("export_no") - 1).alias("missed_exports"),
        lag_over_line("scheduled_date").alias("scheduled_date_old"),
        col("scheduled_date").alias("scheduled_date_new"),
        (schedule_changed & is_at_risk(lead_days=lead_days)).alias(
            "hidden_late_change"
        ),
    )
    return gaps_df.filter(col("missed_exports") > 0)


def line_slip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each line's schedule changes: counts by direction and net slip in days.

    Null scheduled dates are skipped. A reversal is a change that reverts the previous one.
    """
    scheduled = col("scheduled_date")
    previous = col("earlier")
    states_df = (
        get_daily_states(read_history(spark, data_dir), ["scheduled_date", "sales_id"])
        .withColumn("earlier", last_non_null(scheduled))
        .withColumn(
            "before_last_move", last_non_null(when(scheduled != previous, previous))
        )
    )
    is_reversal = (scheduled != previous) & (scheduled == col("before_last_move"))
    sort_key = when(scheduled.isNotNull(), col("snapshot_date"))
    first_scheduled = min_by(scheduled, sort_key)
    last_scheduled = max_by(scheduled, sort_key)
    return states_df.groupBy(*KEY_FIELDS).agg(
        max_by("sales_id", "snapshot_date").alias("sales_id"),
        count("*").alias("export_count"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        count_if(scheduled > previous).alias("later_moves"),
        count_if(scheduled < previous).alias("earlier_moves"),
        count_if(is_reversal).alias("reversals"),
        calendar_days_between(first_scheduled, last_scheduled).alias("net_slip_days"),
    )


def most_rescheduled_orders(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each salesperson's ``top`` orders, ranked by number of days with a schedule change.

    Spark applies the top-N limit within each task before shuffling by salesperson.
    """
    orders_df = (
        find_schedule_changes(read_history(spark, data_dir))
        .groupBy("sales_id", "order_no")
        .agg(
            count_distinct("snapshot_date").alias("move_days"),
            count("*").alias("move_count"),
            count_distinct("line_no").alias("lines_moved"),
        )
    )
    rank_window = Window.partitionBy("sales_id").orderBy(
        desc("move_days"), desc("move_count"), "order_no"
    )
    ranked_df = orders_df.withColumn("rank_no", row_number().over(rank_window))
    return ranked_df.filter(col("rank_no") <= top).select(
        "sales_id",
        col("rank_no").cast("bigint").alias("rank_no"),
        "order_no",
        "move_days",
        "move_count",
        "lines_moved",
    )


def risk_episodes(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return each line's contiguous at-risk periods and their outcomes.

    The outcome is ``caught_up`` (production recovered), ``promise_moved`` (the promised date
    changed), ``open`` (still at risk) or ``unknown`` (a date became null).
    """
    at_risk = is_at_risk(lead_days=lead_days)
    at_risk_df = (
        get_daily_states(read_history(spark, data_dir), _RISK_FIELDS)
        .withColumns(
            {
                "state_no": row_number().over(line_window()).cast("bigint"),
                "is_start": is_distinct_from(lag_over_line(at_risk), lit(True)),
                "next": lead_over_line(struct("offline_date", "promised_date")),
            }
        )
        .filter(at_risk)
    )
    start = when(col("is_start"), struct("snapshot_date", "state_no", "sales_id"))
    episodes_df = at_risk_df.withColumn(
        "start", last_non_null(start, include_current=True)
    ).filter(~is_at_risk("next.offline_date", "next.promised_date", lead_days))
    outcome = (
        when(col("next").isNull(), "open")
        .when(
            col("next.offline_date").isNull() | col("next.promised_date").isNull(),
            "unknown",
        )
        .when(~is_at_risk("next.offline_date", "promised_date", lead_days), "caught_up")
        .otherwise("promise_moved")
    )
    return episodes_df.select(
        *KEY_FIELDS,
        col("start.snapshot_date").alias("start_date"),
        col("snapshot_date").alias("end_date"),
        (col("state_no") - col("start.state_no") + 1).alias("export_count"),
        "start.sales_id",
        outcome.alias("outcome"),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open lines per salesperson and export day, including lines no longer exported.

    A line stays open until its last batch is completed, even after it leaves the export's rolling
    one-month window. It then counts as ``unwatched`` and cannot be reported, even if overdue. Its
    salesperson and promised date come from its last exported row.

    Each state is valid until the line's next state. States with the same validity interval and
    overdue date are pre-aggregated before being exploded into one row per day.
    """
    history_df = read_history(spark, data_dir)
    days = export_days(history_df)
    completions_df = get_completion_times(
        read_table(spark, data_dir, "line_completions")
    )
    states_df = (
        get_daily_states(history_df, ["sales_id", "promised_date"])
        .withColumn("until", date_sub(lead_over_line("snapshot_date"), 1))
        .withColumnRenamed("snapshot_date", "seen_on")
        .join(completions_df, list(KEY_FIELDS), "left")
    )
    valid_to = least("until", to_date("finished_at"), lit(max(days, default=None)))
    overdue_from = greatest("seen_on", date_add("promised_date", 1))
    ends_overdue = col("promised_date").isNotNull() & (overdue_from <= valid_to)
    intervals_df = (
        states_df.withColumns(
            {"until": valid_to, "overdue_from": when(ends_overdue, overdue_from)}
        )
        .filter(col("seen_on") <= col("until"))
        .groupBy("sales_id", "seen_on", "until", "overdue_from")
        .agg(count("*").alias("lines"), F.min("promised_date").alias("promise"))
    )
    is_unwatched = col("snapshot_date") > col("seen_on")
    is_overdue = col("snapshot_date") >= col("overdue_from")

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    daily_df = intervals_df.withColumn(
        "snapshot_date", explode(sequence("seen_on", "until"))
    )
    return (
        filter_by_days(daily_df, days)
        .groupBy("snapshot_date", "sales_id")
        .agg(
            F.sum("lines").alias("open_lines"),
            count_lines_if(is_unwatched).alias("unwatched_lines"),
            count_lines_if(is_overdue).alias("overdue_lines"),
            count_lines_if(is_unwatched & is_overdue).alias("unwatched_overdue_lines"),
            F.min(when(is_overdue, col("promise"))).alias("oldest_overdue_promise"),
        )
    )


def risk_backlog_trend(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Count at-risk lines per salesperson and day, with the daily change and a rolling share.

    ``share_7d`` is the share of at-risk lines over that day and the six preceding calendar days.
    """
    daily_df = (
        get_daily_states(read_history(spark, data_dir), _RISK_FIELDS)
        .groupBy("snapshot_date", "sales_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_at_risk(lead_days=lead_days)).alias("at_risk_lines"),
        )
    )
    sales_window = Window.partitionBy("sales_id").orderBy("day_no")
    window_7d = sales_window.rangeBetween(-6, 0)
    return daily_df.withColumn("day_no", unix_date("snapshot_date")).select(
        *daily_df.columns,
        (col("at_risk_lines") - lag("at_risk_lines").over(sales_window)).alias(
            "at_risk_change"
        ),
        (
            F.sum("at_risk_lines").over(window_7d) / F.sum("line_count").over(window_7d)
        ).alias("share_7d"),
    )


def _read_keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = read_history(spark, data_dir)
    return history_df.select(
        line_key().alias("pk"), "row_pos", "snapshot_date", *FIELDS
    )
