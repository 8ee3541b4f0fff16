"""Batch queries that analyze past daily runs using the stored exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from slipwatch.functions.columns import is_distinct_from
from slipwatch.functions.keys import has_full_key
from slipwatch.functions.rules import LEAD_DAYS, is_at_risk, days_late, is_rescheduled
from slipwatch.operators.calendar import (
    RUN_KEY,
    RUN_SCHEMA,
    build_comparisons,
    get_first_arrivals,
    get_on_time_exports,
    join_days,
)
from slipwatch.operators.dedup import keep_last
from slipwatch.operators.diff import (
    NEW,
    OLD,
    filter_compared_exports,
    history_versions,
    is_pair,
    union_history_exports,
)
from slipwatch.operators.joins import null_safe_join
from slipwatch.operators.ranking import exact_median
from slipwatch.operators.report import dated_late_pairs, dated_reports
from slipwatch.operators.timeline import (
    HISTORY_ORDER,
    get_completion_times,
    select_line_rows,
)
from slipwatch.schema import KEY_FIELDS
from slipwatch.session import checkpoint, create_local_df
from slipwatch.sizing import small_shuffle_tasks
from slipwatch.sources.tables import read_finished_days, read_history, read_table


def week_over_week_late_changes(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Build each day's report using the latest export at least a week older as the baseline.

    Only net changes appear; a change reverted within the week is excluded.
    """
    runs = build_comparisons(read_finished_days(spark, data_dir), min_gap_days=7)
    return dated_reports(read_history(spark, data_dir), runs, lead_days=lead_days)


def daily_run_funnel(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return each daily run's per-stage counts and whether it triggers a notification.

    Useful for debugging an unexpected report size. Diff rows are grouped into ``single_keys``
    (added or removed) and ``changed_keys``, then filtered to ``paired``, ``rescheduled`` and
    ``reported``.
    """
    runs = build_comparisons(read_finished_days(spark, data_dir))
    history_df = read_history(spark, data_dir)
    exports_df = union_history_exports(history_df.select("snapshot_date"), runs)
    row_counts_df = exports_df.groupBy(*RUN_KEY).agg(
        count_if(col("side") == OLD).alias("old_rows"),
        count_if(col("side") == NEW).alias("new_rows"),
    )
    rescheduled = is_pair() & is_rescheduled("old.scheduled_date", "new.scheduled_date")
    at_risk = is_at_risk("new.offline_date", "new.promised_date", lead_days)
    stage_counts_df = (
        history_versions(history_df, runs)
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("row_count").alias("diff_rows"),
            count_if(col("row_count") == 1).alias("single_keys"),
            count_if(col("row_count") > 1).alias("changed_keys"),
            count_if(is_pair()).alias("paired"),
            count_if(rescheduled).alias("rescheduled"),
            count_if(rescheduled & at_risk).alias("reported"),
        )
    )
    with small_shuffle_tasks(filter_compared_exports(history_df, runs)):
        stage_counts_df = checkpoint(stage_counts_df)
    return (
        create_local_df(spark, runs, RUN_SCHEMA)
        .join(row_counts_df, list(RUN_KEY), "left")
        .join(stage_counts_df, list(RUN_KEY), "left")
        .fillna(0)
        .withColumn("notify", col("reported") > 0)
    )


def late_export_restatement(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Reconcile the live job's notices with those expected after late-arriving exports.

    Each correction is ``missed``, ``surplus`` or ``amended``. Runs that used the expected baseline
    cannot differ, so only the days around a late export are read.
    """
    arrivals = get_first_arrivals(read_table(spark, data_dir, "export_markers"))
    actual_runs = set(build_comparisons(get_on_time_exports(arrivals)))
    expected_runs = set(build_comparisons(sorted(arrivals)))
    affected_runs = sorted(actual_runs ^ expected_runs)
    notices_df = join_days(
        dated_late_pairs(
            read_history(spark, data_dir), affected_runs, lead_days=lead_days
        ),
        [(*run, run in actual_runs) for run in affected_runs],
        f"{RUN_SCHEMA}, was_sent boolean",
        on=list(RUN_KEY),
    )
    scheduled_dates = struct("scheduled_date_old", "scheduled_date_new")
    lines_df = notices_df.groupBy("snapshot_date", *KEY_FIELDS).agg(
        F.max(when(col("was_sent"), scheduled_dates)).alias("sent"),
        F.max(when(~col("was_sent"), scheduled_dates)).alias("due"),
    )
    correction = (
        when(col("sent").isNull(), "missed")
        .when(col("due").isNull(), "surplus")
        .otherwise("amended")
    )
    return lines_df.filter(is_distinct_from("sent", "due")).select(
        "snapshot_date",
        *KEY_FIELDS,
        correction.alias("correction"),
        col("sent.scheduled_date_old").alias("sent_old"),
        col("sent.scheduled_date_new").alias("sent_new"),
        col("due.scheduled_date_old").alias("due_old"),
        col("due.scheduled_date_new").alias("due_new"),
    )


def notice_cooldown(
    spark: SparkSession, data_dir: str, wait_days: int = 7, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Throttle past notices to at most one per line every ``wait_days`` days.

    The cooldown starts at the last sent notice and ignores suppressed ones, so each line's notices
    are processed sequentially. The collected array is bounded by one notice per line per day.
    """

    def apply_cooldown(acc: Column, day: Column) -> Column:
        in_cooldown = datediff(day, try_element_at(acc, lit(-1))) < wait_days
        return when(in_cooldown, acc).otherwise(array_append(acc, day))

    notice = struct("snapshot_date", "sales_id", "scheduled_date_new")
    lines_df = (
        _get_past_notices(spark, data_dir, lead_days)
        .groupBy(*KEY_FIELDS)
        .agg(sort_array(collect_list(notice)).alias("notices"))
    )
    notice_days = col("notices.snapshot_date")
    sent_days = aggregate(notice_days, array().cast("array<date>"), apply_cooldown)
    sent_indices = transform(
        sent_days, lambda day: array_position(notice_days, day) - 1
    )
    sent_df = lines_df.withColumn("places", sent_indices).select(
        "*", posexplode("places").alias("index", "place")
    )
    suppressed_count = col("place") - get("places", col("index") - 1) - 1
    return sent_df.withColumn("notice", col("notices")[col("place")]).select(
        "notice.snapshot_date",
        *KEY_FIELDS,
        "notice.sales_id",
        "notice.scheduled_date_new",
        (col("index") + 1).cast("bigint").alias("notice_no"),
        zeroifnull(suppressed_count).alias("held_before"),
    )


def salesperson_notice_rollup(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Roll up past notices by month and salesperson, with monthly subtotals and a grand total.

    The grand total is always present. ``rollup_level`` distinguishes totals from groups with a null
    ``sales_id``. Line and order counts are distinct within each group, and the median is exact.
    """
    notices_df = _get_past_notices(spark, data_dir, lead_days).select(
        trunc("snapshot_date", "month").alias("month_start"),
        "sales_id",
        *KEY_FIELDS,
        days_late("offline_date_new", lead_days=lead_days).alias("days_late"),
    )
    level = col("rollup_level")
    exploded_df = (
        checkpoint(notices_df)
        .withColumn("rollup_level", explode(lit(["salesperson", "month", "total"])))
        .withColumn("month_start", when(level != "total", col("month_start")))
        .withColumn("sales_id", when(level == "salesperson", col("sales_id")))
    )
    group_cols = ["rollup_level", "month_start", "sales_id"]
    orders_df = exploded_df.groupBy(*group_cols, "order_no").agg(
        count("*").alias("notices"), count_distinct(struct("line_no")).alias("lines")
    )
    zero_total_df = create_local_df(
        spark, [("total", 0, 0)], "rollup_level string, notices bigint, lines bigint"
    )
    orders_df = orders_df.unionByName(zero_total_df, allowMissingColumns=True)
    counts_df = orders_df.groupBy(*group_cols).agg(
        F.sum("notices").alias("notice_count"),
        F.sum("lines").alias("line_count"),
        count("order_no").alias("order_count"),
    )
    medians_df = exact_median(exploded_df, "days_late", group_cols, "median_days_late")
    return null_safe_join(counts_df, medians_df, group_cols, "left")


def notice_backtest(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Compute precision and recall of past notices against late completions, per salesperson.

    Lateness is based on the line's last exported promised date. Notices dated after completion
    are ignored.
    """
    history_df = select_line_rows(
        read_history(spark, data_dir), ["sales_id", "promised_date"]
    )
    latest_df = keep_last(history_df, KEY_FIELDS, HISTORY_ORDER).filter(
        col("promised_date").isNotNull()
    )
    first_notices_df = (
        _get_past_notices(spark, data_dir, lead_days)
        .filter(has_full_key())
        .groupBy(*KEY_FIELDS)
        .agg(F.min("snapshot_date").alias("warned_on"))
    )
    completions_df = get_completion_times(
        read_table(spark, data_dir, "line_completions")
    )
    lines_df = latest_df.join(completions_df, list(KEY_FIELDS)).join(
        first_notices_df, list(KEY_FIELDS), "left"
    )
    is_late = col("finished_at") > col("promised_date")
    was_warned = coalesce(
        col("warned_on") <= col("finished_at").cast("date"), lit(False)
    )
    true_positives = count_if(was_warned & is_late)
    return lines_df.groupBy("sales_id").agg(
        true_positives.alias("warned_late"),
        count_if(was_warned & ~is_late).alias("warned_on_time"),
        count_if(~was_warned & is_late).alias("unwarned_late"),
        count_if(~was_warned & ~is_late).alias("unwarned_on_time"),
        try_divide(true_positives, count_if(was_warned)).alias("notice_precision"),
        try_divide(true_positives, count_if(is_late)).alias("notice_recall"),
    )


def _get_past_notices(spark: SparkSession, data_dir: str, lead_days: int) -> DataFrame:
    """Return the lines of all past daily reports, avoiding the cost of assigning row numbers."""
    runs = build_comparisons(read_finished_days(spark, data_dir))
    return dated_late_pairs(read_history(spark, data_dir), runs, lead_days=lead_days)
