"""Coverage and sensitivity checks for the reporting rule, evaluated on the current export."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
    zeroifnull,
)

from slipwatch.functions.columns import all_of, is_distinct_from
from slipwatch.functions.keys import has_full_key, line_key
from slipwatch.functions.rules import (
    LEAD_DAYS,
    is_at_risk,
    completion_date,
    days_late,
    is_rescheduled,
)
from slipwatch.functions.times import days_between
from slipwatch.operators.dedup import keep_last
from slipwatch.operators.diff import NEW, OLD
from slipwatch.operators.joins import skew_safe_join, null_safe_join
from slipwatch.operators.report import find_late_changes
from slipwatch.schema import FIELDS, KEY_FIELDS, ORDER_LINE_ROLES, VALUE_FIELDS
from slipwatch.session import checkpoint, create_local_df
from slipwatch.sources.tables import read_export_pair, read_table

_CASE_FLAGS = ("schedule_changed", "offline_changed", "at_risk")


def late_risk_lines(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return current export rows at risk of missing their promised date, rescheduled or not."""
    at_risk_df = read_table(spark, data_dir, "current_export").filter(
        is_at_risk(lead_days=lead_days)
    )
    return at_risk_df.select(
        "row_pos",
        *FIELDS,
        completion_date(lead_days=lead_days).alias("completion_date"),
        days_late(lead_days=lead_days).alias("days_late"),
    )


def change_case_counts(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Count current lines for each of the eight cases in the rule's truth table.

    Only includes lines with a full key, exactly one row per export and unchanged context columns.
    """
    lines_df = _aggregate_sides_by_key(
        read_export_pair(spark, data_dir).filter(has_full_key())
    )
    valid_df = lines_df.filter(
        (col("old_rows") == 1) & (col("new_rows") == 1) & _context_matches()
    )
    at_risk = is_at_risk("new.offline_date", "new.promised_date", lead_days)
    rescheduled = is_distinct_from("old", "new") & is_rescheduled(
        "old.scheduled_date", "new.scheduled_date"
    )
    counts_df = valid_df.groupBy(
        is_distinct_from("old.scheduled_date", "new.scheduled_date").alias(
            "schedule_changed"
        ),
        is_distinct_from("old.offline_date", "new.offline_date").alias(
            "offline_changed"
        ),
        at_risk.alias("at_risk"),
    ).agg(
        count("*").alias("line_count"),
        count_if(rescheduled & at_risk).alias("reported_count"),
    )
    cases_df = create_local_df(
        spark,
        (
            (case_no, *flags)
            for case_no, flags in enumerate(product([True, False], repeat=3), start=1)
        ),
        "case_no bigint, schedule_changed boolean, offline_changed boolean, at_risk boolean",
    )
    case_counts_df = cases_df.join(counts_df, list(_CASE_FLAGS), "left").fillna(0)
    return case_counts_df.select(
        "case_no", *_CASE_FLAGS, "line_count", "reported_count"
    )


def unreported_late_lines(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return current at-risk rows that are missing from the report, with the reason for each.

    ``reason`` is the first match among ``null_key``, ``repeated_key``, ``new_line``,
    ``context_changed`` and, for lines that were not rescheduled, ``became_late`` or ``still_late``.
    """
    exports_df = read_export_pair(spark, data_dir)
    currently_at_risk = (col("side") == NEW) & is_at_risk(lead_days=lead_days)
    reason = (
        when(col("pk").isNull(), "null_key")
        .when(greatest("old_rows", "new_rows") > 1, "repeated_key")
        .when(col("old_rows") == 0, "new_line")
        .when(~_context_matches(), "context_changed")
        .when(
            ~is_at_risk("old.offline_date", "old.promised_date", lead_days),
            "became_late",
        )
        .otherwise("still_late")
    )
    at_risk_keys_df = _aggregate_sides_by_key(
        exports_df, bool_or(currently_at_risk).alias("risky")
    ).filter("risky")
    reported_df = find_late_changes(exports_df, lead_days=lead_days).select("pk")
    reasons_df = at_risk_keys_df.select("pk", reason.alias("reason"))
    unreported_df = null_safe_join(reasons_df, reported_df, ["pk"], "left_anti")
    at_risk_df = exports_df.filter(currently_at_risk).withColumn("pk", line_key())
    return skew_safe_join(
        at_risk_df, unreported_df, ["pk"], spread_by=["row_pos"]
    ).select(
        "row_pos", *KEY_FIELDS, "sales_id", "promised_date", "offline_date", "reason"
    )


def lead_days_sweep(
    spark: SparkSession, data_dir: str, max_lead_days: int = 30
) -> DataFrame:
    """Compute the daily report size for each lead time from 0 to ``max_lead_days``.

    The exports are compared only once. Each line, order and salesperson has a minimum lead time at
    which it is reported, and is counted for every lead time at or above that threshold.
    """
    slack_days = days_between("offline_date_new", "promised_date")
    measures = {
        "line_count": coalesce("pk", lit("no order")),
        "order_count": col("order_no"),
        "salesperson_count": col("sales_id"),
    }
    measure_map = map_from_arrays(lit(list(measures)), array(*measures.values()))
    threshold_counts_df = (
        find_late_changes(read_export_pair(spark, data_dir), lead_days=max_lead_days)
        .select(
            greatest(floor(slack_days) + 1, lit(0)).alias("enters_at"),
            explode(measure_map).alias("measure", "member"),
        )
        .filter(col("member").isNotNull())
        .groupBy("measure", "member")
        .agg(F.min("enters_at").alias("enters_at"))
        .groupBy("measure", "enters_at")
        .count()
    )
    lead_days_col = explode(sequence("enters_at", lit(max_lead_days))).alias(
        "lead_days"
    )
    exploded_df = threshold_counts_df.select("measure", "count", lead_days_col)
    totals_df = exploded_df.groupBy("lead_days").agg(*map(_sum_measure, measures))
    lead_days_df = create_local_df(
        spark, zip(range(max_lead_days + 1)), "lead_days bigint"
    )
    return lead_days_df.join(totals_df, "lead_days", "left").fillna(0)


def order_risk_summary(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return the at-risk line count and most delayed line for each order in the current report.

    Shows whether a reported line is its order's only at-risk line. Lines are deduplicated to their
    last row in the current export, and ties in days late are broken by the lowest line number.
    """
    reported_df = checkpoint(
        find_late_changes(read_export_pair(spark, data_dir), lead_days=lead_days)
        .filter(col("order_no").isNotNull())
        .groupBy("order_no")
        .agg(count("*").alias("reported_lines"))
    )
    current_df = read_table(spark, data_dir, "current_export")
    dates_df = current_df.select(
        *KEY_FIELDS, "row_pos", "promised_date", "offline_date"
    )
    matched_df = skew_safe_join(
        dates_df, reported_df.select("order_no"), ["order_no"], spread_by=["row_pos"]
    )
    lines_df = keep_last(matched_df, KEY_FIELDS, ["row_pos"])
    at_risk = is_at_risk(lead_days=lead_days)
    sort_key = struct(
        (-days_late(lead_days=lead_days)).alias("days_early"),
        col("line_no").isNull().alias("unnumbered"),
        "line_no",
    )
    orders_df = lines_df.groupBy("order_no").agg(
        count("*").alias("line_count"),
        count_if(at_risk).alias("at_risk_lines"),
        F.min(when(at_risk, sort_key)).alias("worst"),
    )
    return reported_df.join(orders_df, "order_no", "left").select(
        "order_no",
        "reported_lines",
        zeroifnull("line_count").alias("line_count"),
        zeroifnull("at_risk_lines").alias("at_risk_lines"),
        col("worst.line_no").alias("worst_line_no"),
        (-col("worst.days_early")).alias("worst_days_late"),
    )


def _aggregate_sides_by_key(exports_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each key's row count and values per export. The values assume a single row."""
    aggs = []
    for name, side in (("old", OLD), ("new", NEW)):
        matches_side = col("side") == side
        aggs.append(count_if(matches_side).alias(f"{name}_rows"))
        aggs.append(F.max(when(matches_side, struct(*VALUE_FIELDS))).alias(name))
    return exports_df.groupBy(line_key().alias("pk")).agg(*aggs, *extra_aggs)


def _context_matches() -> Column:
    old, new = col("old"), col("new")
    return all_of(old[name].eqNullSafe(new[name]) for name in ORDER_LINE_ROLES.context)


def _sum_measure(measure: str) -> Column:
    return F.sum(when(col("measure") == measure, col("count"))).alias(measure)
