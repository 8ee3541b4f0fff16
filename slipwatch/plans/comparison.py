"""Queries for each stage of the diff between yesterday's and today's export.

Comparisons are null-safe, strings must match exactly, and the diff drops all copies of a
duplicated row.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slipwatch.functions.keys import line_key
from slipwatch.functions.rules import LEAD_DAYS, is_at_risk, is_rescheduled
from slipwatch.functions.times import calendar_days_between
from slipwatch.operators.calendar import filter_by_days
from slipwatch.operators.diff import NEW, OLD, change_pairs, difference, key_versions
from slipwatch.operators.profile import profile_columns
from slipwatch.operators.ranking import add_row_numbers
from slipwatch.schema import FIELDS, KEY_FIELDS, ORDER_LINE_ROLES
from slipwatch.sources.tables import read_export_pair, read_finished_days, read_history

_SCHEDULE_ONLY_ROLES = replace(
    ORDER_LINE_ROLES,
    context=(*ORDER_LINE_ROLES.context, "offline_date"),
    tracked=("scheduled_date",),
)


def snapshot_pair_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the baseline (side 0) and latest finished export (side 1), with row numbers and keys.

    Only these two days of the history are scanned.
    """
    days = read_finished_days(spark, data_dir)[-2:]
    side = when(col("snapshot_date").isin(days[-1:]), NEW).otherwise(OLD).cast("bigint")
    rows = filter_by_days(read_history(spark, data_dir), days).select(
        side.alias("side"), "snapshot_date", "row_pos", *FIELDS
    )
    return add_row_numbers(rows, ["side", "row_pos"], name="stack_no").withColumn(
        "pk", line_key()
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff input: every row of both exports, with its side and key."""
    return read_export_pair(spark, data_dir).withColumn("pk", line_key())


def symmetric_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added lines, removed lines and both versions of changed lines."""
    return difference(read_export_pair(spark, data_dir)).select(
        "side", "row_pos", *FIELDS, "pk"
    )


def added_removed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added and removed lines: rows whose key occurs exactly once in the diff.

    Most result from the rolling one-month window advancing, so the report excludes them. A key
    present in both exports also appears here if all its other rows were dropped as duplicates.
    """
    unpaired = key_versions(read_export_pair(spark, data_dir)).filter(
        col("row_count") == 1
    )
    change_type = when(col("side") == OLD, "removed").otherwise("added")
    return unpaired.select("pk", "new.*").select(
        "pk", change_type.alias("change_type"), "row_pos", *FIELDS
    )


def change_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full before and after row images for every key with a change in any field.

    Each key produces two rows, ``before`` and ``after``. Unlike ``changed_lines``, this includes
    changes to the promised date, order date and salesperson.
    """
    changed = key_versions(read_export_pair(spark, data_dir)).filter(
        col("row_count") > 1
    )
    images = changed.unpivot(
        "pk", [col("old").alias("before"), col("new").alias("after")], "image", "row"
    )
    return images.select(
        "pk", "image", *(f"row.{name}" for name in ("side", "row_pos", *FIELDS))
    )


def changed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed line with its old and new dates.

    Lines whose promised date, order date or salesperson also changed are not paired.
    """
    return change_pairs(read_export_pair(spark, data_dir)).drop("position")


def pair_schedule_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines where only the scheduled date changed, with ``offline_date`` unchanged."""
    return change_pairs(
        read_export_pair(spark, data_dir), roles=_SCHEDULE_ONLY_ROLES
    ).drop("position")


def rescheduled_lines(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return all rescheduled lines, at risk or not, with the direction and size of the change.

    ``movement`` is ``later``, ``earlier``, ``set``, ``cleared``, or ``unscheduled`` if both dates
    are null. The ``at_risk`` rows are exactly the lines in the daily report.
    """
    old_date = col("scheduled_date_old")
    new_date = col("scheduled_date_new")
    movement = (
        when(new_date > old_date, "later")
        .when(new_date < old_date, "earlier")
        .when(new_date.isNotNull(), "set")
        .when(old_date.isNotNull(), "cleared")
        .otherwise("unscheduled")
    )
    pairs = changed_lines(spark, data_dir).filter(is_rescheduled())
    return pairs.select(
        "pk",
        *KEY_FIELDS,
        "sales_id",
        old_date,
        new_date,
        movement.alias("movement"),
        calendar_days_between(old_date, new_date).alias("shift_days"),
        is_at_risk("offline_date_new", lead_days=lead_days).alias("at_risk"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data type and non-null count for each column of ``changed_lines``."""
    return profile_columns(changed_lines(spark, data_dir))
