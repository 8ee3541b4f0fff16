"""Approximate queries that use mergeable sketches to avoid expensive exact aggregations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
    xxhash64,
)

from slipwatch.functions.keys import has_full_key, row_hash
from slipwatch.functions.rules import LEAD_DAYS, is_at_risk
from slipwatch.functions.times import days_between
from slipwatch.operators.calendar import export_days
from slipwatch.operators.joins import broadcast_if_small
from slipwatch.operators.timeline import find_schedule_changes
from slipwatch.schema import FIELDS, KEY_FIELDS
from slipwatch.session import checkpoint, create_local_df
from slipwatch.sources.tables import read_history

# Each sketch retains 2**13 hashes. Counts are exact up to that size, with about 1.1% standard
# error above it.
_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_lines(
    spark: SparkSession, data_dir: str, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Estimate distinct lines and at-risk lines per month and salesperson.

    A line appears in every export for a month, so row counts are a poor measure of workload. Counts
    are exact for small groups and within a few percent for large ones. Only sketches are shuffled.
    """

    def estimate_distinct(column: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_BITS))

    key_hash = xxhash64(*KEY_FIELDS)
    rows = read_history(spark, data_dir).filter(has_full_key())
    return rows.groupBy(
        trunc("snapshot_date", "month").alias("month_start"), "sales_id"
    ).agg(
        count("*").alias("row_count"),
        estimate_distinct(key_hash).alias("approx_lines"),
        estimate_distinct(when(is_at_risk(lead_days=lead_days), key_hash)).alias(
            "approx_at_risk_lines"
        ),
    )


def approx_slip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of schedule change size, in days, for each salesperson."""
    shift_days = days_between("scheduled_date_old", "scheduled_date")
    quantiles = percentile_approx(
        shift_days, list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    schedule_changes = find_schedule_changes(read_history(spark, data_dir))
    return schedule_changes.groupBy("sales_id").agg(
        count("*").alias("move_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def approx_export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each pair of exports to detect stale or misdated ones.

    The history is scanned once to build a sketch per day, and only the sketches are joined. The
    intersection is restricted to the union sketch's sample, so identical exports score exactly 1.
    """
    sketch = theta_sketch_agg(row_hash(FIELDS), _SKETCH_BITS).alias("sketch")
    sketches = checkpoint(
        read_history(spark, data_dir).groupBy("snapshot_date").agg(sketch)
    )
    days = export_days(sketches)
    later_days = F.filter(
        lit(days).cast("array<date>"), lambda day: day > col("date_a")
    )
    sketches = broadcast_if_small(sketches)
    pairs = (
        create_local_df(spark, zip(days), "date_a date")
        .withColumn("date_b", explode(later_days))
        .join(sketches.toDF("date_a", "a"), "date_a")
        .join(sketches.toDF("date_b", "b"), "date_b")
        .withColumn("either", theta_union("a", "b", _SKETCH_BITS))
    )
    intersection = theta_intersection(theta_intersection("a", "b"), "either")
    similarity = theta_sketch_estimate(intersection) / theta_sketch_estimate("either")
    return pairs.select("date_a", "date_b", similarity.alias("similarity"))
