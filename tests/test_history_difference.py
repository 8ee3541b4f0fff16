"""Check that diffing history in blocks matches diffing each export pair, with less shuffling."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit

from slipwatch.operators.calendar import RUN_KEY, build_comparisons
from slipwatch.operators.diff import (
    difference,
    history_difference,
    union_history_exports,
)
from slipwatch.schema import ColumnRoles
from slipwatch.sources.tables import read_finished_days, read_history
from tests.support.checks import assert_same_rows, settings

ROLES = ColumnRoles(key=("item",), context=(), tracked=("price",))
DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(34)]
ROWS_PER_DAY = 300


def make_partitioned_history(spark, item_col):
    """Build a history of unchanged rows, one partition per day so no days are combined map-side."""
    day_offset = (col("id") / ROWS_PER_DAY).cast("int")
    return spark.range(0, len(DAYS) * ROWS_PER_DAY, numPartitions=len(DAYS)).select(
        col("id").alias("row_pos"),
        date_add(lit(DAYS[0]), day_offset).alias("snapshot_date"),
        item_col.alias("item"),
        lit(1).alias("price"),
    )


def get_shuffle_records_written(spark, history):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        diff_df = history_difference(history, build_comparisons(DAYS), ROLES)
        assert diff_df.collect() == []
    node = diff_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleRecordsWritten").value()


@pytest.mark.parametrize("gap_days", [1, 7])
def test_block_diff_matches_pairwise_diff(spark, data_dir, gap_days):
    history = read_history(spark, data_dir)
    comparisons = build_comparisons(read_finished_days(spark, data_dir), gap_days)
    unioned_df = union_history_exports(history, comparisons)
    assert_same_rows(
        history_difference(history, comparisons), difference(unioned_df, RUN_KEY)
    )


def test_only_block_boundary_exports_are_shuffled_twice(spark):
    history = make_partitioned_history(spark, col("id") % ROWS_PER_DAY)
    assert get_shuffle_records_written(spark, history) == (len(DAYS) + 2) * ROWS_PER_DAY


def test_duplicates_are_aggregated_before_shuffle(spark):
    assert (
        get_shuffle_records_written(spark, make_partitioned_history(spark, lit(7)))
        == len(DAYS) + 2
    )
