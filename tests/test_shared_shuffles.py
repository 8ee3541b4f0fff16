"""Tests for shuffle reuse across steps with the same grouping key, and for hot-key skew."""

from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from slipwatch.operators.calendar import RUN_KEY, build_comparisons
from slipwatch.operators.diff import union_history_exports
from slipwatch.operators.report import (
    dated_late_pairs,
    dated_reports,
    build_late_report,
)
from slipwatch.plans.notice_history import notice_backtest
from slipwatch.plans.notice_history_sql import NOTICE_BACKTEST_SQL
from slipwatch.sources.tables import read_finished_days, read_history
from slipwatch.streaming.line_streams import RescheduleEventStream
from slipwatch.streaming.line_streams_sql import RESCHEDULE_EVENTS_SQL
from tests.support.checks import assert_matches_sql, assert_same_rows, settings
from tests.support.tables import march, read_rows, write_tables

DAYS = [march(1) + timedelta(days) for days in range(20)]
LINE_COUNT = 2_000
SPLIT_COUNT = 4


def make_rescheduled_history(spark, order_no="id % 1000", line_no=f"id % {LINE_COUNT}"):
    """Build a synthetic export history of at-risk lines that are rescheduled every day."""
    return spark.range(0, len(DAYS) * LINE_COUNT, numPartitions=SPLIT_COUNT).selectExpr(
        "id AS row_pos",
        f"date_add(DATE '{DAYS[0]}', int(id div {LINE_COUNT})) AS snapshot_date",
        f"string({order_no}) AS order_no",
        f"bigint({line_no}) AS line_no",
        "TIMESTAMP_NTZ '2024-04-20' AS promised_date",
        f"TIMESTAMP_NTZ '2024-04-20' + make_dt_interval(int(id div {LINE_COUNT})) AS scheduled_date",
        "TIMESTAMP_NTZ '2024-03-01' AS order_date",
        "'S01' AS sales_id",
        "TIMESTAMP_NTZ '2024-04-15' AS offline_date",
    )


def get_shuffle_records_written(node):
    """Return the number of records written by each shuffle in an executed plan."""
    metric = node.metrics().get("shuffleRecordsWritten")
    children = (node.children().apply(i) for i in range(node.children().size()))
    child_counts = [
        count for child in children for count in get_shuffle_records_written(child)
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def measure_shuffles_before_checkpoint(spark, job, *args):
    """Run a job and return the record count of each shuffle upstream of its first checkpoint."""
    with (
        settings(spark, {"spark.sql.adaptive.enabled": "false"}),
        mock.patch.object(
            DataFrame, "checkpoint", autospec=True, side_effect=DataFrame.checkpoint
        ) as checkpoint_spy,
    ):
        job(*args)
    (df,) = checkpoint_spy.call_args_list[0].args
    return get_shuffle_records_written(df._jdf.queryExecution().executedPlan())


def measure_comparison_shuffles(spark, compare, history_df):
    return measure_shuffles_before_checkpoint(
        spark, compare, history_df, build_comparisons(DAYS, min_gap_days=7)
    )


@pytest.mark.parametrize("compare", [dated_late_pairs, dated_reports])
def test_history_rows_are_shuffled_once(spark, compare):
    assert measure_comparison_shuffles(
        spark, compare, make_rescheduled_history(spark)
    ) == [len(DAYS) * LINE_COUNT]


@pytest.mark.parametrize("compare", [dated_late_pairs, dated_reports])
@pytest.mark.parametrize("order_no", ["'7'", "NULL"])
def test_hot_order_key_is_preaggregated_before_shuffle(spark, compare, order_no):
    history_df = make_rescheduled_history(spark).union(
        make_rescheduled_history(spark, order_no, line_no="1")
    )
    assert (
        sum(measure_comparison_shuffles(spark, compare, history_df))
        < 1.5 * len(DAYS) * LINE_COUNT
    )


@pytest.mark.parametrize("order_no", ["'A'", "NULL"])
def test_reports_match_with_nulls_duplicates_and_hot_key(spark, messy_dir, order_no):
    messy_df = read_history(spark, messy_dir)
    duplicates_df = messy_df.filter(col("row_pos") % 5 == 0)
    history_df = messy_df.union(duplicates_df).union(
        make_rescheduled_history(spark, order_no, line_no="1")
    )
    comparisons = build_comparisons(
        read_finished_days(spark, messy_dir), min_gap_days=7
    )
    expected = build_late_report(
        union_history_exports(history_df, comparisons), RUN_KEY
    ).collect()
    assert any(row.order_no == "A" for row in expected)
    assert_same_rows(dated_reports(history_df, comparisons), expected)


@pytest.mark.parametrize("compare", [dated_late_pairs, dated_reports])
def test_empty_history_or_comparisons_return_no_rows(spark, compare):
    history_df = make_rescheduled_history(spark)
    assert compare(history_df.limit(0), build_comparisons(DAYS)).isEmpty()
    assert compare(history_df, []).isEmpty()


def test_backtest_matches_sql_with_duplicates_and_null_key_skew(
    spark, messy_dir, tmp_path
):
    table_names = ("export_history", "export_markers", "line_completions")
    tables = {name: read_rows(messy_dir, name) for name in table_names}
    rows = tables["export_history"]
    rows += rows[::5] + [row | {"order_no": None} for row in rows] * 2
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(notice_backtest(spark, data_dir), data_dir, NOTICE_BACKTEST_SQL)


@pytest.fixture
def many_tasks(monkeypatch):
    """Lower the rows-per-task threshold so a small batch is partitioned like a large one."""
    monkeypatch.setattr("slipwatch.streaming.line_streams.ROWS_WORTH_A_TASK", 1)


def test_small_batch_writes_one_state_file_per_day(spark, tmp_path):
    job = RescheduleEventStream(spark, str(tmp_path))
    job.write_batch(job.prepare(make_rescheduled_history(spark)), 0)
    assert len(job.memory.read().inputFiles()) == len(DAYS)


def test_hot_line_key_is_preaggregated_before_batch_repartition(
    spark, tmp_path, many_tasks
):
    job = RescheduleEventStream(spark, str(tmp_path))
    history_df = make_rescheduled_history(spark).union(
        make_rescheduled_history(spark, "'7'", line_no="1")
    )
    shuffle_counts = measure_shuffles_before_checkpoint(
        spark, job.write_batch, job.prepare(history_df), 0
    )
    assert sum(shuffle_counts) < 1.5 * len(DAYS) * LINE_COUNT


def test_stream_handles_nulls_duplicates_empty_batches_and_hot_key(
    spark, messy_dir, tmp_path, many_tasks
):
    messy_df = read_history(spark, messy_dir)
    skewed_df = make_rescheduled_history(spark, "'A'", line_no="1").withColumn(
        "row_pos", -col("row_pos")
    )
    history_df = messy_df.union(messy_df.filter(col("row_pos") % 5 == 0)).union(
        skewed_df
    )
    job = RescheduleEventStream(spark, f"{tmp_path}/out")
    for batch_id, predicate in enumerate(
        ["row_pos % 2 = 0", "false", "row_pos % 2 != 0"]
    ):
        job.write_batch(job.prepare(history_df.filter(predicate)), batch_id)
    data_dir = write_tables(tmp_path, export_history=history_df.toArrow().to_pylist())
    assert_matches_sql(job.result(), data_dir, RESCHEDULE_EVENTS_SQL)
