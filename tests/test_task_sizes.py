"""Tests that task count scales with input volume while partition size stays bounded."""

from datetime import datetime
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import RDD
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from slipwatch.jobs.backfill import snapshot_promote
from slipwatch.operators.calendar import build_comparisons
from slipwatch.operators.report import dated_late_pairs, dated_reports
from slipwatch.plans.export_checks import drop_repeated_rows
from slipwatch.plans.notice_history import week_over_week_late_changes
from slipwatch.sources.snapshots import SnapshotStore
from slipwatch.sources.tables import read_history, read_table
from tests.support.checks import settings, stopped_after_writing
from tests.support.tables import make_history, line, march, write_rows

ROWS_PER_MIB = 1024
SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
SINGLE_CORE_SETTINGS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}
ARRIVALS = {march(1): datetime(2024, 3, 1, 9), march(8): datetime(2024, 3, 8, 9)}


def write_sized_file(path, size_mib):
    """Write synthetic order lines to a single Parquet file with 1 MiB row groups."""
    positions = range(size_mib * ROWS_PER_MIB)
    table = pa.table(
        {"row_pos": positions, "order_no": [f"{pos:01012}" for pos in positions]}
    )
    pq.write_table(table, path, ROWS_PER_MIB, compression="none", use_dictionary=False)


def make_export_pair(spark, size_mib, num_partitions):
    """Build two incompressible synthetic exports, ``size_mib`` MiB each, with every line delayed."""
    digests = ", ".join(f"sha2(concat(id div 2, '-{i}'), 512)" for i in range(8))
    return spark.range(
        0, 2 * size_mib * ROWS_PER_MIB, numPartitions=num_partitions
    ).selectExpr(
        "id AS row_pos",
        "date_add(DATE '2024-03-01', int(id % 2) * 7) AS snapshot_date",
        f"concat({digests}) AS order_no",
        "1L AS line_no",
        "TIMESTAMP_NTZ '2024-04-20' AS promised_date",
        "TIMESTAMP_NTZ '2024-04-20' + make_dt_interval(int(id % 2)) AS scheduled_date",
        "TIMESTAMP_NTZ '2024-03-01' AS order_date",
        "'S01' AS sales_id",
        "TIMESTAMP_NTZ '2024-04-15' AS offline_date",
    )


def rows_per_task(df):
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize(
    "table", ["previous_export", "current_export", "export_history"]
)
def test_input_partition_size_is_bounded(spark, tmp_path, table):
    write_sized_file(tmp_path / f"{table}.parquet", 40)
    with settings(spark, SINGLE_CORE_SETTINGS):
        row_counts = rows_per_task(read_table(spark, str(tmp_path), table))
    assert sum(row_counts) == 40 * ROWS_PER_MIB and max(row_counts) <= 16 * ROWS_PER_MIB


def test_read_respects_smaller_session_split_size(spark, tmp_path):
    write_sized_file(tmp_path / "export_history.parquet", 6)
    with settings(spark, SINGLE_CORE_SETTINGS | {SPLIT_SIZE_CONF: "2m"}):
        assert (
            rows_per_task(read_history(spark, str(tmp_path))) == [2 * ROWS_PER_MIB] * 3
        )


def test_read_respects_session_config(spark, tmp_path):
    table_dir = tmp_path / "export_history.parquet"
    write_rows(
        table_dir / "whole.parquet",
        "export_history",
        make_history({march(1): [line(1)]}),
    )
    # Simulate a corrupt file.
    (table_dir / "broken.parquet").write_text("not a Parquet file")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        assert len(read_history(spark, str(tmp_path)).collect()) == 1


def test_snapshot_file_size_is_bounded_for_large_export(spark, tmp_path):
    with settings(spark, SINGLE_CORE_SETTINGS):
        SnapshotStore(spark, str(tmp_path)).promote(
            make_export_pair(spark, 24, 12), ARRIVALS
        )
    for day in ARRIVALS:
        files = (tmp_path / f"snapshots/snapshot_date={day}").glob("*.parquet")
        row_counts = [pq.read_metadata(file).num_rows for file in files]
        assert len(row_counts) == 2 and sum(row_counts) == 24 * ROWS_PER_MIB
        assert max(row_counts) <= 16 * ROWS_PER_MIB


def test_interrupted_promotion_preserves_session_config(spark, messy_dir, tmp_path):
    original_conf = spark.conf.getAll
    with stopped_after_writing("snapshots"):
        snapshot_promote(spark, messy_dir, str(tmp_path))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("compare", [dated_late_pairs, dated_reports])
def test_comparison_partition_size_is_bounded(spark, compare):
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    with (
        settings(spark, SINGLE_CORE_SETTINGS | {"spark.sql.shuffle.partitions": "1"}),
        mock.patch.object(DataFrame, "checkpoint", record_checkpoint),
    ):
        result_df = compare(
            make_export_pair(spark, 24, 3),
            build_comparisons(sorted(ARRIVALS), min_gap_days=7),
        )
        for df in (*checkpointed_dfs, result_df):
            row_counts = rows_per_task(df)
            assert (
                sum(row_counts) == 24 * ROWS_PER_MIB
                and max(row_counts) <= 16 * ROWS_PER_MIB
            )


@pytest.mark.parametrize(
    "query", [drop_repeated_rows, snapshot_promote, week_over_week_late_changes]
)
def test_results_use_caller_session_without_modifying_it(spark, messy_dir, query):
    original_to_df = RDD.toDF
    original_conf = spark.conf.getAll
    assert query(spark, messy_dir).sparkSession is spark
    assert spark.conf.getAll == original_conf
    assert RDD.toDF is original_to_df
