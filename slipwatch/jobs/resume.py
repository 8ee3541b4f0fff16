"""Resume an interrupted workbook load so that every file is consumed exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    lit,
    localtimestamp,
    when,
)

from slipwatch.operators.calendar import collect_per_day, filter_by_days
from slipwatch.operators.ranking import add_row_numbers
from slipwatch.schema import TABLE_SCHEMAS
from slipwatch.session import new_output_path
from slipwatch.sources.sinks import PartitionedTable, VersionedTable
from slipwatch.sources.tables import read_table
from slipwatch.sources.workbooks import WORKBOOK_LINES_SCHEMA, load_workbooks

_QUEUE_COLUMNS = ("file_id", "file_name", "snapshot_date", "attempts", "queue_no")


def get_pending_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the files without a ``done`` entry in ``load_log``, numbered in load order.

    File contents are not read.
    """
    started_at = when(col("status") == "started", col("logged_at"))
    progress = load_log.groupBy("file_id").agg(
        count_distinct(started_at).alias("attempts"),
        bool_or(col("status") == "done").alias("consumed"),
    )
    pending = (
        files.drop("content")
        .join(progress, "file_id", "left")
        .fillna({"attempts": 0, "consumed": False})
        .filter(~col("consumed"))
    )
    queue = add_row_numbers(
        pending, ["snapshot_date", "arrived_at", "file_id"], name="queue_no"
    )
    return queue.select(*_QUEUE_COLUMNS)


def resume_load(files: DataFrame, load_log: DataFrame, output_dir: str) -> DataFrame:
    """Load the files not marked done in ``load_log`` or by an earlier run; return their outcomes.

    Each run writes its own partition of ``lines/`` and then a new version of ``load_log/``, both
    under the same load number. If it is interrupted between the two writes, the next run reuses
    that number and overwrites the partition. Failed files stay pending.
    """
    spark = files.sparkSession
    lines_table = PartitionedTable(
        spark,
        f"{output_dir}/lines",
        f"{WORKBOOK_LINES_SCHEMA}, load_no bigint",
        by="load_no",
    )
    log_table = VersionedTable(
        spark, f"{output_dir}/load_log", TABLE_SCHEMAS["load_log"]
    )
    load_no = log_table.latest_version() + 1
    existing_entries = log_table.read(load_no - 1)
    existing_entries = existing_entries.unionByName(
        load_log.select(*existing_entries.columns)
    ).distinct()

    queue = get_pending_files(files, existing_entries)
    candidates = _filter_to_queue_bounds(files, queue)
    loaded = load_workbooks(
        candidates, skip=candidates.select("file_id").join(queue, "file_id", "anti")
    )
    lines_table.replace_one(loaded.lines, load_no)
    outcomes = loaded.receipts(queue)
    new_entries = outcomes.select(
        "file_id", localtimestamp().alias("logged_at"), col("outcome").alias("status")
    )
    log_table.write(existing_entries.unionByName(new_entries), load_no)
    return outcomes


def pending_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a restart: return the workbooks not yet consumed, in load order."""
    files = read_table(spark, data_dir, "workbook_files")
    return get_pending_files(files, read_table(spark, data_dir, "load_log"))


def resume_pending_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the workbooks that an interrupted load left pending, and record each outcome."""
    return resume_load(
        read_table(spark, data_dir, "workbook_files"),
        read_table(spark, data_dir, "load_log"),
        output_dir or new_output_path(spark, "resumed-load"),
    )


def _filter_to_queue_bounds(files: DataFrame, queue: DataFrame) -> DataFrame:
    """Filter files to the queue's days and id range, using literals to allow predicate pushdown."""
    id_ranges = collect_per_day(
        queue.groupBy("snapshot_date").agg(F.min("file_id"), F.max("file_id"))
    )
    if not id_ranges:
        return files.filter(lit(False))
    days, min_ids, max_ids = zip(*id_ranges)
    return filter_by_days(files, days).filter(
        col("file_id").between(min(min_ids), max(max_ids))
    )
