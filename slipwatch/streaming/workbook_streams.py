"""Streaming jobs over incoming workbooks: deduplicated ingestion and overdue load monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from slipwatch.functions.times import whole_seconds_between
from slipwatch.operators.calendar import export_days
from slipwatch.operators.joins import skew_safe_join
from slipwatch.session import new_output_path
from slipwatch.sources.sinks import DailyStateLog, PartitionedTable, UpsertTable
from slipwatch.sources.tables import stream_table
from slipwatch.sources.workbooks import (
    RECEIPTS_SCHEMA,
    WORKBOOK_ERRORS_SCHEMA,
    WORKBOOK_LINES_SCHEMA,
    compute_file_digests,
    load_workbooks,
    find_duplicate_files,
)
from slipwatch.streaming.runner import StreamJob

LOAD_EVENTS_SCHEMA = "file_id bigint, arrived_at timestamp_ntz, loaded_at timestamp_ntz"


class WorkbookStream(StreamJob):
    """Loads workbooks into ``lines/`` and ``errors/``, with a row per file in ``receipts/``.

    A file is a duplicate if identical content already arrived for the same day. Receipts from
    earlier batches serve as the deduplication state, so files can arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, output_dir: str, sheet: int | str = 0):
        super().__init__(output_dir)

        def make_batch_table(name: str, schema: str) -> PartitionedTable:
            location = f"{output_dir}/{name}"
            return PartitionedTable(
                spark, location, f"{schema}, batch_id bigint", by="batch_id"
            )

        self.lines = make_batch_table("lines", WORKBOOK_LINES_SCHEMA)
        self.errors = make_batch_table("errors", WORKBOOK_ERRORS_SCHEMA)
        self.receipts = DailyStateLog(spark, f"{output_dir}/receipts", RECEIPTS_SCHEMA)
        self._sheet = sheet

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load the micro-batch's new files into its ``batch_id`` partition of each table."""
        digests_df = compute_file_digests(batch_df)
        prior_receipts_df = self.receipts.before(batch_id, export_days(digests_df))
        processed_df = prior_receipts_df.filter(col("outcome") != "skipped")
        load_result = load_workbooks(
            batch_df, self._sheet, skip=find_duplicate_files(digests_df, processed_df)
        )
        self.lines.replace_one(load_result.lines, batch_id)
        self.errors.replace_one(load_result.errors, batch_id)
        self.receipts.append(load_result.receipts(digests_df), batch_id)

    def result(self) -> DataFrame:
        """Return ingestion totals per export day."""
        return (
            self.receipts.read()
            .groupBy("snapshot_date")
            .agg(
                count("*").alias("file_count"),
                count_if(col("outcome") == "skipped").alias("resent_files"),
                count_if(col("outcome") == "failed").alias("unreadable_files"),
                F.sum("row_count").alias("row_count"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )


class OverdueLoadStream(StreamJob):
    """Joins file arrivals with ``done`` log entries, regardless of arrival order or delay.

    The state table has one row per known file, plus log entries not yet matched to a file.
    A stream-stream join would retain every entry indefinitely, as no watermark can be set.
    """

    def __init__(self, spark: SparkSession, output_dir: str, within_hours: int = 24):
        super().__init__(output_dir)
        self.loads = UpsertTable(
            spark, f"{output_dir}/loads", LOAD_EVENTS_SCHEMA, self._settle
        )
        self._within_hours = within_hours

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of events from ``union_load_events``."""
        self.loads.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per file, flagged as overdue until a log entry shows an on-time load."""
        files_df = self.loads.read().filter(col("arrived_at").isNotNull())
        return files_df.select(
            "*",
            whole_seconds_between("arrived_at", "loaded_at").alias("wait_seconds"),
            col("loaded_at").isNull().alias("overdue"),
        )

    def _settle(self, events_df: DataFrame) -> DataFrame:
        """Merge each file with its earliest on-time log entry; retain entries for unknown files."""
        arrived_at = col("arrived_at")
        loaded_at = col("loaded_at")
        files_df = events_df.filter(arrived_at.isNotNull())
        entries_df = events_df.filter(arrived_at.isNull()).drop("arrived_at").distinct()
        arrivals_df = files_df.groupBy("file_id").agg(
            F.min(arrived_at).alias("arrived_at")
        )
        joined_df = skew_safe_join(
            entries_df, arrivals_df, ["file_id"], spread_by=["loaded_at"], how="left"
        )
        deadline = arrived_at + make_dt_interval(hours=lit(self._within_hours))
        on_time_df = joined_df.filter(loaded_at.between(arrived_at, deadline))
        merged_df = (
            files_df.unionByName(on_time_df)
            .groupBy("file_id")
            .agg(
                F.min(arrived_at).alias("arrived_at"),
                F.min(loaded_at).alias("loaded_at"),
            )
        )
        return merged_df.unionByName(joined_df.filter(arrived_at.isNull()))


def union_load_events(files_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Union file arrivals (with ``arrived_at``) and ``done`` log entries (with ``loaded_at``)."""
    done_df = log_df.filter(col("status") == "done")
    entries_df = done_df.select("file_id", col("logged_at").alias("loaded_at"))
    return files_df.select("file_id", "arrived_at").unionByName(
        entries_df, allowMissingColumns=True
    )


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Ingest workbooks as they arrive, skipping duplicates, and return totals per export day."""
    job = WorkbookStream(spark, output_dir or new_output_path(spark, "workbook-stream"))
    return job.catch_up(
        stream_table(spark, data_dir, "workbook_files", files_per_batch)
    )


def stream_overdue_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Monitor file arrivals and the load log, and flag workbooks not loaded within a day.

    Returns one row per file, with the first ``done`` entry in the 24 hours after its arrival. A
    file is ``overdue`` until such an entry is seen, even if it has only just arrived.
    """
    job = OverdueLoadStream(
        spark, output_dir or new_output_path(spark, "overdue-loads")
    )
    files_df = stream_table(spark, data_dir, "workbook_files", files_per_batch)
    log_df = stream_table(spark, data_dir, "load_log", files_per_batch)
    return job.catch_up(union_load_events(files_df, log_df))
