"""Streaming jobs over export rows: latest line state, reschedule events and weekly totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    trunc,
    when,
)

from slipwatch.functions.columns import is_distinct_from
from slipwatch.functions.rules import LEAD_DAYS, is_at_risk, days_late
from slipwatch.operators.calendar import export_days
from slipwatch.operators.dedup import keep_first, keep_last
from slipwatch.operators.joins import broadcast_if_small
from slipwatch.operators.partitioning import (
    MAX_SKEW_FACTOR,
    count_rows_per_partition,
    split_skewed_partitions,
)
from slipwatch.operators.timeline import HISTORY_ORDER, select_line_rows, lag_over_line
from slipwatch.schema import FIELDS, HISTORY_SCHEMA, KEY_FIELDS, VALUE_FIELDS
from slipwatch.session import checkpoint, new_output_path
from slipwatch.sizing import disable_aqe, count_input_splits
from slipwatch.sources.sinks import (
    DailyStateLog,
    PartitionedTable,
    UpsertTable,
    VersionedTable,
)
from slipwatch.sources.tables import stream_table
from slipwatch.streaming.runner import StreamJob

EVENTS_SCHEMA = (
    "snapshot_date date, previous_date date, order_no string, line_no bigint, sales_id string, "
    "promised_date timestamp_ntz, scheduled_date_old timestamp_ntz, "
    "scheduled_date_new timestamp_ntz, offline_date_new timestamp_ntz, stands boolean, "
    "batch_id bigint"
)
STATE_SCHEMA = (
    "snapshot_date date, order_no string, line_no bigint, row_pos bigint, "
    "scheduled_date timestamp_ntz, "
    "risk struct<sales_id: string, promised_date: timestamp_ntz, offline_date: timestamp_ntz>"
)
WEEKLY_RISK_SCHEMA = "week_start date, sales_id string, row_count bigint, at_risk_rows bigint, max_days_late double"

# Each task writes its own state files, so add a task only per this many rows to avoid small files.
ROWS_WORTH_A_TASK = 250_000

_LINE_DAY_KEY = ("snapshot_date", *KEY_FIELDS)
_RISK_FIELDS = ("sales_id", "promised_date", "offline_date")


class LineStateStream(StreamJob):
    """Upserts export rows, in any order, into a table holding the latest row per line."""

    def __init__(
        self, spark: SparkSession, output_dir: str, lead_days: int = LEAD_DAYS
    ):
        super().__init__(output_dir)
        schema = f"{HISTORY_SCHEMA}, first_seen date, at_risk boolean"
        self.lines = UpsertTable(
            spark, f"{output_dir}/lines", schema, self._newest_rows
        )
        self._lead_days = lead_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to rows with a line key and initialize ``first_seen``."""
        return select_line_rows(stream_df).withColumn(
            "first_seen", col("snapshot_date")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. A late, older row can only lower its line's ``first_seen``."""
        self.lines.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest row for every line seen so far."""
        return self.lines.read().select(
            *FIELDS, "snapshot_date", "first_seen", "at_risk"
        )

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        latest_row = F.max(struct(*HISTORY_ORDER, *VALUE_FIELDS)).alias("newest")
        return (
            df.groupBy(*KEY_FIELDS)
            .agg(latest_row, F.min("first_seen").alias("first_seen"))
            .select(*KEY_FIELDS, "newest.*", "first_seen")
            .withColumn("at_risk", is_at_risk(lead_days=self._lead_days))
        )


class RescheduleEventStream(StreamJob):
    """Emits an event when a streamed row shows a rescheduled, at-risk line.

    A line's first row of a day is compared with its preceding one, if that is at most
    ``memory_days`` older. Rows may arrive out of order. A late row can change its day's event and
    the next, so ``events/`` is a changelog: a later entry supersedes an earlier one, or retracts it
    if ``stands`` is false. Rows that arrive in export order only add events.

    State is stored in a table rather than as per-key Python state. Each micro-batch appends only
    its own rows, and looks up only its own lines within ``memory_days`` of its snapshot dates.
    Each task writes one file per day without a further shuffle, so a batch that spans many days
    produces smaller files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        memory_days: int = 31,
        lead_days: int = LEAD_DAYS,
    ):
        super().__init__(output_dir)
        self.events = PartitionedTable(
            spark, f"{output_dir}/events", EVENTS_SCHEMA, by="batch_id"
        )
        self.memory = DailyStateLog(spark, f"{output_dir}/memory", STATE_SCHEMA)
        self._memory_days = memory_days
        self._lead_days = lead_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to rows with a line key. Only at-risk rows need the remaining event fields."""
        risk = when(is_at_risk(lead_days=self._lead_days), struct(*_RISK_FIELDS))
        return select_line_rows(stream_df).select(
            *KEY_FIELDS, *HISTORY_ORDER, "scheduled_date", risk.alias("risk")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's changelog entries, then append its deduplicated rows to the state."""
        deduped_df = _deduplicate_batch(batch_df)
        day_offsets = [
            timedelta(days) for days in range(-self._memory_days, self._memory_days + 1)
        ]
        lookup_days = {
            day + offset for day in export_days(deduped_df) for offset in day_offsets
        }
        state_df = self.memory.before(batch_id, lookup_days)
        if batch_id:
            line_keys_df = checkpoint(deduped_df.select(*KEY_FIELDS).distinct())
            state_df = state_df.join(
                broadcast_if_small(line_keys_df), list(KEY_FIELDS), "left_semi"
            )
        combined_df = state_df.unionByName(
            deduped_df.withColumn("batch_id", lit(batch_id))
        )
        # The first batch has no prior state, so its rows are still partitioned by line key.
        partitioned_df = (
            combined_df.repartition(*KEY_FIELDS) if batch_id else combined_df
        )
        self.events.replace_one(
            self._entries(partitioned_df, batch_id).hint("rebalance"), batch_id
        )
        self.memory.append(deduped_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest version of each event, excluding retracted events."""
        latest_df = keep_last(self.events.read(), _LINE_DAY_KEY, ["batch_id"])
        return latest_df.filter("stands").drop("stands", "batch_id")

    def _entries(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Build changelog entries from deduplicated rows that are new or follow a new row."""
        is_new = col("batch_id") == batch_id
        # Grouping by line, then day, leaves the rows in the sort order that the window needs.
        deduped_df = df.groupBy(*KEY_FIELDS, "snapshot_date").agg(
            F.min(struct("row_pos", "batch_id", "scheduled_date", "risk")).alias(
                "first"
            ),
            bool_or(~is_new & col("risk").isNotNull()).alias("may_have_event"),
        )
        lagged_df = deduped_df.select(
            *_LINE_DAY_KEY, "first.*", "may_have_event"
        ).withColumns(
            {
                "previous_date": lag_over_line("snapshot_date"),
                "scheduled_date_old": lag_over_line("scheduled_date"),
                "follows_new": lag_over_line(is_new),
            }
        )
        is_within_lookback = (
            datediff("snapshot_date", "previous_date") <= self._memory_days
        )
        is_rescheduled = is_distinct_from("scheduled_date_old", "scheduled_date")
        is_active = coalesce(
            is_within_lookback & is_rescheduled & col("risk").isNotNull(), lit(False)
        )
        return (
            lagged_df.filter(is_new | (col("follows_new") & is_within_lookback))
            .filter(is_active | col("may_have_event"))
            .select("*", "risk.*", is_active.alias("stands"))
            .withColumnsRenamed(
                {
                    "scheduled_date": "scheduled_date_new",
                    "offline_date": "offline_date_new",
                }
            )
        )


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Checkpoint the first row per line and day, partitioned by line key.

    Skewed partitions are deduplicated first, so heavily duplicated keys cannot overload a task.
    """
    partition_counts = count_rows_per_partition(
        batch_df, KEY_FIELDS, count_input_splits(batch_df) * MAX_SKEW_FACTOR
    )
    df, skewed_df = split_skewed_partitions(batch_df, KEY_FIELDS, partition_counts)
    if skewed_df is not None:
        df = df.unionByName(keep_first(skewed_df, _LINE_DAY_KEY, ["row_pos"]))
    n_tasks = min(len(partition_counts), 1 + sum(partition_counts) // ROWS_WORTH_A_TASK)
    with disable_aqe(batch_df.sparkSession):
        return checkpoint(
            keep_first(df.repartition(n_tasks, *KEY_FIELDS), _LINE_DAY_KEY, ["row_pos"])
        )


class WeeklyRiskStream(StreamJob):
    """Maintains running totals per week and salesperson in Spark's state store.

    There is no watermark because late rows are never dropped; the state is one row per group.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, output_dir: str, lead_days: int = LEAD_DAYS
    ):
        super().__init__(output_dir)
        self.totals = VersionedTable(spark, f"{output_dir}/totals", WEEKLY_RISK_SCHEMA)
        self._lead_days = lead_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate all rows, including duplicates and rows with null keys."""
        at_risk = is_at_risk(lead_days=self._lead_days)
        lateness = days_late(lead_days=self._lead_days)
        return stream_df.groupBy(
            trunc("snapshot_date", "week").alias("week_start"), "sales_id"
        ).agg(
            count("*").alias("row_count"),
            count_if(at_risk).alias("at_risk_rows"),
            F.max(when(at_risk, lateness)).alias("max_days_late"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the totals. A replayed batch is rewritten, as Spark needs it to be consumed."""
        self.totals.write(batch_df)

    def result(self) -> DataFrame:
        """Return the latest totals."""
        return self.totals.read()


def stream_line_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain each line's latest state and risk flag from export rows arriving in any order."""
    job = LineStateStream(spark, output_dir or new_output_path(spark, "line-state"))
    return job.catch_up(
        stream_table(spark, data_dir, "export_history", files_per_batch)
    )


def stream_reschedule_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Emit an event for a rescheduled, at-risk line without waiting for its export to finish."""
    job = RescheduleEventStream(
        spark, output_dir or new_output_path(spark, "reschedule-events")
    )
    return job.catch_up(
        stream_table(spark, data_dir, "export_history", files_per_batch)
    )


def stream_weekly_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain running weekly totals of exported and at-risk rows per salesperson."""
    job = WeeklyRiskStream(spark, output_dir or new_output_path(spark, "weekly-risk"))
    return job.catch_up(
        stream_table(spark, data_dir, "export_history", files_per_batch)
    )
