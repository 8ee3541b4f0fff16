"""Order line tables built from full daily exports: current state, change feed and SCD2 history."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from slipwatch.functions.columns import is_distinct_from
from slipwatch.functions.keys import has_full_key
from slipwatch.operators.calendar import (
    collect_per_day,
    export_days,
    filter_by_days,
    with_calendar,
)
from slipwatch.operators.diff import NEW, OLD, union_exports
from slipwatch.operators.timeline import (
    line_window,
    get_daily_states,
    lead_over_line,
    last_non_null,
    lag_over_line,
    transitions,
)
from slipwatch.schema import (
    EXPORT_SCHEMA,
    FIELDS,
    KEY_FIELDS,
    LINE_SCHEMA,
    VALUE_FIELDS,
)
from slipwatch.session import checkpoint, create_local_df, new_output_path
from slipwatch.sources.sinks import PartitionedTable, VersionedTable
from slipwatch.sources.tables import (
    conform_to_schema,
    read_finished_days,
    read_history,
    read_table,
)

_log = logging.getLogger(__name__)

MERGED_LINES_SCHEMA = f"{LINE_SCHEMA}, action string"
CHANGE_FEED_SCHEMA = f"snapshot_date date, change_type string, {LINE_SCHEMA}"
VERSIONS_SCHEMA = f"{LINE_SCHEMA}, version_no bigint, valid_from date, valid_to date"


def merge_lines(target: DataFrame, export: DataFrame) -> DataFrame:
    """Merge an export into ``target``, returning one row per line with its merge ``action``.

    For duplicate keys, the last row in the export is used, including its nulls. Rows with an
    incomplete key are dropped.
    """
    combined = union_exports(
        conform_to_schema(target, EXPORT_SCHEMA),
        conform_to_schema(export, EXPORT_SCHEMA),
    )
    row = struct("row_pos", struct(*VALUE_FIELDS).alias("values"))
    old_values, new_values = (
        F.max(when(col("side") == side, row))["values"] for side in (OLD, NEW)
    )
    action = (
        when(old_values.isNull(), "inserted")
        .when(new_values.isNull(), "retained")
        .when(is_distinct_from(old_values, new_values), "updated")
        .otherwise("unchanged")
    )
    merged = (
        combined.filter(has_full_key())
        .groupBy(*KEY_FIELDS)
        .agg(coalesce(new_values, old_values).alias("values"), action.alias("action"))
    )
    return merged.select(*KEY_FIELDS, "values.*", "action")


def upsert_export(export: DataFrame, export_no: int, output_dir: str) -> DataFrame:
    """Upsert an export into the ``lines/`` table and return the updated table.

    Rows with an incomplete key are written to ``quarantine/``, and the export's digest to
    ``exports/``. ``export_no`` must increase with each export; repeating a number is a no-op.
    """
    spark = export.sparkSession
    lines_table = _merged_lines_table(spark, output_dir)
    if export_no > lines_table.latest_version():
        quarantine_table = _export_partitioned_table(
            spark, f"{output_dir}/quarantine", EXPORT_SCHEMA
        )
        quarantine_table.replace_one(
            export.filter(~has_full_key()).hint("rebalance"), export_no
        )
        _merged_exports_table(spark, output_dir).replace_one(_digest(export), export_no)
        lines_table.write(merge_lines(lines_table.read(), export), export_no)
    return lines_table.read()


def upsert_pair(previous: DataFrame, current: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the ``current`` daily export, first seeding an empty lines table from ``previous``.

    Exports are identified by content digest, so rerunning an earlier day is a no-op. A new export
    with the same content as an earlier one is still merged, because its ``previous`` matches the
    most recently merged export.
    """
    spark = current.sparkSession
    lines_table = _merged_lines_table(spark, output_dir)
    latest_version = lines_table.latest_version()
    if latest_version < 0:
        upsert_export(previous, 0, output_dir)
        return upsert_export(current, 1, output_dir)
    merge_log = (
        _merged_exports_table(spark, output_dir)
        .read()
        .filter(col("export_no") <= latest_version)
    )
    merged_digests = [
        row.digest for row in collect_per_day(merge_log.orderBy("export_no"))
    ]
    old_digest, new_digest = (
        _digest(export).first().digest for export in (previous, current)
    )
    if merged_digests[-2:] == [old_digest, new_digest] or (
        new_digest in merged_digests and merged_digests[-1] != old_digest
    ):
        _log.info("This export was merged before; the stored lines stand")
        return lines_table.read()
    return upsert_export(current, latest_version + 1, output_dir)


def merge_versions(
    versions: DataFrame,
    merged_days: Collection[date],
    history: DataFrame,
    new_days: Collection[date],
) -> DataFrame:
    """Merge the exports of ``new_days`` into the ``versions`` built from ``merged_days``.

    New days may be late-arriving. They are removed from the existing validity intervals and
    rebuilt from their exports, then adjacent intervals with equal values are merged. Versions that
    ended before the first new day cannot change and are passed through. The exports of
    ``merged_days`` are not read.
    """
    days = sorted({*merged_days, *new_days})
    states = with_calendar(get_daily_states(filter_by_days(history, new_days)), days)
    new_spans = states.select(
        *FIELDS, "snapshot_date", col("next_export").alias("valid_to")
    )
    if not merged_days:
        return _merge_adjacent_spans(new_spans)
    is_unaffected = coalesce(col("valid_to") < min(new_days), lit(False))
    unaffected_versions = versions.filter(is_unaffected)
    remaining_spans = _remove_days_from_versions(
        versions.filter(~is_unaffected), days, set(new_days)
    )
    version_offsets = unaffected_versions.groupBy(*KEY_FIELDS).agg(
        count("*").alias("earlier_versions")
    )
    rebuilt_versions = (
        _merge_adjacent_spans(new_spans.unionByName(remaining_spans))
        .join(version_offsets, list(KEY_FIELDS), "left")
        .withColumn("version_no", col("version_no") + zeroifnull("earlier_versions"))
    )
    return unaffected_versions.unionByName(rebuilt_versions.drop("earlier_versions"))


def update_versions(
    history: DataFrame, days: Collection[date], output_dir: str
) -> DataFrame:
    """Merge any unprocessed ``days`` into the ``versions/`` table and return the updated table."""
    spark = history.sparkSession
    versions_table = VersionedTable(spark, f"{output_dir}/versions", VERSIONS_SCHEMA)
    merged_days_table = VersionedTable(
        spark, f"{output_dir}/merged_days", "snapshot_date date"
    )
    latest_version = versions_table.latest_version()
    merged_days = export_days(merged_days_table.read(latest_version))
    if new_days := set(days).difference(merged_days):
        all_days = create_local_df(
            spark, zip([*merged_days, *new_days]), "snapshot_date date"
        )
        merged_days_table.write(all_days.coalesce(1), latest_version + 1)
        updated_versions = merge_versions(
            versions_table.read(latest_version), merged_days, history, new_days
        )
        versions_table.write(updated_versions, latest_version + 1)
    return versions_table.read()


def lines_as_of(versions: DataFrame, day: date) -> DataFrame:
    """Rebuild the lines of the latest export on or before ``day`` from the version table."""
    not_expired = col("valid_to").isNull() | (col("valid_to") > day)
    return versions.filter((col("valid_from") <= day) & not_expired).select(*FIELDS)


def baseline_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert today's export into the stored lines, keeping those that aged out of the export.

    ``action`` is ``inserted``, ``updated``, ``unchanged``, or ``retained`` for a line that is
    absent from today's export. Use the same ``output_dir`` for every daily run.
    """
    return upsert_pair(
        read_table(spark, data_dir, "previous_export"),
        read_table(spark, data_dir, "current_export"),
        output_dir or new_output_path(spark, "merged-lines"),
    )


def line_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a CDC feed of inserts, updates and deletes from completed exports, partitioned by day.

    Replaying the feed up to any export day reproduces that day's lines exactly.
    """
    output_dir = output_dir or new_output_path(spark, "change-feed")
    days = read_finished_days(spark, data_dir)
    line_transitions = transitions(read_history(spark, data_dir), days)
    changes = checkpoint(
        line_transitions.filter(col("change_type") != "unchanged").drop("before")
    )
    feed_table = PartitionedTable(spark, f"{output_dir}/changes", CHANGE_FEED_SCHEMA)
    # Range partitioning writes a low-volume day to one file and splits a large one across tasks.
    feed_table.replace(changes.repartitionByRange("snapshot_date", *KEY_FIELDS), days)
    return feed_table.read(days)


def line_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 table of line versions, from which any export day can be rebuilt.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). It is closed
    when the line is missing from an export, even if the line reappears unchanged. Later runs are
    incremental and merge only newly completed exports.
    """
    history = read_history(spark, data_dir)
    days = read_finished_days(spark, data_dir)
    return update_versions(
        history, days, output_dir or new_output_path(spark, "line-versions")
    )


def _merged_lines_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/lines", MERGED_LINES_SCHEMA)


def _merged_exports_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    return _export_partitioned_table(spark, f"{output_dir}/exports", "digest string")


def _export_partitioned_table(
    spark: SparkSession, location: str, schema: str
) -> PartitionedTable:
    return PartitionedTable(
        spark, location, f"{schema}, export_no bigint", by="export_no"
    )


def _digest(export: DataFrame) -> DataFrame:
    """Return a single-row digest of an export's content, independent of its file layout."""
    row_hash = xxhash64("row_pos", *FIELDS, *map(isnull, FIELDS)).cast("decimal(38)")
    digest = concat_ws(":", count("*"), F.sum(row_hash)).alias("digest")
    return conform_to_schema(export, EXPORT_SCHEMA).agg(digest)


def _remove_days_from_versions(
    versions: DataFrame, days: Sequence[date], removed: set[date]
) -> DataFrame:
    """Clip ``versions`` to the contiguous ranges of ``days`` that exclude the ``removed`` days."""
    retained_ranges = []
    for is_removed, day_pairs in groupby(
        zip(days, [*days[1:], None]), lambda pair: pair[0] in removed
    ):
        starts, ends = zip(*day_pairs)
        if not is_removed:
            start = lit(starts[0])
            end = lit(ends[-1]).cast("date")
            retained_ranges.append(struct(start.alias("start"), end.alias("end")))
    clipped_spans = versions.select("*", inline(array(*retained_ranges))).select(
        *FIELDS,
        greatest("valid_from", "start").alias("snapshot_date"),
        least("valid_to", "end").alias("valid_to"),
    )
    return clipped_spans.filter(
        col("valid_to").isNull() | (col("snapshot_date") < col("valid_to"))
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent, equal-valued ``[snapshot_date, valid_to)`` spans into numbered versions."""
    span_start = struct(col("snapshot_date").alias("day"), *VALUE_FIELDS)
    span_end = struct(col("valid_to").alias("day"), *VALUE_FIELDS)
    flagged_spans = spans.withColumns(
        {
            "is_first": is_distinct_from(lag_over_line(span_end), span_start),
            "is_last": is_distinct_from(lead_over_line(span_start), span_end),
        }
    )
    boundary_spans = flagged_spans.filter(col("is_first") | col("is_last"))
    version_start = when(col("is_first"), col("snapshot_date"))
    numbered_spans = boundary_spans.withColumns(
        {
            "version_no": count_if("is_first").over(line_window()),
            "valid_from": last_non_null(version_start, include_current=True),
        }
    )
    return numbered_spans.filter("is_last").select(
        *FIELDS, "version_no", "valid_from", "valid_to"
    )
