"""Data quality checks to run on the daily exports before relying on downstream reports."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, count, count_if, struct, when

from slipwatch.functions.columns import all_of
from slipwatch.functions.keys import has_full_key, line_key, normalize_text, row_hash
from slipwatch.functions.rules import in_export_window
from slipwatch.operators.calendar import (
    RUN_KEY,
    RUN_SCHEMA,
    Comparison,
    collect_per_day,
    build_comparisons,
    export_days,
)
from slipwatch.operators.dedup import keep_unique
from slipwatch.operators.diff import NEW, OLD, union_history_exports
from slipwatch.operators.joins import skew_safe_join
from slipwatch.operators.timeline import transitions, classify_turnover
from slipwatch.schema import FIELDS, KEY_FIELDS
from slipwatch.session import checkpoint, create_local_df
from slipwatch.sources.tables import read_finished_days, read_history

_TURNOVER_KINDS = ("kept", "aged_out", "vanished", "newly_ordered", "backdated")
_VALIDATION_RESULT_SCHEMA = (
    f"{RUN_SCHEMA}, expected_lines bigint, found_lines bigint, accepted boolean"
)


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all copies of history rows that are duplicated within an export.

    Only the remaining rows can appear in a diff. Identical rows on different days are kept.
    """
    history = read_history(spark, data_dir).select("row_pos", "snapshot_date", *FIELDS)
    return keep_unique(history, ["snapshot_date", *FIELDS])


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null keys and duplicate keys (identical or conflicting rows) within each export.

    The key is not enforced upstream, and the diff cannot pair these rows reliably. All rows
    without an order number are grouped under the null key.
    """
    distinct_rows = (
        read_history(spark, data_dir)
        .groupBy("snapshot_date", *FIELDS)
        .agg(count("*").alias("copies"), F.min("row_pos").alias("row_pos"))
    )
    key_counts = distinct_rows.groupBy("snapshot_date", line_key().alias("pk")).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.min("row_pos").alias("first_row_pos"),
    )
    violation_type = (
        when(col("pk").isNull(), "null_key")
        .when(col("distinct_rows") == 1, "copies")
        .otherwise("conflict")
    )
    violations = key_counts.filter(col("pk").isNull() | (col("row_count") > 1))
    return violations.withColumn("problem", violation_type)


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers with inconsistent spellings, which break key matching across exports.

    ``is_main`` flags the most frequent spelling.
    """
    spellings = checkpoint(
        read_history(spark, data_dir)
        .filter(col("order_no").isNotNull())
        .groupBy("order_no")
        .agg(
            normalize_text("order_no").alias("normal_order_no"),
            count("*").alias("row_count"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
    sort_key = struct((-col("row_count")).alias("rank"), "order_no")
    ambiguous = (
        spellings.groupBy("normal_order_no")
        .agg(count("*").alias("spellings"), F.min(sort_key)["order_no"].alias("main"))
        .filter(col("spellings") > 1)
    )
    variants = skew_safe_join(
        spellings, ambiguous, ["normal_order_no"], spread_by=["order_no"]
    )
    is_main = col("order_no") == col("main")
    return variants.select(*spellings.columns, is_main.alias("is_main"))


def window_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily line turnover by reason, to check that the rolling export window explains it.

    ``aged_out`` and ``newly_ordered`` lines are expected as the one-month window advances.
    ``vanished`` and ``backdated`` lines indicate cancellations or a faulty export.
    """
    history = read_history(spark, data_dir)
    days = export_days(history)
    counts = (
        transitions(history, days, ["order_date"])
        .withColumn("kind", classify_turnover())
        .groupBy("snapshot_date")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in _TURNOVER_KINDS))
    )
    runs = create_local_df(
        spark, build_comparisons(days), "snapshot_date date, previous_date date"
    )
    return runs.join(counts, "snapshot_date", "left").fillna(0)


def export_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and inconsistent dates per export, and flag stale exports.

    An export is stale if it duplicates the previous one. Checksums identify candidates, and only
    those are compared row by row.
    """
    history = read_history(spark, data_dir)
    finished_days = read_finished_days(spark, data_dir)
    is_risk_unknown = col("promised_date").isNull() | col("offline_date").isNull()
    metrics = {
        "row_count": count("*"),
        "blank_rows": count_if(all_of(col(field).isNull() for field in FIELDS)),
        "null_key_rows": count_if(~has_full_key()),
        "unscheduled_rows": count_if(col("scheduled_date").isNull()),
        "unjudged_rows": count_if(is_risk_unknown),
        "promised_before_order": count_if(col("promised_date") < col("order_date")),
    }
    audits = checkpoint(
        history.groupBy("snapshot_date").agg(
            bit_xor(row_hash(FIELDS)).alias("checksum"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    fingerprints = {
        row.snapshot_date: (row.row_count, row.checksum)
        for row in collect_per_day(audits)
    }
    days = sorted({*fingerprints, *finished_days})
    runs = (run for run in build_comparisons(days) if run.snapshot_date in fingerprints)
    candidates = [
        run
        for run in runs
        if fingerprints[run.snapshot_date] == fingerprints.get(run.baseline_date)
    ]
    stale_days = _find_duplicate_exports(history, candidates)
    flags = create_local_df(
        spark,
        [(day, day in finished_days, day in stale_days) for day in days],
        "snapshot_date date, is_marked boolean, is_stale boolean",
    )
    summary = flags.join(audits, "snapshot_date", "left").fillna(0)
    return summary.select("snapshot_date", "is_marked", *metrics, "is_stale")


def baseline_gate(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Validate completeness so that empty or truncated exports do not become the baseline.

    An export is accepted if it contains at least ``min_share`` of the lines expected from the last
    accepted export. Each result depends on earlier ones, but comparisons are batched to avoid a
    Spark job per day: the first pass covers all consecutive days, and later passes cover only the
    days after a rejection, with an increasing lookahead.
    """
    history = read_history(spark, data_dir)
    days = read_finished_days(spark, data_dir)
    overlaps, lookahead = {}, 1
    while True:
        results, pending_runs = _validate_exports(days, overlaps, min_share, lookahead)
        if not pending_runs:
            return create_local_df(spark, results, _VALIDATION_RESULT_SCHEMA)
        overlaps |= _count_line_overlaps(history, sorted(pending_runs))
        lookahead *= 3


def _find_duplicate_exports(
    history: DataFrame, runs: Sequence[Comparison]
) -> set[date]:
    """Return the days in ``runs`` whose rows match the baseline's, including duplicate counts."""
    count_diff = F.sum(when(col("side") == NEW, 1).otherwise(-1)).alias("surplus")
    diffs = (
        union_history_exports(history, runs)
        .groupBy("snapshot_date", *FIELDS)
        .agg(count_diff)
    )
    changed_days = export_days(diffs.filter(col("surplus") != 0))
    return {run.snapshot_date for run in runs}.difference(changed_days)


def _validate_exports(
    days: Sequence[date],
    overlaps: Mapping[Comparison, tuple[int, int]],
    min_share: float,
    lookahead: int,
) -> tuple[list[tuple], set[Comparison]]:
    """Validate exports in order and return the results and the comparisons still to compute.

    Exports without overlap counts are provisionally accepted.
    """
    results, required_runs, baseline = [], set(), None
    for index, day in enumerate(days):
        run = Comparison(day, baseline)
        if baseline and run not in overlaps:
            required_runs.update(
                Comparison(d, baseline) for d in days[index : index + lookahead]
            )
        expected, found = overlaps.get(run, (0, 0))
        accepted = found >= min_share * expected
        results.append((*run, expected, found, accepted))
        if accepted:
            baseline = day
    return results, required_runs - overlaps.keys()


def _count_line_overlaps(
    history: DataFrame, runs: Sequence[Comparison]
) -> dict[Comparison, tuple[int, int]]:
    """Count the baseline lines expected and found in the new export for each comparison."""
    is_new = col("side") == NEW
    counts = (
        union_history_exports(history.filter(has_full_key()), runs)
        .filter(is_new | in_export_window())
        .groupBy(*RUN_KEY, *KEY_FIELDS)
        .agg(
            bool_or(col("side") == OLD).alias("expected"),
            bool_or(is_new).alias("found"),
        )
        .filter("expected")
        .groupBy(*RUN_KEY)
        .agg(count("*"), count_if("found"))
    )
    overlaps = {Comparison(*row[:2]): row[2:] for row in counts.collect()}
    return {run: overlaps.get(run, (0, 0)) for run in runs}
