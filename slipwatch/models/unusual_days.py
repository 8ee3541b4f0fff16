"""Detect days on which a salesperson's order line change rate is unusually high or low."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    broadcast,
    col,
    count_if,
    date_add,
    expr,
    greatest,
    inline,
    least,
    lit,
    median,
    percent_rank,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from slipwatch.functions.columns import is_distinct_from
from slipwatch.operators.calendar import export_days
from slipwatch.operators.timeline import transitions, classify_turnover
from slipwatch.session import checkpoint
from slipwatch.sources.tables import read_history

# Signal name -> (denominator expression, label for a high rate, label for a low rate).
_SIGNALS = {
    "rescheduled": ("kept", "mass_replanning", "no_replanning"),
    "offline_moved": ("kept", "mass_replanning", "no_replanning"),
    "vanished": ("kept + vanished", "lines_missing", None),
    "backdated": ("kept + backdated", "lines_reappeared", None),
}

# Days up to this quantile of the change rate are inliers and define the baseline rate.
_INLIER_FRACTION = 0.8

# Weight of the team prior, as a pseudo-count of lines, when smoothing a salesperson's baseline.
_TEAM_LINES = 20

# Number of other days at which the dispersion estimate gets half weight.
_TRUSTED_DAYS = 4

# Scale factor from median absolute deviation to standard deviation.
_MAD_SCALE = 1.4826


def unusual_change_days(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Estimate each salesperson's baseline change rates and flag anomalous days.

    Returns one row per salesperson and export day, excluding the first day. Four signals are
    scored: ``rescheduled`` lines, lines whose off-machine date changed, lines that ``vanished``
    within their month, and newly added ``backdated`` lines. Each row holds the strongest signal and
    its ``score`` in standard deviations. At or above ``threshold``, ``finding`` gives the likely
    cause, such as a truncated export. Baselines with less history shrink more towards the team's.

    Individual scores miss stale exports and small team-wide replanning, so the pooled team counts
    also get a ``team_score``. If it reaches the threshold, every salesperson whose rate shifted at
    least half as far as the team's is flagged.
    """
    signals = checkpoint(_compute_daily_signals(read_history(spark, data_dir)))
    scored = checkpoint(_compute_salesperson_scores(signals))
    scored = scored.join(
        broadcast(_compute_team_scores(scored, threshold)), ["snapshot_date", "signal"]
    )
    cause = when(col("score") > 0, col("excess_name")).otherwise(col("lack_name"))
    team_strength = when(try_divide("shift", "team_shift") >= 0.5, F.abs("team_score"))
    strength = when(cause.isNull(), 0.0).otherwise(
        greatest(F.abs("score"), team_strength)
    )
    metric_cols = (
        "signal",
        "line_count",
        "changed_lines",
        "usual_rate",
        "score",
        "team_score",
    )
    candidate = struct(strength.alias("strength"), *metric_cols, cause.alias("cause"))
    is_unusual = col("top.strength") >= threshold
    return (
        scored.groupBy("snapshot_date", "sales_id")
        .agg(F.max(candidate).alias("top"))
        .select(
            "snapshot_date",
            "sales_id",
            *(f"top.{name}" for name in metric_cols),
            is_unusual.alias("is_unusual"),
            when(is_unusual, col("top.cause")).alias("finding"),
        )
    )


def _compute_daily_signals(history: DataFrame) -> DataFrame:
    """Compute ``changed_lines`` and ``line_count`` per day, salesperson and signal."""
    date_cols = {"rescheduled": "scheduled_date", "offline_moved": "offline_date"}
    transitions_df = transitions(
        history, export_days(history), [*date_cols.values(), "order_date", "sales_id"]
    )
    turnover_type = classify_turnover()
    date_change_counts = [
        count_if(
            (turnover_type == "kept") & is_distinct_from(f"before.{field}", field)
        ).alias(signal)
        for signal, field in date_cols.items()
    ]
    counts = (
        transitions_df.filter(col("previous_export").isNotNull())
        .groupBy("snapshot_date", "previous_export", "sales_id")
        .agg(
            *date_change_counts,
            *(
                count_if(turnover_type == name).alias(name)
                for name in ("kept", "vanished", "backdated")
            ),
        )
    )
    signals = [
        struct(
            lit(name).alias("signal"),
            col(name).alias("changed_lines"),
            expr(denominator).alias("line_count"),
            lit(high_label).alias("excess_name"),
            lit(low_label).cast("string").alias("lack_name"),
        )
        for name, (denominator, high_label, low_label) in _SIGNALS.items()
    ]
    elapsed_days = sequence(date_add("previous_export", 1), "snapshot_date")
    weekdays = size(F.filter(elapsed_days, lambda day: weekday(day) < 5)).alias(
        "weekdays"
    )
    signals_df = counts.select(
        "snapshot_date", "sales_id", weekdays, inline(array(*signals))
    )
    return signals_df.filter(col("line_count") > 0)


def _compute_salesperson_scores(signals: DataFrame) -> DataFrame:
    """Score each day against the salesperson's other inlier days, smoothed with the team rate."""
    salesperson_window = Window.partitionBy("sales_id", "signal")
    team_rates = (
        _with_team_rate(signals)
        .groupBy("signal")
        .agg(F.max("usual_rate").alias("team_rate"))
    )

    def leave_one_out_sum(count: str) -> Column:
        return F.sum(_count_if_inlier(count)).over(
            salesperson_window
        ) - _count_if_inlier(count)

    smoothed_changes = leave_one_out_sum("changed_lines") + _TEAM_LINES * col(
        "team_rate"
    )
    baseline_rate = smoothed_changes / (leave_one_out_sum("line_count") + _TEAM_LINES)
    flagged = _with_inlier_flag(
        signals.join(broadcast(team_rates), "signal"), salesperson_window
    )
    return _with_anomaly_scores(
        flagged.withColumn("usual_rate", baseline_rate), salesperson_window
    )


def _compute_team_scores(scored: DataFrame, threshold: float) -> DataFrame:
    """Score the team against its baseline. The result is small: one row per day and signal.

    Individual outliers are replaced by their expected counts so one salesperson cannot dominate.
    """
    expected_changes = col("line_count") * col("usual_rate")
    adjusted_changes = when(F.abs("score") >= threshold, expected_changes).otherwise(
        col("changed_lines")
    )
    team_df = _with_team_rate(scored.withColumn("changed_lines", adjusted_changes))
    team_cols = (col(name).alias(f"team_{name}") for name in ("shift", "score"))
    return _with_anomaly_scores(team_df, Window.partitionBy("signal")).select(
        "snapshot_date", "signal", *team_cols
    )


def _with_team_rate(signals: DataFrame) -> DataFrame:
    """Pool the counts per day and signal, and add the median daily rate as the baseline."""
    pooled = signals.groupBy("snapshot_date", "weekdays", "signal").agg(
        *(F.sum(count).alias(count) for count in ("changed_lines", "line_count"))
    )
    rate = col("changed_lines") / col("line_count")
    return pooled.withColumn(
        "usual_rate", median(rate).over(Window.partitionBy("signal"))
    )


def _with_inlier_flag(signals: DataFrame, days: WindowSpec) -> DataFrame:
    rank = percent_rank().over(days.orderBy(col("changed_lines") / col("line_count")))
    return signals.withColumn("ordinary", rank <= _INLIER_FRACTION)


def _count_if_inlier(count: str) -> Column:
    return when(col("ordinary"), col(count)).otherwise(0)


def _with_anomaly_scores(signals: DataFrame, days: WindowSpec) -> DataFrame:
    """Add each day's ``shift`` from the expected rate and its anomaly ``score``.

    The arcsine transform stabilises the variance across line counts. Changes within an order are
    correlated, so scores are also scaled by the dispersion measured over ``days``, a window with
    one row per export day. The expected rate allows for changes accumulated over weekdays without
    an export.
    """
    changed_lines = col("changed_lines")
    line_count = col("line_count")

    def arcsine_transform(count: Column) -> Column:
        return asin(sqrt((count + 3 / 8) / (line_count + 3 / 4)))

    cumulative_rate = 1 - F.pow(1 - col("usual_rate"), col("weekdays"))
    expected_rate = greatest(
        "usual_rate", least(changed_lines / line_count, cumulative_rate)
    )
    deviation = (
        2
        * sqrt(line_count + 0.5)
        * (
            arcsine_transform(changed_lines)
            - arcsine_transform(line_count * expected_rate)
        )
    )
    n_other_days = F.count("*").over(days) - 1
    dispersion = greatest(_MAD_SCALE * median(F.abs("deviation")).over(days), lit(1.0))
    score = col("deviation") / F.pow(
        dispersion, n_other_days / (n_other_days + _TRUSTED_DAYS)
    )
    deviations = signals.withColumns(
        {"deviation": deviation, "shift": changed_lines / line_count - expected_rate}
    )
    return deviations.withColumn("score", score)
