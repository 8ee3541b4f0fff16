"""Predict each line's lead time from off-machine to completion, and whether it will finish late."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    floor,
    least,
    length,
    lit,
    median,
    rint,
    struct,
    when,
    zeroifnull,
)

from slipwatch.functions.columns import clamp
from slipwatch.functions.rules import LEAD_DAYS
from slipwatch.functions.times import calendar_days_between, days_between
from slipwatch.models.logistic import fit_probability
from slipwatch.operators.dedup import keep_first
from slipwatch.operators.joins import skew_safe_join
from slipwatch.operators.timeline import (
    HISTORY_ORDER,
    get_completion_times,
    select_line_rows,
)
from slipwatch.schema import KEY_FIELDS
from slipwatch.session import checkpoint
from slipwatch.sources.tables import read_history, read_table

TRAIN_BEFORE = date(2024, 2, 1)

# Orders are grouped into power-of-two bands by line count: 1, 2-3, 4-7, ... and 32 or more.
_NUM_SIZE_BANDS = 6

# Lead times beyond this limit come from placeholder or mistyped dates, and are clipped to it.
_MAX_PLAUSIBLE_DAYS = 180


@dataclass(frozen=True)
class LeadTimeModel:
    """Additive model of lead days: a baseline per order size band plus an offset per salesperson."""

    days_by_band: Mapping[int, float]
    offsets: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame) -> "LeadTimeModel":
        """Fit the model on lines with ``sales_id``, ``order_lines`` and ``actual_days``.

        A single pass computes the median per salesperson and size band, with lead times rounded to
        whole hours to bound memory use. Band baselines and salesperson offsets are then fitted
        alternately to these medians. Each median's weight saturates with its row count, so one very
        large order cannot dominate a salesperson's offset.
        """
        hours = rint(
            clamp(col("actual_days"), -_MAX_PLAUSIBLE_DAYS, _MAX_PLAUSIBLE_DAYS) * 24
        )
        medians = checkpoint(
            lines.filter(col("actual_days").isNotNull())
            .groupBy("sales_id", _size_band().alias("band"))
            .agg(
                (median(hours) / 24).alias("days"),
                (count("*") / (count("*") + 10)).alias("weight"),
            )
        )
        days, weight = col("days"), col("weight")

        def fit_bands(offset: Column) -> dict[int, float]:
            adjusted = medians.withColumn("days", days - offset).groupBy("band")
            return dict(adjusted.agg(F.sum(weight * days) / F.sum(weight)).collect())

        def fit_offset(days_by_band: Mapping[int, float]) -> Column:
            sales_window = Window.partitionBy("sales_id")
            residual = days - _lookup_lead_days(days_by_band, col("band"))
            return F.sum(weight * residual).over(sales_window) / (
                F.sum(weight).over(sales_window) + 0.05
            )

        days_by_band = fit_bands(fit_offset(fit_bands(lit(0))))
        offsets = medians.select(
            "sales_id", fit_offset(days_by_band).alias("offset")
        ).distinct()
        return cls(days_by_band, offsets)

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_days``. Salespeople not seen in training get a zero offset."""
        estimate = _lookup_lead_days(self.days_by_band, _size_band()) + zeroifnull(
            "offset"
        )
        with_offset = skew_safe_join(
            lines, self.offsets, ["sales_id"], spread_by=KEY_FIELDS, how="left"
        )
        return with_offset.withColumn("predicted_days", estimate).drop("offset")


def learned_lead_days(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Estimate each line's days from off-machine to completion, replacing the 10-day default.

    Trains on lines first exported before ``train_before`` and returns predictions for the rest,
    with ``actual_days`` where known. Each line's attributes come from its latest exported row.
    """
    fields = ["offline_date", "sales_id"]
    lines = checkpoint(
        select_line_rows(read_history(spark, data_dir), fields)
        .groupBy(*KEY_FIELDS)
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max(struct(*HISTORY_ORDER, *fields)).alias("last"),
        )
        .select(*KEY_FIELDS, "first_date", "last.offline_date", "last.sales_id")
        .transform(_join_completions, read_table(spark, data_dir, "line_completions"))
    )
    order_sizes = lines.groupBy("order_no").agg(count("*").alias("order_lines"))
    dated_lines = lines.filter(col("offline_date").isNotNull())
    lines = skew_safe_join(
        dated_lines, order_sizes, ["order_no"], spread_by=["line_no"]
    )
    is_training = col("first_date") < train_before
    predictions = LeadTimeModel.fit(lines.filter(is_training)).predict(
        lines.filter(~is_training)
    )
    return predictions.select(
        *KEY_FIELDS, "offline_date", "actual_days", "predicted_days"
    )


def late_finish_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict, as of a line's first export, the probability that it misses its promised date.

    Trains on lines first exported before ``train_before`` and returns predictions for the rest.
    The main feature is the margin between the promised date and the predicted completion date.
    To avoid leakage, features use only data available on the line's first export date.
    """
    rows = select_line_rows(
        read_history(spark, data_dir), ["promised_date", "offline_date", "sales_id"]
    )
    reversed_rows = rows.withColumn("row_pos", bitwise_not("row_pos"))
    first_states = checkpoint(
        keep_first(reversed_rows, KEY_FIELDS, HISTORY_ORDER)
        .withColumnRenamed("snapshot_date", "first_date")
        .transform(_join_completions, read_table(spark, data_dir, "line_completions"))
    )
    cumulative_window = Window.partitionBy("order_no").orderBy("first_date")
    order_sizes = first_states.groupBy("order_no", "first_date").agg(
        F.sum(count("*")).over(cumulative_window).alias("order_lines")
    )
    promised_lines = first_states.filter(col("promised_date").isNotNull())
    lines = skew_safe_join(
        promised_lines, order_sizes, ["order_no", "first_date"], spread_by=["line_no"]
    )

    is_training = col("first_date") < train_before
    lines = LeadTimeModel.fit(lines.filter(is_training)).predict(lines)
    margin = days_between("offline_date", "promised_date") - col("predicted_days")
    lines = checkpoint(
        lines.select(
            *KEY_FIELDS,
            "first_date",
            (col("finished_at") > col("promised_date")).alias("finished_late"),
            margin.alias("margin"),
            calendar_days_between("first_date", "offline_date").alias("days_ahead"),
        )
    )
    probability = fit_probability(
        lines.filter(is_training), "finished_late", _lateness_features()
    )
    return lines.filter(~is_training).select(
        *KEY_FIELDS, "first_date", "finished_late", probability.alias("probability")
    )


def _lateness_features() -> dict[str, Column]:
    margin = when(F.abs("margin") <= _MAX_PLAUSIBLE_DAYS, col("margin"))
    return {
        "margin_close": clamp(margin, -3, 3),
        "margin_near": clamp(margin, -8, 8),
        "margin_wide": clamp(margin, -20, 20),
        "shortfall": clamp(margin, -8, 0),
        "margin_unknown": margin.isNull(),
        "weeks_ahead": floor(clamp(col("days_ahead"), 0, 63) / 7),
    }


def _join_completions(lines: DataFrame, completions: DataFrame) -> DataFrame:
    joined = lines.join(get_completion_times(completions), list(KEY_FIELDS), "left")
    return joined.withColumn("actual_days", days_between("offline_date", "finished_at"))


def _size_band() -> Column:
    return least(length(F.bin("order_lines")), lit(_NUM_SIZE_BANDS)) - 1


def _lookup_lead_days(days_by_band: Mapping[int, float], band: Column) -> Column:
    """Return the lead days of the nearest band seen in training, or ``LEAD_DAYS`` if there is none."""
    baselines = days_by_band or {0: float(LEAD_DAYS)}
    nearest_bands = [
        min(sorted(baselines), key=lambda b: abs(b - i)) for i in range(_NUM_SIZE_BANDS)
    ]
    return lit([baselines[b] for b in nearest_bands])[band]
