"""Counts events in texts and sums their scores under a model of any size.

An event is the unit a language model predicts: a word, or a byte with its context. Scores for the
most frequent events are broadcast, up to the broadcast limit, and the rest are looked up with a
join. Every event is scored, and the hot keys stay out of the join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import ArrayType, StructType

from slipwatch.llm.batches import Batches, segment_sums, iter_text_chunks
from slipwatch.llm.staging import Scratch
from slipwatch.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT

# Maps a batch of texts to a flat array of events and the per-text offsets into it.
EventExtractor = Callable[[pa.StringArray], tuple[pa.DictionaryArray, np.ndarray]]


@dataclass(frozen=True)
class EventScoreTable:
    """A model stored as a table of ``event``, its frequency (``uses``) and score columns to sum."""

    find_events: EventExtractor
    prices: DataFrame

    @property
    def columns(self) -> list[str]:
        """The names of the score columns."""
        return self.prices.drop("event", "uses").columns


def count_events(
    texts: DataFrame, extract_events: EventExtractor, event_type: str
) -> DataFrame:
    """Count each ``event`` in all rows (``uses``) and in rows with ``learn`` true (``count``)."""

    def count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            events, offsets = extract_events(chunk)
            is_training = np.repeat(
                rows["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            bins = 2 * events.indices.to_numpy() + is_training
            counts = np.bincount(bins, minlength=2 * len(events.dictionary)).reshape(
                -1, 2
            )
            yield pa.record_batch(
                {
                    "event": events.dictionary,
                    "uses": counts.sum(axis=1),
                    "count": counts[:, 1],
                }
            )

    partial_counts = texts.select("text", "learn").mapInArrow(
        count_batches, f"event {event_type}, uses bigint, count bigint"
    )
    return partial_counts.groupBy("event").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_event_scores(
    texts: DataFrame, models: Sequence[EventScoreTable], scratch: Scratch
) -> DataFrame:
    """Replace ``text`` with each score column summed over its events, reading the texts once."""
    sc = texts.sparkSession.sparkContext
    broadcast_models = [
        (model.find_events, sc.broadcast(_collect_frequent_events(model.prices)))
        for model in models
    ]

    def score_frequent_events(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            rows = rows.drop_columns(["text"])
            for model_index, (extract_events, broadcast_scores) in enumerate(
                broadcast_models
            ):
                sums, rare_events = _sum_frequent_event_scores(
                    *extract_events(chunk), broadcast_scores.value
                )
                for name, values in {
                    **sums,
                    f"rare_{model_index}": rare_events,
                }.items():
                    rows = rows.append_column(name, values)
            yield rows

    passthrough = texts.drop("text")
    schema = StructType(list(passthrough.schema))
    for model_index, model in enumerate(models):
        for name in model.columns:
            schema.add(name, model.prices.schema[name].dataType)
        schema.add(
            f"rare_{model_index}", ArrayType(model.prices.schema["event"].dataType)
        )
    partial_scores = texts.mapInArrow(score_frequent_events, schema)
    partial_scores = scratch.store(
        partial_scores.withColumn("serial", monotonically_increasing_id())
    )

    score_columns = [name for model in models for name in model.columns]
    scores = partial_scores.select("serial", *score_columns)
    for model_index, model in enumerate(models):
        rare_events = partial_scores.select(
            "serial", explode(f"rare_{model_index}").alias("event")
        )
        rare_scores = rare_events.join(model.prices.hint("merge"), "event").select(
            "serial", *model.columns
        )
        scores = scores.unionByName(rare_scores, allowMissingColumns=True)
    totals = scores.groupBy("serial").agg(
        *(F.sum(name).alias(name) for name in score_columns)
    )
    return (
        partial_scores.select("serial", *passthrough.columns)
        .join(totals, "serial")
        .drop("serial")
    )


def _collect_frequent_events(scores: DataFrame) -> pa.Table:
    """Collect the most frequent events that fit the broadcast limit, in whole frequency buckets."""
    limit = scores.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    bucket = floor(4 * log2("uses"))
    row_bytes = octet_length(col("event").cast("string")) + 8 * len(scores.columns)
    min_bucket = float("inf")
    remaining_bytes = int(limit)
    for bucket_id, size in sorted(
        scores.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - size) >= 0:
            min_bucket = bucket_id
    return scores.filter(bucket >= min_bucket).drop("uses").toArrow().combine_chunks()


def _sum_frequent_event_scores(
    events: pa.DictionaryArray, offsets: np.ndarray, scores: pa.Table
) -> tuple[dict[str, pa.Array], pa.ListArray]:
    """Return per-text sums for the events in ``scores``, and each text's unmatched events."""
    codes = events.indices.to_numpy()
    row_codes = pc.index_in(scores["event"], events.dictionary).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(row_codes >= 0)
    sums = {}
    for name in scores.drop_columns(["event"]).column_names:
        score_by_code = np.zeros(len(events.dictionary))
        score_by_code[row_codes[matched_rows]] = scores[name].to_numpy()[matched_rows]
        sums[name] = pa.array(segment_sums(score_by_code.take(codes), offsets)).cast(
            scores[name].type
        )
    is_rare = np.ones(len(events.dictionary), bool)
    is_rare[row_codes[matched_rows]] = False
    rare_positions = np.flatnonzero(is_rare.take(codes))
    rare_events = events.dictionary.take(codes[rare_positions])
    return sums, pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, offsets), rare_events
    )
