"""Scores document quality as the length-weighted mean of per-line CRF probabilities."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, size, split, xxhash64

from slipwatch.llm.batches import (
    Batches,
    segment_sums,
    lengths_to_offsets,
    iter_text_chunks,
)
from slipwatch.llm.chain_crf import ChainCrf, fit_chain_crf
from slipwatch.llm.corpus import doc_id
from slipwatch.llm.line_features import N_FEATURES, LineFeatures, extract_line_features
from slipwatch.llm.text import null_to_empty
from slipwatch.session import create_local_df


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 100_000,
) -> ChainCrf:
    """Train the model on ``labels``, which has ``doc_id`` and ``quality`` (1 = good, 0 = bad).

    Training uses a hash-based sample of whole labelled documents, capped at ``max_documents``
    documents and ``max_lines`` lines. Features come from the text only. Null and conflicting labels
    are ignored, and rows are deduplicated. With no labels, the model scores every line 0.5.
    """

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            features, lengths, offsets = extract_line_features(texts)
            yield pa.record_batch(
                {
                    "draw": rows["draw"],
                    "good": rows["good"],
                    "features": pa.ListArray.from_arrays(
                        offsets * N_FEATURES, features.ravel()
                    ),
                    "lengths": pa.ListArray.from_arrays(offsets, lengths),
                }
            )

    featurized = _sample_labelled_documents(
        docs, labels, max_documents, max_lines
    ).mapInArrow(
        extract_features,
        "draw bigint, good boolean, features array<float>, lengths array<int>",
    )
    sample = featurized.toArrow().sort_by("draw")
    features, lengths = (
        sample[name].combine_chunks() for name in ("features", "lengths")
    )
    lines = LineFeatures(
        features.flatten().to_numpy().reshape(-1, N_FEATURES),
        lengths.flatten().to_numpy(),
        lengths_to_offsets(lengths.value_lengths().to_numpy()),
    )
    return fit_chain_crf(lines, sample["good"].to_numpy())


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` from 0 to 1, and ``line_scores``.

    Each non-blank line is scored by its forward-backward marginal probability of being good. The
    document score is the mean line score, weighted by length in bytes. A null or blank text has no
    lines and scores 0. Rows are scored independently, without a shuffle.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            lines = extract_line_features(texts)
            marginals = model.marginals(lines)
            weighted_sums = segment_sums(marginals * lines.lengths, lines.offsets)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "score": weighted_sums
                    / np.maximum(segment_sums(lines.lengths, lines.offsets), 1),
                    "line_scores": pa.ListArray.from_arrays(lines.offsets, marginals),
                }
            )

    texts = docs.select(doc_id(), null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        score_batches, "doc_id bigint, score double, line_scores array<double>"
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Return sampled ``text`` rows with their ``good`` label. Sampling shuffles no other texts."""
    label_means = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("mean")
    )
    consistent_labels = label_means.filter(col("mean").isin(0, 1))
    text = null_to_empty("text")
    texts = docs.select(
        "doc_id", xxhash64("doc_id", text).alias("draw"), text.alias("text")
    )
    line_counts = texts.select(
        "doc_id", "draw", size(split("text", "\n")).alias("n_lines")
    )
    candidates = (
        line_counts.distinct()
        .join(consistent_labels, "doc_id")
        .select("draw", col("mean") == 1, "n_lines")
        .orderBy("draw")
    )
    sampled_rows, remaining_lines = [], max_lines
    for doc_hash, is_good, n_lines in candidates.take(max_documents):
        if n_lines <= remaining_lines:
            sampled_rows.append((doc_hash, is_good))
            remaining_lines -= n_lines
    sample = create_local_df(
        docs.sparkSession, sampled_rows, "draw bigint, good boolean"
    )
    return texts.join(broadcast(sample), "draw").dropDuplicates(["draw"])
