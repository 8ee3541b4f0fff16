"""Scores document log-likelihood with a byte-level PPM model and a word unigram baseline."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, octet_length

from slipwatch.llm.batches import split_words
from slipwatch.llm.corpus import doc_id
from slipwatch.llm.event_prices import EventScoreTable, count_events, sum_event_scores
from slipwatch.llm.ppm import (
    MAX_ORDER,
    extract_byte_ngrams,
    compute_ngram_log_probabilities,
)
from slipwatch.llm.staging import Scratch, materialize
from slipwatch.llm.text import null_to_empty

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""


def score_log_likelihood(
    docs: DataFrame, learn_from: Column, order: int = 4, smoothing: float = 0.5
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score every row.

    Both models lowercase ASCII letters, and neither is pruned. The result has ``doc_id``, a
    ``learned`` flag marking the training rows, and:

    - ``score``: the log10 probability of the text's bytes and end marker, each conditioned on up to
      ``order`` preceding bytes. ``bits_per_byte`` is the equivalent code length.
    - ``base_score``: the unigram log10 probability of the text's ``n_tokens`` tokens (its words
      plus an end token), with additive ``smoothing``. ``n_known`` of them occur in the training
      data, which has ``train_tokens`` tokens in total.

    A null text is treated as empty, so only its end marker is scored. A null ``learn_from`` is
    treated as false. Duplicate rows each count in training and scoring. With no training data,
    bytes are uniformly distributed and ``base_score`` is 0.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    text = null_to_empty("text")
    texts = docs.select(
        doc_id(),
        coalesce(learn_from, lit(False)).alias("learn"),
        (octet_length(text) + 1).alias("n_symbols"),
        text.alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        word_model, train_tokens = _fit_word_model(texts, smoothing, scratch)
        scored = materialize(
            sum_event_scores(
                texts, [word_model, _fit_byte_model(texts, order, scratch)], scratch
            )
        )
    return scored.select(
        "doc_id",
        col("learn").alias("learned"),
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (col("score") / -math.log10(2) / col("n_symbols")).alias("bits_per_byte"),
    )


def _fit_byte_model(texts: DataFrame, order: int, scratch: Scratch) -> EventScoreTable:
    def extract_ngrams(chunk: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
        return extract_byte_ngrams(pc.ascii_lower(chunk), order)

    ngrams = compute_ngram_log_probabilities(
        scratch.store(count_events(texts, extract_ngrams, "bigint")), order
    )
    scores = ngrams.select("event", "uses", col("log_p").alias("score"))
    return EventScoreTable(extract_ngrams, scratch.store(scores))


def _fit_word_model(
    texts: DataFrame, smoothing: float, scratch: Scratch
) -> tuple[EventScoreTable, int]:
    counts = scratch.store(count_events(texts, _extract_tokens, "string"))
    in_vocab = col("count") > 0
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(in_vocab)
    ).first()
    probability = (col("count") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    scores = counts.select(
        "event",
        "uses",
        lit(1).alias("n_tokens"),
        in_vocab.cast("int").alias("n_known"),
        log10(probability).alias("base_score"),
    )
    return EventScoreTable(_extract_tokens, scores), train_tokens


def _extract_tokens(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary))
    vocabulary = pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])])
    return pa.DictionaryArray.from_arrays(codes, vocabulary), offsets + np.arange(
        len(offsets)
    )
