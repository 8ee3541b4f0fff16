"""Byte-level prediction by partial matching (PPM), with escape method C and full symbol exclusion.

An n-gram is a byte and its preceding context, packed into a long in big-endian order. The context
trie is stored as one table per depth, and an n-gram's parent is its suffix without the first byte.
Each node has at most 256 symbols and 256 children, so no window or join here has a hot key.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    log10,
    shiftright,
    struct,
    when,
)

from slipwatch.llm.batches import lengths_to_offsets, get_string_buffers

ALPHABET_SIZE = 256
MAX_ORDER = 6

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = b"\xff"


def extract_byte_ngrams(
    texts: pa.StringArray, order: int
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text marker, along with per-text offsets."""
    delimited = pc.binary_join_element_wise(
        BOUNDARY * order, texts.cast(pa.binary()), BOUNDARY, b""
    )
    data, offsets = get_string_buffers(delimited)
    padded = np.append(data, np.zeros(7, np.uint8))
    ngrams = np.ndarray(len(data), ">u8", padded, strides=1) >> np.uint64(
        8 * (7 - order)
    )
    cross_boundary_indices = (offsets[1:, None] - np.arange(1, order + 1)).ravel()
    ngrams = np.delete(ngrams, cross_boundary_indices).view(np.int64)
    return pa.array(ngrams).dictionary_encode(), lengths_to_offsets(
        np.diff(offsets) - order
    )


def compute_ngram_log_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add ``log_p``, the log10 probability of each n-gram's last byte given its context.

    ``counts`` has one row per n-gram (``event``) with its training ``count``, which may be 0. In
    each context, an observed symbol is weighted by its count and the escape by the number of
    distinct observed symbols. An escape backs off to the next shorter context, excluding symbols
    already ruled out. The empty context backs off to a uniform distribution over unseen bytes.
    """
    nodes = _with_context_stats(counts, order)
    log_p = _context_log_probability(
        col("count"), col("total"), col("symbols"), col("after_escape")
    )
    return nodes.select(*counts.columns, log_p.alias("log_p"))


def _with_context_stats(counts: DataFrame, depth: int) -> DataFrame:
    """Add the context's ``total`` and ``symbols``, and backoff log probability ``after_escape``.

    Every symbol observed in a context is also observed in its parent, so the exclusion set after
    an escape is just the symbols of the escaped context.
    """
    context_window = Window.partitionBy(shiftright("event", 8))
    is_seen = col("count") > 0
    context_stats = {
        "total": F.sum("count").over(context_window),
        "symbols": count_if(is_seen).over(context_window),
    }
    if depth == 0:
        unseen_bytes = greatest(ALPHABET_SIZE - col("symbols"), lit(1))
        return counts.withColumns(context_stats).withColumn(
            "after_escape", -log10(unseen_bytes)
        )

    suffix = col("event").bitwiseAND((1 << 8 * depth) - 1)
    parent_counts = counts.groupBy(suffix.alias("event")).agg(
        F.sum("count").alias("count")
    )
    parents = _with_context_stats(parent_counts, depth - 1).select(
        col("event").alias("shorter"), struct("*").alias("parent")
    )
    excluded_count = F.sum(when(is_seen, col("parent.count")).otherwise(0)).over(
        context_window
    )
    nodes = counts.withColumn("shorter", suffix).join(parents, "shorter")
    backoff_log_p = _context_log_probability(
        when(~is_seen, col("parent.count")),
        col("parent.total") - col("excluded"),
        col("parent.symbols") - col("symbols"),
        col("parent.after_escape"),
    )
    return nodes.withColumns({**context_stats, "excluded": excluded_count}).select(
        *counts.columns, *context_stats, backoff_log_p.alias("after_escape")
    )


def _context_log_probability(
    count: Column, total: Column, n_symbols: Column, backoff_log_p: Column
) -> Column:
    """Return the log probability with backoff. A context with no symbols has no escape penalty."""
    return (
        when(count > 0, log10(count / (total + n_symbols)))
        .when(n_symbols > 0, log10(n_symbols / (total + n_symbols)) + backoff_log_p)
        .otherwise(backoff_log_p)
    )
