"""Deduplicate long repeated passages using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences yield every residue modulo its
period. Two copies of a passage therefore align on cover positions within one period, regardless of
where they start. Short anchors are hashed only at those positions: 5 out of every 21 for 35-word
passages. Each duplicate anchor is then extended to every full window that contains it, and only
those candidate windows are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    unhex,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from slipwatch.llm.batches import (
    Batches,
    PhraseBuffer,
    concat_ranges,
    find_run_offsets,
    iter_text_chunks,
)
from slipwatch.llm.corpus import document_key, unpack_row, pack_row
from slipwatch.llm.staging import materialize
from slipwatch.llm.text import (
    WHITE_SPACE,
    let,
    to_regex_class,
    merge_spans,
    null_to_empty,
)
from slipwatch.operators.joins import skew_safe_join, bloom_anti_join

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

REMEMBERED_PHRASES = 1 << 18

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_HASHED_SCHEMA = "hash bigint, more_hash int, surplus boolean, key bigint, position int"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, spans_column: str | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected on
    the original input. Words are split on ASCII whitespace and compared without normalization using
    a 96-bit hash. Retained words keep their trailing whitespace. Texts with nothing to remove, such
    as short, empty or null ones, are unchanged. Repeated rows are duplicates regardless of their ids.

    All rows and columns are returned. If ``spans_column`` is set, the removed spans are added as
    ``(start, stop)`` word positions, replacing any existing column of that name.
    """
    key = document_key(docs).alias("key")
    texts = docs.select(key, null_to_empty("text").alias("text"))
    duplicates = _find_extra_duplicates(texts)
    repeated_spans = _find_repeated_spans(
        bloom_anti_join(texts, duplicates, "key"), window
    )
    duplicate_spans = skew_safe_join(
        duplicates, repeated_spans.withColumnRenamed("key", "first"), ["first"], ["key"]
    )
    repeated_spans = repeated_spans.unionByName(duplicate_spans.drop("first"))
    rows = docs.select(pack_row(), key).join(repeated_spans, "key", "left")
    text = col("row.text").cast("string")
    spans = col("spans")
    output_columns = {
        "text": when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    }
    if spans_column:
        output_columns[spans_column] = coalesce(spans, array().cast(_SPANS_TYPE))
    return unpack_row(rows, output_columns)


def choose_cover_period(window: int) -> int:
    """Return the largest period whose anchors span at least a third of the window, to stay selective."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    return max(
        period for period in DIFFERENCE_COVERS if 3 * (window - period + 1) >= window
    )


def _find_extra_duplicates(texts: DataFrame) -> DataFrame:
    """Map the ``key`` of each extra duplicate to the ``first`` key, whose spans it reuses.

    Two copies of a text are enough to detect its repeats, so the min and max keys are excluded.
    """
    digests = materialize(texts.select("key", unhex(sha2("text", 256)).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        count("*").alias("copies"),
    )
    members = skew_safe_join(
        digests, groups.filter(col("copies") > 2), ["digest"], ["key"]
    )
    extra_duplicates = members.filter(~col("key").isin(col("first"), col("last")))
    return materialize(extra_duplicates.select("key", "first").distinct())


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``key`` and merged ``spans`` of each text that contains repeated windows."""
    period = choose_cover_period(window)
    anchor_width = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def hash_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = PhraseHasher()
        for rows, chunk in iter_text_chunks(batches):
            phrases = PhraseBuffer(chunk)
            counts = np.where(
                phrases.n_words >= window, phrases.n_words - anchor_width + 1, 0
            )
            doc_indices = np.repeat(np.arange(len(rows)), counts)
            positions = concat_ranges(np.zeros_like(counts), counts)
            is_anchor = in_cover[positions % period]
            doc_indices = doc_indices[is_anchor]
            positions = positions[is_anchor]
            yield hasher.hashed(
                rows["key"], phrases, doc_indices, positions, anchor_width
            )

    def hash_candidate_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = PhraseHasher()
        for rows, chunk in iter_text_chunks(batches):
            phrases = PhraseBuffer(chunk)
            spans = rows["spans"].flatten()
            doc_indices = np.repeat(np.arange(len(rows)), rows["spans"].value_lengths())
            starts = np.maximum(spans.field("start"), 0)
            counts = (
                np.minimum(
                    spans.field("stop"), phrases.n_words[doc_indices] - window + 1
                )
                - starts
            )
            doc_indices = np.repeat(doc_indices, counts)
            positions = concat_ranges(starts, counts)
            yield hasher.hashed(rows["key"], phrases, doc_indices, positions, window)

    # A 64-bit hash is enough for anchors, since a collision only adds extra candidate windows.
    anchors = _filter_duplicate_hashes(
        texts.mapInArrow(hash_anchors, _HASHED_SCHEMA), ["hash"]
    )
    candidate_spans = _merge_spans_by_key(
        anchors, col("position") - (period - 1), period
    )
    window_hashes = texts.join(candidate_spans, "key").mapInArrow(
        hash_candidate_windows, _HASHED_SCHEMA
    )
    repeated_windows = _filter_duplicate_hashes(window_hashes, ["hash", "more_hash"])
    return _merge_spans_by_key(repeated_windows, col("position"), window)


class PhraseHasher:
    """Hashes the phrases in one task and flags those already emitted twice as ``surplus``.

    Phrases that repeat within a chunk are cached. When the cache overflows, only entries from the
    current chunk are retained, which flags fewer rows but does not affect the result.
    """

    def __init__(self):
        self._repeated = np.empty((0, 2), np.int64)

    def hashed(
        self,
        keys: pa.Array,
        phrases: PhraseBuffer,
        doc_indices: np.ndarray,
        starts: np.ndarray,
        width: int,
    ) -> pa.RecordBatch:
        """Return one hash row per ``width``-word phrase, located by ``doc_indices`` and ``starts``."""
        digests = map(
            xxh3_128_digest, phrases.at(phrases.first_word[doc_indices] + starts, width)
        )
        hash_pairs = np.fromiter(digests, "V16", len(starts)).view("<i8").reshape(-1, 2)
        return pa.record_batch(
            {
                "hash": hash_pairs[:, 0],
                "more_hash": hash_pairs[:, 1].astype(np.int32),
                "surplus": self._surplus(hash_pairs),
                "key": keys.take(doc_indices),
                "position": starts.astype(np.int32),
            }
        )

    def _surplus(self, hash_pairs: np.ndarray) -> np.ndarray:
        order = np.argsort(hash_pairs[:, 0])
        run_offsets = find_run_offsets(*hash_pairs[order].T)
        distinct = hash_pairs[order[run_offsets[:-1]]]
        counts = np.diff(run_offsets)
        cache_indices = np.searchsorted(self._repeated[:, 0], distinct[:, 0])
        in_bounds = np.flatnonzero(cache_indices < len(self._repeated))
        is_cached = np.zeros(len(distinct), bool)
        is_cached[in_bounds] = (
            self._repeated[cache_indices[in_bounds]] == distinct[in_bounds]
        ).all(axis=1)
        should_cache = ~is_cached & (counts > 1)
        self._repeated = np.insert(
            self._repeated, cache_indices[should_cache], distinct[should_cache], axis=0
        )
        if len(self._repeated) > REMEMBERED_PHRASES:
            self._repeated = distinct[is_cached | should_cache]
        is_surplus = np.empty(len(order), bool)
        is_surplus[order] = concat_ranges(2 * is_cached, counts) >= 2
        return is_surplus


def _filter_duplicate_hashes(hashes: DataFrame, hash_columns: list[str]) -> DataFrame:
    """Return the rows whose hash is not unique.

    ``surplus`` rows are known duplicates and need no count, so they are salted by document key to
    avoid skew.
    """
    salted = hashes.withColumn("salt", when(col("surplus"), col("key"))).drop("surplus")
    hash_count = count("*").over(Window.partitionBy(*hash_columns, "salt"))
    counted = salted.withColumn("copies", hash_count)
    return counted.filter(col("salt").isNotNull() | (col("copies") > 1))


def _merge_spans_by_key(df: DataFrame, start: Column, width: int) -> DataFrame:
    starts = df.select("key", start.alias("start")).repartition("key")
    grouped = starts.groupBy("key").agg(
        sort_array(collect_set("start")).alias("starts")
    )
    return materialize(
        grouped.select("key", merge_spans(col("starts"), width).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    space = to_regex_class(WHITE_SPACE)

    def concat_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        parts = zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return concat_ws("", flatten(parts))

    return let(
        regexp_extract_all(text, lit(f"[^{space}]+[{space}]*"), 0),
        concat_remaining_words,
    )
