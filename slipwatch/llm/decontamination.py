"""Detects benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from slipwatch.llm.corpus import doc_id, document_key, unpack_row, pack_row
from slipwatch.llm.positional_index import PositionalIndex, extract_terms
from slipwatch.llm.staging import Scratch, materialize
from slipwatch.llm.text import count_covered_words, let, null_to_empty
from slipwatch.operators.joins import broadcast_if_small, skew_safe_join


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find the word spans in each document that match benchmark text.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` and the matched ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each item is split into n-grams of
    ``window`` words; shorter items are matched whole. A word counts as a hit if any match covers
    it. ``slop`` lets words shift by up to that many positions, to catch lightly edited copies.

    Matching ignores ASCII punctuation and ASCII case. Null texts have no words and never match.
    Item ids are deduplicated and sorted as strings, and a null id becomes the empty string. Every
    row of ``docs``, including duplicates, gets the result for its own text.
    """
    key = document_key(docs)
    phrases, phrase_items = _build_benchmark_ngrams(benchmark, window)
    with Scratch(docs.sparkSession) as scratch:
        index = _build_index(docs, key, phrases, scratch)
        matches = materialize(index.search(phrases, slop))
        lengths = materialize(index.lengths())

    matched_items = skew_safe_join(
        matches.select("key", "phrase_id").distinct(),
        phrase_items,
        ["phrase_id"],
        ["key"],
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    joined = (
        docs.select(doc_id(), key.alias("key"))
        .join(lengths, "key")
        .join(_merge_hit_spans(matches), "key", "left")
        .join(item_ids, "key", "left")
    )
    spans, item_ids = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    return joined.select(
        "doc_id", "n_words", count_covered_words(spans).alias("n_hit"), spans, item_ids
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving all columns."""
    key = document_key(docs)
    phrases, _ = _build_benchmark_ngrams(benchmark, window)
    with Scratch(docs.sparkSession) as scratch:
        matches = _build_index(docs, key, phrases, scratch).search(phrases, slop)
        contaminated_keys = materialize(matches.select("key").distinct())
    rows = docs.select(pack_row(), key.alias("key"))
    return unpack_row(
        rows.join(broadcast_if_small(contaminated_keys), "key", "left_anti"), {}
    )


def _build_benchmark_ngrams(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct n-grams as phrases, and a mapping from ``phrase_id`` to ``item_id``."""
    if window < 1:
        raise ValueError("A window needs at least one word")

    def build_ngrams(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - window + 1, lit(1)))
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(terms, start, window))
        )

    ngrams = benchmark.select(
        null_to_empty("item_id").alias("item_id"),
        explode(let(extract_terms("text"), build_ngrams)).alias("window"),
    ).filter(col("window") != "")
    phrases = materialize(
        ngrams.select("window")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items = (
        ngrams.distinct().join(phrases, "window").select("phrase_id", "item_id")
    )
    return (
        phrases.select("phrase_id", split("window", " ").alias("terms")),
        phrase_items,
    )


def _build_index(
    docs: DataFrame, key: Column, phrases: DataFrame, scratch: Scratch
) -> PositionalIndex:
    vocabulary = phrases.select(explode("terms").alias("term"))
    return PositionalIndex.build(docs, key, scratch.new_location(), vocabulary)


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match spans within each document."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(
        prev_max_stop.isNull() | (col("start") > prev_max_stop), col("start")
    )
    islands = matches.withColumn("opens", span_start).withColumn(
        "start", F.max("opens").over(window_spec)
    )
    spans = islands.groupBy("key", "start").agg(F.max("stop").alias("stop"))
    return spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
