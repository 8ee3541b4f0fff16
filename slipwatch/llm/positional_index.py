"""A positional inverted index, searched by intersecting posting lists, rarest term first."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    broadcast,
    col,
    count,
    explode,
    first,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    transform,
)

from slipwatch.functions.columns import ColumnOrName
from slipwatch.llm.staging import materialize
from slipwatch.llm.text import lower_ascii, extract_words
from slipwatch.operators.joins import fits_broadcast, skew_safe_join

POSTING_SCHEMA = "term string, key bigint, position int"

# Every non-alphanumeric ASCII character is a term separator.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Sentinel term appended to each text. Its position equals the text's word count.
_END_OF_TEXT = ""


def extract_terms(text: ColumnOrName) -> Column:
    """Split a text into index terms, lowercasing ASCII letters."""
    return transform(extract_words(text, SEPARATORS), lambda word: lower_ascii(word))


@dataclass(frozen=True)
class PositionalIndex:
    """A stored index with a row per occurrence: ``term``, document ``key``, word ``position``."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        key: Column,
        location: str,
        vocabulary: DataFrame | None = None,
    ) -> "PositionalIndex":
        """Index the documents into a new directory, in one pass and without shuffling them.

        If the query phrases are known in advance, pass their ``vocabulary`` (a DataFrame with a
        ``term`` column) so that posting lists for other terms can be skipped.
        """
        words = array_append(extract_words("text", SEPARATORS), _END_OF_TEXT)
        exploded = docs.select(
            key.alias("key"), posexplode_outer(words).alias("position", "word")
        )
        postings = exploded.select(
            lower_ascii(col("word")).alias("term"), "key", "position"
        )
        if vocabulary is not None:
            sentinel = docs.sparkSession.range(1).select(lit(_END_OF_TEXT))
            postings = _prefilter_postings(
                postings, vocabulary.select("term").union(sentinel)
            )
        postings.write.parquet(location)
        return cls.open(docs.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "PositionalIndex":
        """Open an existing index."""
        return cls(spark.read.schema(POSTING_SCHEMA).parquet(location))

    def lengths(self) -> DataFrame:
        """Return each document's ``key`` and word count (``n_words``)."""
        sentinels = self.postings.filter(col("term") == _END_OF_TEXT)
        return sentinels.groupBy("key").agg(
            F.max("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, each with a unique ``phrase_id`` and a ``terms`` array.

        Each occurrence of a phrase's rarest term is a pivot. The phrase matches there if every
        other term is within ``slop`` words of its expected position. Returns ``phrase_id``,
        ``key``, the ``start`` and ``stop`` of the matched span, and whether the match is ``exact``.
        """
        ranked_terms = self._rarest_first(phrases)
        rarest = ranked_terms.filter(col("rank") == 1).select("term", "phrase_id")
        pivots = skew_safe_join(self.postings, rarest, ["term"], ["key"]).select(
            "phrase_id", "key", col("position").alias("pivot")
        )
        # The second-rarest term prunes nearly all pivots before the long posting lists are joined.
        second_rarest = ranked_terms.filter(col("rank") == least("length", lit(2)))
        term_matches = _intersect_postings(pivots, second_rarest, self.postings, slop)
        pivots = materialize(term_matches.select(*pivots.columns).distinct())
        term_matches = _intersect_postings(
            pivots,
            ranked_terms,
            _prefilter_postings(self.postings, pivots.select("key")),
            slop,
        )

        nearest = term_matches.groupBy(*pivots.columns, "length", "rank").agg(
            F.min(struct(F.abs("drift").alias("off_by"), "position")).alias("nearest")
        )
        matches = nearest.groupBy(*pivots.columns, "length").agg(
            count("*").alias("n_found"),
            F.min("nearest.position").alias("start"),
            (F.max("nearest.position") + 1).alias("stop"),
            (F.max("nearest.off_by") == 0).alias("exact"),
        )
        full_matches = matches.filter(col("n_found") == col("length"))
        return full_matches.select("phrase_id", "key", "start", "stop", "exact")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase term with its ``rank`` by rarity and ``offset`` from the rarest."""
        terms = phrases.select(
            "phrase_id",
            size("terms").alias("length"),
            posexplode("terms").alias("at", "term"),
        )
        term_counts = (
            _prefilter_postings(self.postings, terms.select("term"))
            .groupBy("term")
            .count()
        )
        window_spec = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "at"
        )
        return materialize(
            skew_safe_join(terms, term_counts, ["term"], ["phrase_id"], "left").select(
                "phrase_id",
                "length",
                "term",
                row_number().over(window_spec).alias("rank"),
                (col("at") - first("at").over(window_spec)).alias("offset"),
            )
        )


def _intersect_postings(
    pivots: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Find occurrences of ``terms`` within ``slop`` of their expected offsets from each pivot."""
    candidates = (
        skew_safe_join(pivots, terms, ["phrase_id"], ["key"])
        .withColumn("drift", explode(lit(list(range(-slop, slop + 1)))))
        .withColumn("position", col("pivot") + col("offset") + col("drift"))
    )
    term_postings = _prefilter_postings(postings, terms.select("term"))
    return candidates.join(
        term_postings.hint("merge"), ["key", "position", "term"], "left_semi"
    )


def _prefilter_postings(postings: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter postings with a semi join if ``filter_keys`` is small enough to broadcast.

    This is only an optimization, so it is skipped when it would require shuffling the postings.
    """
    filter_keys = materialize(filter_keys.distinct())
    if not fits_broadcast(filter_keys):
        return postings
    return postings.join(broadcast(filter_keys), filter_keys.columns, "left_semi")
