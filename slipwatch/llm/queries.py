"""Audit queries that run each operator on its full table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from slipwatch.llm.chat_format import format_paths, extract_masked_texts, parse_turns
from slipwatch.llm.corpus import in_fold, read_corpus
from slipwatch.llm.decontamination import find_contamination
from slipwatch.llm.lm_scoring import score_log_likelihood
from slipwatch.llm.packing import SequenceCapacity, pack_documents
from slipwatch.llm.quality_classifier import fit_quality_model, score_quality
from slipwatch.llm.quality_rules import assess_quality
from slipwatch.llm.reply_trees import build_paths_from_logs
from slipwatch.llm.sharding import assign_shards
from slipwatch.llm.simhash import find_near_duplicates
from slipwatch.llm.substring_dedup import remove_repeated_passages
from slipwatch.llm.text import count_covered_words, null_to_empty, extract_words
from slipwatch.llm.web_archive import WebArchive
from slipwatch.session import new_output_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
NUM_SHARDS = 40
BENCHMARK_WINDOW = 10
PASSAGE_WINDOW = 35
QUALITY_THRESHOLD = 0.7


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    return pack_for_training(read_corpus(spark, data_dir, "documents"), keep_ids=False)


def pack_for_training(
    docs: DataFrame, keep_ids: bool = True, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production tokenizer.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    capacity = SequenceCapacity(tokens=SEQUENCE_TOKENS)
    return pack_documents(
        docs, tokenizer_path, END_ID, capacity, by_word=True, keep_ids=keep_ids
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    docs = read_corpus(spark, data_dir, "documents")
    components = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts.

    Assignments depend on the whole corpus, so they cannot be predicted for another shard count.
    """
    checksum = crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    docs = read_corpus(spark, data_dir, "documents")
    return assign_shards(docs, NUM_SHARDS, columns=["doc_id", checksum]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram benchmark overlap: words covered and items matched."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, holding out one of four folds, and score every document."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(folds=4, fold=2)
    return score_quality(
        docs, fit_quality_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte- and word-level log-likelihoods per document, holding out one of five folds."""
    docs = read_corpus(spark, data_dir, "documents")
    scores = score_log_likelihood(docs, learn_from=~in_fold(folds=5, fold=1))
    return scores.withColumn("learned", ~col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format flat chat logs, then hash the turns and masked texts parsed from the output."""
    formatted = col("formatted")
    parsed = format_paths(build_paths_from_logs(turns)).select(
        col("tree_id").alias("conv_id"),
        parse_turns(formatted).alias("turns"),
        concat_ws("", extract_masked_texts(formatted, col("loss_mask"))).alias(
            "trained"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        _size("turns").alias("n_turns"),
        sha2(concat_ws("", serialized_turns), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and failed rules, flagging short or repetitive text."""
    n_words = col("n_words")
    base_failed = (n_words < 20) | (100 * col("n_repeat_words") > 30 * n_words)
    return assess_quality(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed by 35-gram deduplication, and hash the remaining text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(
        docs, PASSAGE_WINDOW, spans_column="cuts"
    ).select(
        "doc_id",
        extract_words("text").alias("kept"),
        count_covered_words(col("cuts")).alias("n_removed"),
    )
    return deduplicated.select(
        "doc_id",
        (_size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then fetch every URL through the index and return the record metadata."""
    pages = read_corpus(spark, data_dir, "pages")
    archive = WebArchive(spark, output_dir or new_output_path(spark, "web-archive"))
    archive.write(pages, min_revisit_bytes=0)
    return archive.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _size(array_column: str) -> Column:
    return size(array_column).cast("bigint")
