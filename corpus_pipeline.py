"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from slipwatch.llm import queries
from slipwatch.llm.corpus import read_corpus
from slipwatch.llm.decontamination import drop_contaminated
from slipwatch.llm.quality_rules import filter_by_rules
from slipwatch.llm.simhash import drop_near_duplicates
from slipwatch.llm.substring_dedup import remove_repeated_passages
from slipwatch.session import new_output_path
from slipwatch.sources.files import StoragePath


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are dropped as too short."""
    return filter_by_rules(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``. Rows left with empty text are kept."""
    deduped = remove_repeated_passages(docs, queries.PASSAGE_WINDOW)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the ``benchmark`` table. Null texts are kept."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into training sequences. A null or empty text yields a single EOS token."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet.

    To resume an interrupted run after its last completed stage, pass the same ``output_dir``.
    """
    output_root = StoragePath(
        spark, output_dir or new_output_path(spark, "corpus-pipeline")
    )
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt_count = len((output_root / name).names())
        attempt_path = output_root / name / f"attempt-{attempt_count}"
        if not (attempt_path / "_SUCCESS").exists():
            attempt_path = output_root / name / f"attempt-{attempt_count + 1}"
            stage(spark, docs, sf_dir).write.parquet(str(attempt_path))
        docs = spark.read.parquet(str(attempt_path))
    return docs
