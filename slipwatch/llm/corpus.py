"""Corpus table schemas and helpers for joining results back to their documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    struct,
    xxhash64,
)

from slipwatch.llm.text import null_to_empty

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, one of the tables in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a long."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key(docs: DataFrame) -> Column:
    """Return a non-null long join key that rows share only if their ids and texts are equal.

    Runs a count to check whether ids are unique. If so, the key is the id; otherwise it is a hash
    of the id and text.
    """
    n_rows, n_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return coalesce(col("doc_id").cast("bigint"), lit(0))
    return xxhash64(null_to_empty("doc_id"), null_to_empty("text"))


def in_fold(folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold``. Null ids match no fold."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return assigned_fold.eqNullSafe(fold)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``results``, replacing any fields with the same name."""
    fields = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in fields}
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return df.select(*columns.values())
