"""Store web pages in WARC files with a capture index, and fetch them by URL."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slipwatch.functions.columns import is_distinct_from
from slipwatch.llm.batches import CHUNK_BYTES, Batches
from slipwatch.llm.capture_index import CAPTURE_SCHEMA, find_captures, write_index
from slipwatch.llm.member_files import GzipMemberWriter, read_members
from slipwatch.llm.staging import materialize
from slipwatch.llm.text import null_to_empty
from slipwatch.llm.warc_records import RECORD_SCHEMA, decode_record, encode_record
from slipwatch.operators.joins import skew_safe_join
from slipwatch.sources.files import StoragePath

# Records in the same byte range of this size are fetched by one task, in offset order.
_STRETCH_BYTES = 1 << 20

_ROWS_PER_SLICE = 256
_RECORDS_PER_FILE = 100_000


class WebArchive:
    """An archive directory containing ``warc/`` (one gzip member per record) and ``index/``.

    Tasks access files through pyarrow, so the archive can be on a shared mount, HDFS, S3 or GCS.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = StoragePath(spark, location)
        self._records, self._index = (
            (self._folder / name).uri() for name in ("warc", "index")
        )

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per (``page_id``, ``url``, ``html``) row, then build the index.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
        stored as a response and the others as revisits of it. Rows that tie for that id are all
        responses. A null id is never referenced. Null html becomes an empty payload, and a null URL
        is stored as ``about:blank`` and looked up as null. A completed archive is never overwritten.
        """
        if (self._folder / "index" / "parts").exists():
            raise FileExistsError(f"{self._folder} already holds an archive")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        warc_dir = self._records
        schema = to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA))

        def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(batches)
            for first_row in rows:
                captures = _write_warc_file(
                    chain([first_row], rows), warc_dir, date, file_bytes
                )
                yield pa.RecordBatch.from_pylist(captures, schema)

        deduplicated = _deduplicate_payloads(pages, min_revisit_bytes)
        captures = materialize(deduplicated.mapInArrow(write_partition, CAPTURE_SCHEMA))
        write_index(captures, self._index, block_lines)

    def captures(self, urls: DataFrame, match: str = "exact") -> DataFrame:
        """Look up record locations for the ``url`` column of ``urls``; see ``find_captures``."""
        return find_captures(urls, self._index, match)

    def fetch(self, urls: DataFrame, match: str = "exact") -> DataFrame:
        """Read the records located by ``captures`` by byte range, as ``RECORD_SCHEMA`` rows.

        Revisits have a null payload but include its size, its digest and the original page id in
        ``refers_to``. Unknown URLs produce no rows. A corrupt record fails the job.
        """
        warc_dir = self._records
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

        def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            records, batch_bytes = [], 0
            for record in read_members(
                warc_dir, (tuple(row.values()) for row in _iter_rows(batches))
            ):
                records.append(decode_record(record))
                if (batch_bytes := batch_bytes + len(record)) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

        locations = self.captures(urls, match).select("file", "offset", "length")
        # Location rows are much smaller than their records, so AQE must not coalesce these partitions.
        n_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = locations.repartition(
            n_partitions, "file", floor(col("offset") / _STRETCH_BYTES)
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, RECORD_SCHEMA
        )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` page's id and URL."""
    payload = null_to_empty("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    candidate = when(col("page_id").isNotNull(), struct("page_id", "url"))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(candidate).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined = skew_safe_join(pages, originals, ["content"], ["page_id"], "left")
    original = when(is_distinct_from("original.page_id", "page_id"), col("original"))
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _write_warc_file(
    pages: Iterator[dict], warc_dir: str, date: str, file_bytes: int
) -> list[dict]:
    """Write pages to one file until it reaches the size or record limit, and return their captures."""
    writer = GzipMemberWriter(warc_dir, ".warc.gz")
    captures = []
    for page in pages:
        payload = page.pop("payload")
        original = page.pop("original")
        offset, length = writer.add(encode_record(page, payload, original, date))
        captures.append({**page, "offset": offset, "length": length})
        if writer.size >= file_bytes or len(captures) == _RECORDS_PER_FILE:
            break
    file_name = writer.finish()
    return [{**capture, "file": file_name} for capture in captures]
