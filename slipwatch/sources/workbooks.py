"""Parses order lines from Excel workbooks, given as a DataFrame with one binary row per file."""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    inline,
    length,
    lit,
    min_by,
    nullif,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from slipwatch.functions import cells
from slipwatch.functions.keys import line_key
from slipwatch.operators.joins import bloom_anti_join
from slipwatch.schema import EXPORT_SCHEMA, FIELD_TYPES, FIELDS, SHEET_HEADERS
from slipwatch.session import checkpoint
from slipwatch.sources import xlsx

# Pickle the sheet reader by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

WORKBOOK_LINES_SCHEMA = f"file_id bigint, snapshot_date date, sheet_index bigint, {EXPORT_SCHEMA}, pk string"
WORKBOOK_ERRORS_SCHEMA = (
    "snapshot_date date, file_id bigint, source_file string, row_pos bigint, column_name string, "
    "error string, cell_text string"
)
RECEIPTS_SCHEMA = (
    "snapshot_date date, file_id bigint, file_name string, arrived_at timestamp_ntz, "
    "digest string, outcome string, row_count bigint"
)

_FILE_COLUMNS = ("file_no", "file_id", "file_name", "snapshot_date")


@dataclass(frozen=True)
class LoadedWorkbooks:
    """Order lines, errors and per-file outcomes from a single pass over the workbooks."""

    records: DataFrame

    @property
    def lines(self) -> DataFrame:
        """The typed order lines with their primary key."""
        return self.records.where(col("row_pos") > 0).select(
            "file_no",
            "file_id",
            "snapshot_date",
            "sheet_index",
            "row_pos",
            *FIELDS,
            line_key().alias("pk"),
        )

    @property
    def failed_files(self) -> DataFrame:
        """The ``file_id`` of each file that is unreadable or lacks the requested sheet."""
        return self.records.where(col("failure").isNotNull()).select("file_id")

    @property
    def errors(self) -> DataFrame:
        """One row per unreadable file, missing sheet, missing column and invalid cell.

        Errors are sparse, so they are rebalanced by date to avoid writing many small files.
        """
        errors_df = self.records.select(
            "snapshot_date",
            "file_id",
            col("file_name").alias("source_file"),
            nullif("row_pos", lit(0)).alias("row_pos"),
            inline("problems"),
        )
        return errors_df.hint("rebalance", "snapshot_date")

    def is_whole(self) -> bool:
        """Return whether there is at least one file and no file failed."""
        return bool(self.records.agg(bool_and(col("failure").isNull())).first()[0])

    def receipts(self, files_df: DataFrame) -> DataFrame:
        """Add each file's ``outcome`` and ``row_count``, marking unopened files as ``skipped``."""
        has_failure = bool_or(col("failure").isNotNull())
        outcomes_df = self.records.groupBy("file_id").agg(
            when(has_failure, "failed").otherwise("done").alias("outcome"),
            count_if(col("row_pos") > 0).alias("row_count"),
        )
        skipped_defaults = {"outcome": "skipped", "row_count": 0}
        return files_df.join(outcomes_df, "file_id", "left").fillna(skipped_defaults)


def scan_sheets(
    files_df: DataFrame, sheet: int | str = 0, skip: DataFrame | None = None
) -> DataFrame:
    """Extract one sheet, selected by index or name, from each file whose ID is not in ``skip``.

    Each file yields a header record at ``row_pos`` 0, even if it fails. ``texts`` and
    ``is_number`` describe the cells of the seven fields in order.
    """
    files_df = _repartition_small_input(
        _with_file_no(files_df).select(*_FILE_COLUMNS, "content")
    )
    if skip is not None:
        files_df = bloom_anti_join(files_df, skip, "file_id")
    schema = StructType(
        [*files_df.drop("content").schema, *from_arrow_schema(xlsx.RECORD_FIELDS)]
    )
    headers = [SHEET_HEADERS[field] for field in FIELDS]
    return files_df.mapInArrow(
        partial(xlsx.scan_batches, sheet=sheet, headers=headers), schema
    )


def load_workbooks(
    files_df: DataFrame, sheet: int | str = 0, skip: DataFrame | None = None
) -> LoadedWorkbooks:
    """Read, parse and validate workbooks in one pass, without failing on bad files or cells."""
    texts = {field: col("texts")[index] for index, field in enumerate(FIELDS)}
    errors = (
        when(
            col("failure").isNotNull(), array(cells.build_error_struct(col("failure")))
        )
        .when(col("row_pos") == 0, cells.missing_column_errors(texts))
        .otherwise(cells.invalid_cell_errors(texts))
    )
    typed_df = scan_sheets(files_df, sheet, skip).withColumns(
        {name: _parse_field(name) for name in FIELDS}
    )
    records_df = typed_df.select(
        *_FILE_COLUMNS,
        "sheet_index",
        "failure",
        "row_pos",
        *FIELDS,
        errors.alias("problems"),
    )
    return LoadedWorkbooks(checkpoint(records_df))


def compute_file_digests(files_df: DataFrame) -> DataFrame:
    """Replace each file's content with its SHA-256 ``digest``, or null for null or empty content.

    Deduplicating by digest avoids shuffling file contents.
    """
    digest = when(length("content") > 0, sha2("content", 256))
    return checkpoint(
        _with_file_no(files_df).select(
            *_FILE_COLUMNS, "arrived_at", digest.alias("digest")
        )
    )


def find_duplicate_files(
    digests_df: DataFrame, loaded_df: DataFrame | None = None
) -> DataFrame:
    """Return the IDs of duplicate files to skip: all but the first for each date and digest.

    If ``loaded_df`` already contains that date and digest, the first file is also a duplicate.
    """
    dedup_keys = ["snapshot_date", "digest"]
    digests_df = digests_df.where(col("digest").isNotNull())
    deduped_df = digests_df.groupBy(*dedup_keys).agg(
        min_by("file_id", "file_no").alias("file_id")
    )
    if loaded_df is not None:
        deduped_df = deduped_df.join(loaded_df, dedup_keys, "left_anti")
    return digests_df.select("file_id").join(
        deduped_df.select("file_id"), "file_id", "left_anti"
    )


def _with_file_no(df: DataFrame) -> DataFrame:
    """Default ``file_no``, which orders each day's files, to ``file_id`` if it is missing."""
    return df if "file_no" in df.columns else df.withColumn("file_no", col("file_id"))


def _repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to use all cores, since parsing costs far more than reading."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "file_id")
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _parse_field(field: str) -> Column:
    index = FIELDS.index(field)
    text = col("texts")[index]
    if FIELD_TYPES[field] == "string":
        return text
    numeric_text = when(col("is_number")[index], text)
    if FIELD_TYPES[field] == "bigint":
        return cells.parse_integer(numeric_text)
    return cells.parse_excel_serial(numeric_text, col("date1904"))
