"""Helpers for comparing results, running reference SQL and injecting job failures."""

from collections import Counter
from contextlib import contextmanager
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from slipwatch.schema import TABLE_SCHEMAS

_SQL_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows):
    """Convert rows to a multiset so that comparisons ignore order but count duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, lacking {missing[:3]}"


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(query)


def assert_matches_sql(actual_df, data_dir, query):
    """Assert that a DataFrame has the same column names, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    expected_dtypes = [
        (name, _SQL_TYPES[str(sql_type)]) for name, sql_type, *_ in expected.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df, expected.fetchall())


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_after_writing(table):
    """Inject a failure right after a Parquet write to ``table`` and assert that the job raises it."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, *args, **options):
        original_write(writer, path, *args, **options)
        if table in path.split("/"):
            raise InterruptedError("stopped by the test")

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
