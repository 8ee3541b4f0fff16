"""Tests that materialization limits the Arrow batch size and restores the session config."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error, repeat

from slipwatch.llm.batches import CHUNK_BYTES
from slipwatch.llm.staging import materialize

BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    texts_df = spark.range(300, numPartitions=1).select(repeat(lit("word "), 20_000))
    batch_stats = materialize(
        texts_df.mapInArrow(measure_batches, "n_rows long, n_bytes long")
    ).collect()
    assert sum(batch.n_rows for batch in batch_stats) == 300
    assert max(batch.n_bytes for batch in batch_stats) < 3 * CHUNK_BYTES


def test_settings_are_restored_after_a_failure(spark):
    original_value = spark.conf.get(BATCH_SIZE_CONF)
    with pytest.raises(Exception, match="stopped by the test"):
        materialize(spark.range(1).select(raise_error("stopped by the test")))
    assert spark.conf.get(BATCH_SIZE_CONF) == original_value
