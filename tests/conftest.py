"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from slipwatch.operators.joins import BROADCAST_LIMIT_SETTING
from slipwatch.session import get_session
from tests.support.checks import settings
from tests.support.messy_tables import generate_messy_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    """The root directory of the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Small tables with many nulls, duplicate rows, duplicate keys and ties."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to exercise the large-data code paths."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    """Parametrize over the input datasets; the messy one uses the large-data code paths."""
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
