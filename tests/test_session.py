"""Tests for checkpoint and default output locations. Cluster addresses are placeholders."""

from pathlib import Path
from unittest import mock

import pytest

from slipwatch.session import checkpoint, new_output_path, get_shared_dir


def session_stub(master, checkpoint_dir=None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_output_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and df.count() == 3
    )
    assert new_output_path(spark, "job").startswith(f"{checkpoint_dir}/job-")


def test_cluster_uses_configured_checkpoint_dir():
    session = session_stub("yarn", "hdfs://cluster/shared")
    assert get_shared_dir(session) == "hdfs://cluster/shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster/shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_stub(master))


def test_local_session_falls_back_to_temp_dir(tmp_path):
    with mock.patch("tempfile.tempdir", str(tmp_path)):
        assert Path(get_shared_dir(session_stub("local[2]"))).parent == tmp_path
