"""Tests for resolving the checkpoint directory."""

from unittest.mock import Mock

import pytest

from shotlake.session import get_checkpoint_dir


def session(master: str, checkpoint_dir: str | None = None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_configured_checkpoint_dir_is_used_unchanged():
    spark = session("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master))


def test_local_session_sets_default_checkpoint_dir():
    spark = session("local[8]")
    get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()
