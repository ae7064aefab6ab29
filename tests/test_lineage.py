"""Where iterative jobs cut their lineage."""

from __future__ import annotations

import pytest

from refinery.functions.lineage import shared_checkpoint_dir


class _Context:
    def __init__(self, master: str, folder: str | None):
        self.master = master
        self._folder = folder

    def getCheckpointDir(self):
        return self._folder

    def setCheckpointDir(self, folder):
        self._folder = folder


class _Conf:
    def __init__(self, values: dict):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """Stands in for a SparkSession: only the checkpoint-related attributes."""

    def __init__(self, master: str, folder: str | None = None, conf: dict | None = None):
        self.sparkContext = _Context(master, folder)
        self.conf = _Conf(conf or {})


def test_configured_folder_is_used():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs://nn/checkpoints"})
    assert shared_checkpoint_dir(s) == "hdfs://nn/checkpoints"
    assert s.sparkContext.getCheckpointDir() == "hdfs://nn/checkpoints"


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_checkpoint_dir(_Session("yarn"))


def test_local_mode_gets_a_fresh_folder():
    s = _Session("local[4]")
    folder = shared_checkpoint_dir(s)
    assert folder and s.sparkContext.getCheckpointDir() == folder


def test_real_session_keeps_its_folder(spark):
    assert shared_checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
