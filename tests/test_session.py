"""The shared work folder comes from the session; only a local session
may make its own."""

from __future__ import annotations

import pytest

from tabular_insights.session import checkpoint_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default

    def set(self, key, value):
        self.value = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A made-up stand-in for a SparkSession: only what checkpoint_dir reads."""

    def __init__(self, master, configured=None):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used_as_is():
    assert checkpoint_dir(_Session("spark://cluster:7077", "hdfs:///shared/ckpt/")) == "hdfs:///shared/ckpt"


def test_cluster_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_dir(_Session("yarn"))


def test_local_session_gets_its_own_folder():
    s = _Session("local[2]")
    made = checkpoint_dir(s)
    assert made and s.conf.get("spark.checkpoint.dir") == made and s.sparkContext.getCheckpointDir() == made
