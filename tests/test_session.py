"""Where runs keep their checkpoints and tables."""

import pytest

from rivulet.session import run_folder, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master, conf=None, folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, folder)


def test_configured_folder_wins():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert shared_root(s) == "hdfs:///shared/ck"
    assert run_folder(s, "job").startswith("hdfs:///shared/ck/rivulet/job-")


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_root(_Session("spark://cluster:7077"))


def test_local_mode_gets_a_private_folder():
    s = _Session("local[2]")
    root = shared_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root
