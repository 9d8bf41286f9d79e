import pytest

from flightdeck.workspace import job_folder, shared_root


class Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class Session:
    """A stand-in for a session: only the settings the workspace reads."""

    def __init__(self, master, conf=None):
        self.conf = Conf(conf or {})
        self.sparkContext = Context(master)


def test_configured_folder_is_used():
    session = Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/ckpt/"})
    assert shared_root(session) == "hdfs://nn/ckpt"
    assert job_folder(session, "top_airports").startswith("hdfs://nn/ckpt/flightdeck/top_airports/")


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_root(Session("yarn"))


def test_local_session_gets_its_own_folder():
    session = Session("local[2]")
    root = shared_root(session)
    assert session.conf.get("spark.checkpoint.dir") == root
    assert shared_root(session) == root
    assert job_folder(session, "x") != job_folder(session, "x")
