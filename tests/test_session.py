"""The shared work folder."""

import pytest

from sylva import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, values):
        self.values = values

    def getConf(self):
        return _Conf(self.values)

    def setCheckpointDir(self, path):
        self.values["rdd"] = path


class _Session:
    """A stand-in with just the configuration calls the work folder uses."""

    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(values)


def test_cluster_session_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_root(_Session({"spark.master": "yarn"}))


def test_configured_folder_is_used():
    spark = _Session({"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert session.work_root(spark) == "hdfs:///shared/ckpt"
    assert session.new_run_dir(spark, "job").startswith("hdfs:///shared/ckpt/job-")


def test_local_session_needs_a_folder_too():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_root(_Session({"spark.master": "local[2]"}))


def test_real_session_uses_its_folder(spark):
    assert session.work_root(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir")
