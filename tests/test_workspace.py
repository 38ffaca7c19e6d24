"""The shared work folder comes from the session."""

from __future__ import annotations

from dimforge.sources.workspace import shared_root, work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, value):
        self.value = value

    def getCheckpointDir(self):
        return self.value


class _Session:
    """A stand-in exposing only the two settings the helper reads."""

    def __init__(self, conf_value, context_value):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_value)


def test_root_prefers_the_configured_folder():
    assert shared_root(_Session("hdfs://nn/shared/ckpt/", None)) == "hdfs://nn/shared/ckpt"
    assert shared_root(_Session(None, "file:/shared/ckpt/4f1c")) == "file:/shared/ckpt"


def test_missing_setting_is_an_error():
    import pytest

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session(None, None))


def test_each_run_gets_a_fresh_folder(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark) + "/dimforge/job-")
