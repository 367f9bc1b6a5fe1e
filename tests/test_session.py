"""The shared work folder and the removal of intermediate tables."""

import os

import pytest

from autoscope import session
from autoscope.functions.columns import trim_space
from autoscope.functions.registry import expand_by_version
from autoscope.plans.keyed import DEFAULT_SPLITTER, VERSION_SPLITTERS


class Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class Session:
    def __init__(self, context):
        self.sparkContext, self.conf = context, {}


def test_the_contexts_folder_is_used_and_kept():
    context = Context("spark://host:7077", "/shared/work")
    assert session.shared_dir(Session(context)) == "/shared/work"
    assert context.folder == "/shared/work"


def test_no_local_folder_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(Session(Context("spark://host:7077")))


def test_intermediates_go_with_their_scope(spark):
    with session.intermediates(spark):
        table = session.materialize(spark.range(5), "numbers")
        path = table.inputFiles()[0].removeprefix("file://")
        assert table.count() == 5 and os.path.exists(path)
    assert not os.path.exists(path)


def test_unknown_versions_are_split_too(spark):
    cells = spark.createDataFrame([("4.0", "a b"), (None, "c,d"), ("1.2", "e,f")], "fw string, DATA string")
    got = expand_by_version(cells, "fw", "DATA", VERSION_SPLITTERS, DEFAULT_SPLITTER)
    assert sorted(r.token for r in got.collect()) == list("abcdef")


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t7_9\r\n",)], "v string")
    assert df.select(trim_space(df.v)).first()[0] == "7_9"
