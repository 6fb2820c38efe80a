"""Where jobs write."""

import os
from types import SimpleNamespace

import pytest

from tillcast.session import OUTPUT_DIR_OPTION, output_root, shuffles_dropped


def session(master: str, checkpoints: str | None = None, **conf: str) -> SimpleNamespace:
    started = os.getcwd()
    settings = {"spark.sql.warehouse.dir": f"file:{started}/spark-warehouse"} | conf
    jvm = SimpleNamespace(java=SimpleNamespace(lang=SimpleNamespace(System=SimpleNamespace(getProperty={"user.dir": started}.get))))
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                           sparkContext=SimpleNamespace(master=master, _jvm=jvm, getCheckpointDir=lambda: checkpoints))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="share"):
        output_root(session("yarn"))
    assert output_root(session("yarn", **{OUTPUT_DIR_OPTION: "hdfs:///out/"})) == "hdfs:///out"
    assert output_root(session("yarn", **{"spark.sql.warehouse.dir": "hdfs:///warehouse"})) == "hdfs:///warehouse"
    assert output_root(session("local[4]")).endswith("/spark-warehouse")


def test_the_checkpoint_folder_stands_in_for_a_warehouse_that_is_not_shared():
    assert output_root(session("yarn", **{"spark.checkpoint.dir": "hdfs:///kept/"})) == "hdfs:///kept/tillcast-output"
    # Set in the running session: each session has its own folder below, but later ones must find the same models.
    assert output_root(session("yarn", checkpoints="hdfs:///kept/5f0c")) == "hdfs:///kept/tillcast-output"
    assert output_root(session("yarn", **{"spark.checkpoint.dir": "hdfs:///kept", OUTPUT_DIR_OPTION: "hdfs:///out"})) == "hdfs:///out"


def test_executors_of_their_own_write_to_the_checkpoint_folder(monkeypatch, tmp_path):
    assert output_root(session("local-cluster[3,4,10240]", **{"spark.checkpoint.dir": "file:///kept"})) == "file:///kept/tillcast-output"
    assert output_root(session("local-cluster[3,4,10240]")).endswith("/spark-warehouse")
    assert output_root(session("local[4]", **{"spark.checkpoint.dir": "file:///kept"})).endswith("/spark-warehouse")
    started = session("yarn", **{"spark.checkpoint.dir": "hdfs:///kept"})
    monkeypatch.chdir(tmp_path)
    assert output_root(started) == "hdfs:///kept/tillcast-output"


def test_shuffles_are_dropped_within_the_block_only(spark):
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option, None)
    with pytest.raises(ValueError), shuffles_dropped(spark):
        assert spark.conf.get(option) == "true"
        raise ValueError
    assert spark.conf.get(option, None) == before
