from types import SimpleNamespace

import pytest

from ledgerpanel.sources import folders
from ledgerpanel.workspace import run_concurrently, get_checkpoint_dir, stage


def make_fake_session(master, conf):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf, chosen=checkpoint_dirs)


def test_checkpoint_dir_is_set_from_spark_conf():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared" and session.chosen == [
        "hdfs:///shared"
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master, {}))


def test_local_mode_falls_back_to_default_checkpoint_dir():
    session = make_fake_session("local[2]", {})
    assert session.chosen == [] and [get_checkpoint_dir(session)] == session.chosen


def test_stage_writes_files_under_checkpoint_dir(spark):
    checkpoint_dir = folders.qualify_path(spark, get_checkpoint_dir(spark))
    files = stage(spark.range(5)).inputFiles()
    assert files and all(
        folders.qualify_path(spark, file).startswith(checkpoint_dir) for file in files
    )


def test_run_concurrently_preserves_result_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    try:
        assert run_concurrently(
            spark, [spark.range(3).count, lambda: sc.getLocalProperty("team")]
        ) == [3, "risk"]
    finally:
        sc.setLocalProperty("team", None)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
