"""The session keeps a cluster's own settings and never checkpoints to one machine's disk on a cluster."""

from __future__ import annotations

import pytest

from huddle import session


def test_a_local_run_gets_a_fresh_local_folder():
    first = session.default_checkpoint_dir("local[4]", "file:///", "file:/home/x")
    assert first != session.default_checkpoint_dir("local", "file:///", "file:/home/x")


def test_a_cluster_uses_the_shared_default_file_system():
    assert session.default_checkpoint_dir("yarn", "hdfs://nn/", "hdfs://nn/user/x") == "hdfs://nn/user/x/huddle-checkpoints"


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_without_a_shared_folder_is_refused(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.default_checkpoint_dir(master, "file:///", "file:/home/x")


def test_master_and_partitions_are_set_only_when_given(monkeypatch):
    seen = {}

    class Builder:
        def appName(self, name):
            return self

        def master(self, value):
            seen["master"] = value
            return self

        def config(self, key, value):
            seen[key] = value
            return self

        def getOrCreate(self):
            raise StopIteration

    class Session:
        builder = Builder()

    monkeypatch.setattr(session, "SparkSession", Session)
    with pytest.raises(StopIteration):
        session.build_session()
    assert "master" not in seen and "spark.sql.shuffle.partitions" not in seen
    with pytest.raises(StopIteration):
        session.build_session(master="local[2]", shuffle_partitions=4)
    assert seen["master"] == "local[2]" and seen["spark.sql.shuffle.partitions"] == "4"
