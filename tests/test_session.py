"""Tests for the shared directory that stores intermediate results."""

from types import SimpleNamespace

import pytest

from demandyard.session import materialize, get_shared_dir


def make_fake_cluster_session(**settings):
    """Return a stub cluster session. The master URL and any configured directory are placeholders."""
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session())


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
