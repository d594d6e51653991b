"""Tests for the shared work directory and the size checks for broadcasting and repartitioning."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from episeries.runtime.sizing import fits_broadcast, repartition_small_scan
from episeries.runtime.workspace import new_work_path


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a YARN cluster."""
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_work_paths_are_unique_and_under_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    paths = {new_work_path(session, "step") for _ in range(2)}
    assert [path.startswith("hdfs:///shared/app-1/step-") for path in paths] == [
        True,
        True,
    ]


def test_work_path_on_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(fake_cluster_session({}), "step")


def test_only_small_dataframes_are_broadcast_or_repartitioned(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**10)
    assert fits_broadcast(small_df)
    assert not fits_broadcast(large_df)
    assert (
        repartition_small_scan(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(large_df) is large_df
