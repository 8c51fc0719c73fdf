"""Tests for scratch directories and concurrent Spark actions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from kiosklens.runtime import run_concurrently, make_scratch_path, get_shared_folder


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving scratch paths; cluster addresses are fake."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        applicationId="app-1",
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    first = make_scratch_path(spark, "job")
    second = make_scratch_path(spark, "job")
    assert first != second
    assert first.startswith("hdfs:///shared/kiosklens-app-1/job-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_session_reuses_temp_dir():
    spark = make_stub_session("local[2]", {})
    assert get_shared_folder(spark) == get_shared_folder(spark)


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "kiosks")
    assert run_concurrently(
        spark, lambda: 1, lambda: context.getLocalProperty("team")
    ) == [1, "kiosks"]
