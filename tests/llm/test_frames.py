"""Test the shared helpers for broadcasts, bounded blocks, row indexing and materialization."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np

from kiosklens.llm.frames import (
    iter_bounded_blocks,
    broadcast_object,
    add_row_index,
    materialize,
)
from kiosklens.llm.kmeans_tree import KMeansTree


def test_broadcast_object_unpickles_without_library_installed(spark):
    broadcast = broadcast_object(
        spark, KMeansTree.fit(np.eye(3), branching=3, leaf_size=1)
    )
    code = (
        "import pickle, sys; sys.modules['kiosklens'] = None;"
        " print(len(list(pickle.load(open(sys.argv[1], 'rb')).best_bin_first([1, 0, 0]))))"
    )
    assert (
        int(subprocess.check_output([sys.executable, "-c", code, broadcast._path])) == 3
    )


def test_blocks_are_bounded_and_contain_each_row_once(spark):
    df = spark.createDataFrame(zip([1, 2, 3, 4, 5, 50]), "size long")
    blocks = [block["size"].to_pylist() for block in iter_bounded_blocks(df, "size", 9)]
    assert sorted(sum(blocks, [])) == [1, 2, 3, 4, 5, 50]
    assert all(block == [50] or 0 < sum(block) <= 9 for block in blocks)


def test_row_index_follows_sort_order_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_df, row_count = add_row_index(
        spark.range(500).selectExpr("-id AS value"), ["value"], "place"
    )
    assert (row_count, len(indexed_df.inputFiles())) == (500, 8)
    assert indexed_df.where("place = value + 499").count() == 500


def test_materialize_writes_under_checkpoint_root(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "one").inputFiles()
    checkpoint_root = os.path.dirname(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    )
    assert checkpoint_root in file
